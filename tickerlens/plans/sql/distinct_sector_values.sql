-- Every raw sector value (null and missing spellings as their own values) with its row count.
SELECT sector, count(*) AS tickers FROM listings GROUP BY sector
