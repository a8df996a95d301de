-- Names owning at least two rows, with their sorted tickers and sector coverage.
WITH base AS (
    SELECT ticker,
           replace(CASE WHEN exchange IN ('', 'nan', 'N/A', 'None') THEN NULL ELSE exchange END, ',', ' ') AS exchange,
           replace(CASE WHEN name IN ('', 'nan', 'N/A', 'None') THEN NULL ELSE name END, ',', ' ') AS name,
           replace(CASE WHEN sector IN ('', 'nan', 'N/A', 'None') THEN NULL ELSE sector END, ',', ' ') AS sector,
           replace(CASE WHEN industry IN ('', 'nan', 'N/A', 'None') THEN NULL ELSE industry END, ',', ' ') AS industry
    FROM listings
    WHERE ticker <> 'ticker'
)
SELECT name, count(*) AS tickers, list(ticker ORDER BY ticker) AS ticker_list,
       count(DISTINCT sector) AS sectors,
       count(*) FILTER (WHERE sector IS NULL) AS missing
FROM base WHERE name IS NOT NULL
GROUP BY name
HAVING count(*) >= 2
