-- Tickers with settled quotes but no company row.
WITH k AS (SELECT DISTINCT ticker, date FROM quotes WHERE date IS NOT NULL)
SELECT ticker, count(*) AS quotes, min(date) AS first_date, max(date) AS last_date
FROM k
WHERE ticker NOT IN (SELECT ticker FROM listings WHERE ticker <> 'ticker')
GROUP BY ticker
