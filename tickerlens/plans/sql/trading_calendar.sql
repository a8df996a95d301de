-- First/last trading date, trading days and tickers per year and per month.
WITH q AS (SELECT DISTINCT ticker, date FROM quotes WHERE date IS NOT NULL)
SELECT 'year' AS period, CAST(year(date) AS INTEGER) AS year, CAST(NULL AS INTEGER) AS month,
       min(date) AS first_date, max(date) AS last_date,
       count(DISTINCT date) AS days, count(DISTINCT ticker) AS tickers
FROM q GROUP BY year(date)
UNION ALL
SELECT 'month', CAST(year(date) AS INTEGER), CAST(month(date) AS INTEGER),
       min(date), max(date), count(DISTINCT date), count(DISTINCT ticker)
FROM q GROUP BY year(date), month(date)
