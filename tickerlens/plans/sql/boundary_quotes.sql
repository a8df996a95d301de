-- Settled quotes on their year's first or last trading date (over all tickers).
WITH merged AS (
    SELECT ticker, date, loaded_at,
           max(open) AS open, max(close) AS close, max(adj_close) AS adj_close,
           min(low) AS low, max(high) AS high, max(volume) AS volume
    FROM quotes WHERE date IS NOT NULL
    GROUP BY ticker, date, loaded_at
), settled AS (
    SELECT * FROM merged
    QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY ticker, date)
), bounds AS (
    SELECT year(date) AS y, min(date) AS first_date, max(date) AS last_date
    FROM quotes WHERE date IS NOT NULL GROUP BY year(date)
)
SELECT s.ticker, s.date, CAST(b.y AS INTEGER) AS year,
       CASE WHEN s.date = b.first_date THEN 'first' ELSE 'last' END AS edge,
       s.close, s.volume
FROM settled s JOIN bounds b ON year(s.date) = b.y
WHERE s.date IN (b.first_date, b.last_date)
