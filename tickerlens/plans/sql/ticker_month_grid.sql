-- Every 2017 month for every ticker quoted in 2017, with its return and quote count.
WITH merged AS (
    SELECT ticker, date, loaded_at,
           max(open) AS open, max(close) AS close, max(adj_close) AS adj_close,
           min(low) AS low, max(high) AS high, max(volume) AS volume
    FROM quotes WHERE date IS NOT NULL
    GROUP BY ticker, date, loaded_at
), settled AS (
    SELECT * FROM merged
    QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY ticker, date)
), s AS (
    SELECT * FROM settled WHERE date BETWEEN DATE '2017-01-01' AND DATE '2017-12-31'
), mb AS (
    SELECT month(date) AS m, min(date) AS first_date, max(date) AS last_date
    FROM quotes WHERE date BETWEEN DATE '2017-01-01' AND DATE '2017-12-31' GROUP BY month(date)
), r AS (
    SELECT a.ticker, CAST(b.m AS INTEGER) AS month, ((z.close - a.close) / a.close) * 100 AS pct
    FROM mb b
    JOIN s a ON a.date = b.first_date
    JOIN s z ON z.date = b.last_date AND z.ticker = a.ticker
    WHERE a.close IS NOT NULL AND z.close IS NOT NULL AND a.close <> 0
), grid AS (
    SELECT ticker, CAST(range AS INTEGER) AS month FROM (SELECT DISTINCT ticker FROM s), range(1, 13)
), cnt AS (
    SELECT ticker, CAST(month(date) AS INTEGER) AS month, count(*) AS quotes FROM s GROUP BY ticker, month(date)
)
SELECT grid.ticker, grid.month, r.pct, coalesce(cnt.quotes, 0) AS quotes
FROM grid
LEFT JOIN r ON r.ticker = grid.ticker AND r.month = grid.month
LEFT JOIN cnt ON cnt.ticker = grid.ticker AND cnt.month = grid.month
