-- Each ticker's return over each year between its own first and last usable closes.
WITH merged AS (
    SELECT ticker, date, loaded_at,
           max(open) AS open, max(close) AS close, max(adj_close) AS adj_close,
           min(low) AS low, max(high) AS high, max(volume) AS volume
    FROM quotes WHERE date IS NOT NULL
    GROUP BY ticker, date, loaded_at
), settled AS (
    SELECT * FROM merged
    QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY ticker, date)
), ends AS (
    SELECT ticker, CAST(year(date) AS INTEGER) AS year, min(date) AS first_date, max(date) AS last_date,
           arg_min(close, date) AS start_close, arg_max(close, date) AS end_close
    FROM settled WHERE close IS NOT NULL
    GROUP BY ticker, year(date)
)
SELECT *, CASE WHEN start_close <> 0 THEN ((end_close - start_close) / start_close) * 100 END AS pct
FROM ends
