-- Per ticker: latest date, latest load and trading days behind the newest date.
WITH days AS (SELECT DISTINCT date FROM quotes WHERE date IS NOT NULL),
t AS (
    SELECT ticker, max(date) AS last_date, max(loaded_at) AS last_loaded
    FROM quotes WHERE date IS NOT NULL GROUP BY ticker
), lagged AS (
    SELECT t.*, (SELECT count(*) FROM days WHERE days.date > t.last_date) AS lag_days FROM t
)
SELECT ticker, last_date, last_loaded, lag_days, lag_days = 0 AS active FROM lagged
