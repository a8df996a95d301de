-- Revised keys: first delivered close, settled close and the change between them.
WITH merged AS (
    SELECT ticker, date, loaded_at,
           max(open) AS open, max(close) AS close, max(adj_close) AS adj_close,
           min(low) AS low, max(high) AS high, max(volume) AS volume
    FROM quotes WHERE date IS NOT NULL
    GROUP BY ticker, date, loaded_at
), k AS (
    SELECT ticker, date, min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded,
           arg_min_null(close, loaded_at) AS first_close, arg_max_null(close, loaded_at) AS settled_close,
           count(*) AS versions
    FROM merged GROUP BY ticker, date HAVING count(*) >= 2
)
SELECT ticker, date, first_loaded, last_loaded, first_close, settled_close,
       CASE WHEN first_close <> 0 THEN ((settled_close - first_close) / first_close) * 100 END AS change_pct,
       versions
FROM k
