-- Settled quotes: per (ticker, date) only the rows of the greatest loaded_at,
-- merged into one (least low, greatest of every other value).
WITH merged AS (
    SELECT ticker, date, loaded_at,
           max(open) AS open, max(close) AS close, max(adj_close) AS adj_close,
           min(low) AS low, max(high) AS high, max(volume) AS volume
    FROM quotes
    WHERE date IS NOT NULL
    GROUP BY ticker, date, loaded_at
)
SELECT ticker, date, open, close, adj_close, low, high, volume, loaded_at
FROM merged
QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY ticker, date)
