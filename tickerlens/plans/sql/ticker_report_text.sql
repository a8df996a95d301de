-- The ticker summary as ordered tab-separated lines with a header.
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
    SELECT ticker, min(date) AS first_date, max(date) AS last_date,
           arg_min(close, date) FILTER (WHERE close IS NOT NULL) AS s,
           arg_max(close, date) FILTER (WHERE close IS NOT NULL) AS e,
           min(low) AS min_price, max(high) AS max_price
    FROM settled GROUP BY ticker
), summary AS (
    SELECT ticker, first_date, last_date,
           CASE WHEN s <> 0 THEN ((e - s) / s) * 100 END AS pct_change,
           min_price, max_price
    FROM ends
)
SELECT 1 AS line_no, 'ticker' || chr(9) || 'first_date' || chr(9) || 'last_date' || chr(9) || 'pct_change' || chr(9) || 'min_price' || chr(9) || 'max_price' AS line
UNION ALL
SELECT CAST(row_number() OVER (ORDER BY last_date DESC, ticker) + 1 AS INTEGER),
       ticker || chr(9) || coalesce(strftime(first_date, '%Y-%m-%d'), '') || chr(9) || coalesce(strftime(last_date, '%Y-%m-%d'), '')
       || chr(9) || (CASE WHEN pct_change IS NULL THEN '' ELSE (CASE WHEN pct_change IS NULL THEN '' ELSE (CASE WHEN CAST(sign(pct_change * 1000) * floor(abs(pct_change * 1000) + 0.5) AS BIGINT) < 0 THEN '-' ELSE '' END) || CAST(abs(CAST(sign(pct_change * 1000) * floor(abs(pct_change * 1000) + 0.5) AS BIGINT)) // 1000 AS VARCHAR) || '.' || lpad(CAST(abs(CAST(sign(pct_change * 1000) * floor(abs(pct_change * 1000) + 0.5) AS BIGINT)) % 1000 AS VARCHAR), 3, '0') END) || '%' END) || chr(9) || (CASE WHEN min_price IS NULL THEN '' ELSE (CASE WHEN CAST(sign(min_price * 1000) * floor(abs(min_price * 1000) + 0.5) AS BIGINT) < 0 THEN '-' ELSE '' END) || CAST(abs(CAST(sign(min_price * 1000) * floor(abs(min_price * 1000) + 0.5) AS BIGINT)) // 1000 AS VARCHAR) || '.' || lpad(CAST(abs(CAST(sign(min_price * 1000) * floor(abs(min_price * 1000) + 0.5) AS BIGINT)) % 1000 AS VARCHAR), 3, '0') END) || chr(9) || (CASE WHEN max_price IS NULL THEN '' ELSE (CASE WHEN CAST(sign(max_price * 1000) * floor(abs(max_price * 1000) + 0.5) AS BIGINT) < 0 THEN '-' ELSE '' END) || CAST(abs(CAST(sign(max_price * 1000) * floor(abs(max_price * 1000) + 0.5) AS BIGINT)) // 1000 AS VARCHAR) || '.' || lpad(CAST(abs(CAST(sign(max_price * 1000) * floor(abs(max_price * 1000) + 0.5) AS BIGINT)) % 1000 AS VARCHAR), 3, '0') END)
FROM summary
ORDER BY line_no
