-- Similar 2017 pairs as tab-separated lines, returns interleaved.
WITH pairs AS (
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
    SELECT a.ticker, CAST(b.m AS INTEGER) AS month,
           CAST(sign((((z.close - a.close) / a.close) * 100) * 1000) * floor(abs((((z.close - a.close) / a.close) * 100) * 1000) + 0.5) AS BIGINT) AS pm
    FROM mb b
    JOIN s a ON a.date = b.first_date
    JOIN s z ON z.date = b.last_date AND z.ticker = a.ticker
    WHERE a.close IS NOT NULL AND z.close IS NOT NULL AND a.close <> 0
), q AS (
    SELECT ticker FROM r GROUP BY ticker HAVING count(*) = 12
), v AS (
    SELECT r.* FROM r JOIN q ON r.ticker = q.ticker
), gaps AS (
    SELECT x.ticker AS ta, y.ticker AS tb, max(abs(x.pm - y.pm)) AS gap
    FROM v x JOIN v y ON x.month = y.month AND x.ticker < y.ticker
    GROUP BY x.ticker, y.ticker
)
SELECT g.ta AS ticker_a, g.tb AS ticker_b,
       CAST(max(CASE WHEN x.month = 1 THEN x.pm END) AS DOUBLE) / 1000 AS a_01, CAST(max(CASE WHEN y.month = 1 THEN y.pm END) AS DOUBLE) / 1000 AS b_01,
       CAST(max(CASE WHEN x.month = 2 THEN x.pm END) AS DOUBLE) / 1000 AS a_02, CAST(max(CASE WHEN y.month = 2 THEN y.pm END) AS DOUBLE) / 1000 AS b_02,
       CAST(max(CASE WHEN x.month = 3 THEN x.pm END) AS DOUBLE) / 1000 AS a_03, CAST(max(CASE WHEN y.month = 3 THEN y.pm END) AS DOUBLE) / 1000 AS b_03,
       CAST(max(CASE WHEN x.month = 4 THEN x.pm END) AS DOUBLE) / 1000 AS a_04, CAST(max(CASE WHEN y.month = 4 THEN y.pm END) AS DOUBLE) / 1000 AS b_04,
       CAST(max(CASE WHEN x.month = 5 THEN x.pm END) AS DOUBLE) / 1000 AS a_05, CAST(max(CASE WHEN y.month = 5 THEN y.pm END) AS DOUBLE) / 1000 AS b_05,
       CAST(max(CASE WHEN x.month = 6 THEN x.pm END) AS DOUBLE) / 1000 AS a_06, CAST(max(CASE WHEN y.month = 6 THEN y.pm END) AS DOUBLE) / 1000 AS b_06,
       CAST(max(CASE WHEN x.month = 7 THEN x.pm END) AS DOUBLE) / 1000 AS a_07, CAST(max(CASE WHEN y.month = 7 THEN y.pm END) AS DOUBLE) / 1000 AS b_07,
       CAST(max(CASE WHEN x.month = 8 THEN x.pm END) AS DOUBLE) / 1000 AS a_08, CAST(max(CASE WHEN y.month = 8 THEN y.pm END) AS DOUBLE) / 1000 AS b_08,
       CAST(max(CASE WHEN x.month = 9 THEN x.pm END) AS DOUBLE) / 1000 AS a_09, CAST(max(CASE WHEN y.month = 9 THEN y.pm END) AS DOUBLE) / 1000 AS b_09,
       CAST(max(CASE WHEN x.month = 10 THEN x.pm END) AS DOUBLE) / 1000 AS a_10, CAST(max(CASE WHEN y.month = 10 THEN y.pm END) AS DOUBLE) / 1000 AS b_10,
       CAST(max(CASE WHEN x.month = 11 THEN x.pm END) AS DOUBLE) / 1000 AS a_11, CAST(max(CASE WHEN y.month = 11 THEN y.pm END) AS DOUBLE) / 1000 AS b_11,
       CAST(max(CASE WHEN x.month = 12 THEN x.pm END) AS DOUBLE) / 1000 AS a_12, CAST(max(CASE WHEN y.month = 12 THEN y.pm END) AS DOUBLE) / 1000 AS b_12
FROM gaps g
JOIN v x ON x.ticker = g.ta
JOIN v y ON y.ticker = g.tb AND y.month = x.month
WHERE g.gap <= 1000
GROUP BY g.ta, g.tb
)
SELECT CAST(row_number() OVER (ORDER BY ticker_a, ticker_b) AS INTEGER) AS line_no,
       ticker_a || chr(9) || ticker_b || chr(9) || (CASE WHEN a_01 IS NULL THEN '' ELSE (CASE WHEN CAST(sign(a_01 * 1000) * floor(abs(a_01 * 1000) + 0.5) AS BIGINT) < 0 THEN '-' ELSE '' END) || CAST(abs(CAST(sign(a_01 * 1000) * floor(abs(a_01 * 1000) + 0.5) AS BIGINT)) // 1000 AS VARCHAR) || '.' || lpad(CAST(abs(CAST(sign(a_01 * 1000) * floor(abs(a_01 * 1000) + 0.5) AS BIGINT)) % 1000 AS VARCHAR), 3, '0') END) || chr(9) || (CASE WHEN b_01 IS NULL THEN '' ELSE (CASE WHEN CAST(sign(b_01 * 1000) * floor(abs(b_01 * 1000) + 0.5) AS BIGINT) < 0 THEN '-' ELSE '' END) || CAST(abs(CAST(sign(b_01 * 1000) * floor(abs(b_01 * 1000) + 0.5) AS BIGINT)) // 1000 AS VARCHAR) || '.' || lpad(CAST(abs(CAST(sign(b_01 * 1000) * floor(abs(b_01 * 1000) + 0.5) AS BIGINT)) % 1000 AS VARCHAR), 3, '0') END) || chr(9) || (CASE WHEN a_02 IS NULL THEN '' ELSE (CASE WHEN CAST(sign(a_02 * 1000) * floor(abs(a_02 * 1000) + 0.5) AS BIGINT) < 0 THEN '-' ELSE '' END) || CAST(abs(CAST(sign(a_02 * 1000) * floor(abs(a_02 * 1000) + 0.5) AS BIGINT)) // 1000 AS VARCHAR) || '.' || lpad(CAST(abs(CAST(sign(a_02 * 1000) * floor(abs(a_02 * 1000) + 0.5) AS BIGINT)) % 1000 AS VARCHAR), 3, '0') END) || chr(9) || (CASE WHEN b_02 IS NULL THEN '' ELSE (CASE WHEN CAST(sign(b_02 * 1000) * floor(abs(b_02 * 1000) + 0.5) AS BIGINT) < 0 THEN '-' ELSE '' END) || CAST(abs(CAST(sign(b_02 * 1000) * floor(abs(b_02 * 1000) + 0.5) AS BIGINT)) // 1000 AS VARCHAR) || '.' || lpad(CAST(abs(CAST(sign(b_02 * 1000) * floor(abs(b_02 * 1000) + 0.5) AS BIGINT)) % 1000 AS VARCHAR), 3, '0') END) || chr(9) || (CASE WHEN a_03 IS NULL THEN '' ELSE (CASE WHEN CAST(sign(a_03 * 1000) * floor(abs(a_03 * 1000) + 0.5) AS BIGINT) < 0 THEN '-' ELSE '' END) || CAST(abs(CAST(sign(a_03 * 1000) * floor(abs(a_03 * 1000) + 0.5) AS BIGINT)) // 1000 AS VARCHAR) || '.' || lpad(CAST(abs(CAST(sign(a_03 * 1000) * floor(abs(a_03 * 1000) + 0.5) AS BIGINT)) % 1000 AS VARCHAR), 3, '0') END) || chr(9) || (CASE WHEN b_03 IS NULL THEN '' ELSE (CASE WHEN CAST(sign(b_03 * 1000) * floor(abs(b_03 * 1000) + 0.5) AS BIGINT) < 0 THEN '-' ELSE '' END) || CAST(abs(CAST(sign(b_03 * 1000) * floor(abs(b_03 * 1000) + 0.5) AS BIGINT)) // 1000 AS VARCHAR) || '.' || lpad(CAST(abs(CAST(sign(b_03 * 1000) * floor(abs(b_03 * 1000) + 0.5) AS BIGINT)) % 1000 AS VARCHAR), 3, '0') END) || chr(9) || (CASE WHEN a_04 IS NULL THEN '' ELSE (CASE WHEN CAST(sign(a_04 * 1000) * floor(abs(a_04 * 1000) + 0.5) AS BIGINT) < 0 THEN '-' ELSE '' END) || CAST(abs(CAST(sign(a_04 * 1000) * floor(abs(a_04 * 1000) + 0.5) AS BIGINT)) // 1000 AS VARCHAR) || '.' || lpad(CAST(abs(CAST(sign(a_04 * 1000) * floor(abs(a_04 * 1000) + 0.5) AS BIGINT)) % 1000 AS VARCHAR), 3, '0') END) || chr(9) || (CASE WHEN b_04 IS NULL THEN '' ELSE (CASE WHEN CAST(sign(b_04 * 1000) * floor(abs(b_04 * 1000) + 0.5) AS BIGINT) < 0 THEN '-' ELSE '' END) || CAST(abs(CAST(sign(b_04 * 1000) * floor(abs(b_04 * 1000) + 0.5) AS BIGINT)) // 1000 AS VARCHAR) || '.' || lpad(CAST(abs(CAST(sign(b_04 * 1000) * floor(abs(b_04 * 1000) + 0.5) AS BIGINT)) % 1000 AS VARCHAR), 3, '0') END) || chr(9) || (CASE WHEN a_05 IS NULL THEN '' ELSE (CASE WHEN CAST(sign(a_05 * 1000) * floor(abs(a_05 * 1000) + 0.5) AS BIGINT) < 0 THEN '-' ELSE '' END) || CAST(abs(CAST(sign(a_05 * 1000) * floor(abs(a_05 * 1000) + 0.5) AS BIGINT)) // 1000 AS VARCHAR) || '.' || lpad(CAST(abs(CAST(sign(a_05 * 1000) * floor(abs(a_05 * 1000) + 0.5) AS BIGINT)) % 1000 AS VARCHAR), 3, '0') END) || chr(9) || (CASE WHEN b_05 IS NULL THEN '' ELSE (CASE WHEN CAST(sign(b_05 * 1000) * floor(abs(b_05 * 1000) + 0.5) AS BIGINT) < 0 THEN '-' ELSE '' END) || CAST(abs(CAST(sign(b_05 * 1000) * floor(abs(b_05 * 1000) + 0.5) AS BIGINT)) // 1000 AS VARCHAR) || '.' || lpad(CAST(abs(CAST(sign(b_05 * 1000) * floor(abs(b_05 * 1000) + 0.5) AS BIGINT)) % 1000 AS VARCHAR), 3, '0') END) || chr(9) || (CASE WHEN a_06 IS NULL THEN '' ELSE (CASE WHEN CAST(sign(a_06 * 1000) * floor(abs(a_06 * 1000) + 0.5) AS BIGINT) < 0 THEN '-' ELSE '' END) || CAST(abs(CAST(sign(a_06 * 1000) * floor(abs(a_06 * 1000) + 0.5) AS BIGINT)) // 1000 AS VARCHAR) || '.' || lpad(CAST(abs(CAST(sign(a_06 * 1000) * floor(abs(a_06 * 1000) + 0.5) AS BIGINT)) % 1000 AS VARCHAR), 3, '0') END) || chr(9) || (CASE WHEN b_06 IS NULL THEN '' ELSE (CASE WHEN CAST(sign(b_06 * 1000) * floor(abs(b_06 * 1000) + 0.5) AS BIGINT) < 0 THEN '-' ELSE '' END) || CAST(abs(CAST(sign(b_06 * 1000) * floor(abs(b_06 * 1000) + 0.5) AS BIGINT)) // 1000 AS VARCHAR) || '.' || lpad(CAST(abs(CAST(sign(b_06 * 1000) * floor(abs(b_06 * 1000) + 0.5) AS BIGINT)) % 1000 AS VARCHAR), 3, '0') END) || chr(9) || (CASE WHEN a_07 IS NULL THEN '' ELSE (CASE WHEN CAST(sign(a_07 * 1000) * floor(abs(a_07 * 1000) + 0.5) AS BIGINT) < 0 THEN '-' ELSE '' END) || CAST(abs(CAST(sign(a_07 * 1000) * floor(abs(a_07 * 1000) + 0.5) AS BIGINT)) // 1000 AS VARCHAR) || '.' || lpad(CAST(abs(CAST(sign(a_07 * 1000) * floor(abs(a_07 * 1000) + 0.5) AS BIGINT)) % 1000 AS VARCHAR), 3, '0') END) || chr(9) || (CASE WHEN b_07 IS NULL THEN '' ELSE (CASE WHEN CAST(sign(b_07 * 1000) * floor(abs(b_07 * 1000) + 0.5) AS BIGINT) < 0 THEN '-' ELSE '' END) || CAST(abs(CAST(sign(b_07 * 1000) * floor(abs(b_07 * 1000) + 0.5) AS BIGINT)) // 1000 AS VARCHAR) || '.' || lpad(CAST(abs(CAST(sign(b_07 * 1000) * floor(abs(b_07 * 1000) + 0.5) AS BIGINT)) % 1000 AS VARCHAR), 3, '0') END) || chr(9) || (CASE WHEN a_08 IS NULL THEN '' ELSE (CASE WHEN CAST(sign(a_08 * 1000) * floor(abs(a_08 * 1000) + 0.5) AS BIGINT) < 0 THEN '-' ELSE '' END) || CAST(abs(CAST(sign(a_08 * 1000) * floor(abs(a_08 * 1000) + 0.5) AS BIGINT)) // 1000 AS VARCHAR) || '.' || lpad(CAST(abs(CAST(sign(a_08 * 1000) * floor(abs(a_08 * 1000) + 0.5) AS BIGINT)) % 1000 AS VARCHAR), 3, '0') END) || chr(9) || (CASE WHEN b_08 IS NULL THEN '' ELSE (CASE WHEN CAST(sign(b_08 * 1000) * floor(abs(b_08 * 1000) + 0.5) AS BIGINT) < 0 THEN '-' ELSE '' END) || CAST(abs(CAST(sign(b_08 * 1000) * floor(abs(b_08 * 1000) + 0.5) AS BIGINT)) // 1000 AS VARCHAR) || '.' || lpad(CAST(abs(CAST(sign(b_08 * 1000) * floor(abs(b_08 * 1000) + 0.5) AS BIGINT)) % 1000 AS VARCHAR), 3, '0') END) || chr(9) || (CASE WHEN a_09 IS NULL THEN '' ELSE (CASE WHEN CAST(sign(a_09 * 1000) * floor(abs(a_09 * 1000) + 0.5) AS BIGINT) < 0 THEN '-' ELSE '' END) || CAST(abs(CAST(sign(a_09 * 1000) * floor(abs(a_09 * 1000) + 0.5) AS BIGINT)) // 1000 AS VARCHAR) || '.' || lpad(CAST(abs(CAST(sign(a_09 * 1000) * floor(abs(a_09 * 1000) + 0.5) AS BIGINT)) % 1000 AS VARCHAR), 3, '0') END) || chr(9) || (CASE WHEN b_09 IS NULL THEN '' ELSE (CASE WHEN CAST(sign(b_09 * 1000) * floor(abs(b_09 * 1000) + 0.5) AS BIGINT) < 0 THEN '-' ELSE '' END) || CAST(abs(CAST(sign(b_09 * 1000) * floor(abs(b_09 * 1000) + 0.5) AS BIGINT)) // 1000 AS VARCHAR) || '.' || lpad(CAST(abs(CAST(sign(b_09 * 1000) * floor(abs(b_09 * 1000) + 0.5) AS BIGINT)) % 1000 AS VARCHAR), 3, '0') END) || chr(9) || (CASE WHEN a_10 IS NULL THEN '' ELSE (CASE WHEN CAST(sign(a_10 * 1000) * floor(abs(a_10 * 1000) + 0.5) AS BIGINT) < 0 THEN '-' ELSE '' END) || CAST(abs(CAST(sign(a_10 * 1000) * floor(abs(a_10 * 1000) + 0.5) AS BIGINT)) // 1000 AS VARCHAR) || '.' || lpad(CAST(abs(CAST(sign(a_10 * 1000) * floor(abs(a_10 * 1000) + 0.5) AS BIGINT)) % 1000 AS VARCHAR), 3, '0') END) || chr(9) || (CASE WHEN b_10 IS NULL THEN '' ELSE (CASE WHEN CAST(sign(b_10 * 1000) * floor(abs(b_10 * 1000) + 0.5) AS BIGINT) < 0 THEN '-' ELSE '' END) || CAST(abs(CAST(sign(b_10 * 1000) * floor(abs(b_10 * 1000) + 0.5) AS BIGINT)) // 1000 AS VARCHAR) || '.' || lpad(CAST(abs(CAST(sign(b_10 * 1000) * floor(abs(b_10 * 1000) + 0.5) AS BIGINT)) % 1000 AS VARCHAR), 3, '0') END) || chr(9) || (CASE WHEN a_11 IS NULL THEN '' ELSE (CASE WHEN CAST(sign(a_11 * 1000) * floor(abs(a_11 * 1000) + 0.5) AS BIGINT) < 0 THEN '-' ELSE '' END) || CAST(abs(CAST(sign(a_11 * 1000) * floor(abs(a_11 * 1000) + 0.5) AS BIGINT)) // 1000 AS VARCHAR) || '.' || lpad(CAST(abs(CAST(sign(a_11 * 1000) * floor(abs(a_11 * 1000) + 0.5) AS BIGINT)) % 1000 AS VARCHAR), 3, '0') END) || chr(9) || (CASE WHEN b_11 IS NULL THEN '' ELSE (CASE WHEN CAST(sign(b_11 * 1000) * floor(abs(b_11 * 1000) + 0.5) AS BIGINT) < 0 THEN '-' ELSE '' END) || CAST(abs(CAST(sign(b_11 * 1000) * floor(abs(b_11 * 1000) + 0.5) AS BIGINT)) // 1000 AS VARCHAR) || '.' || lpad(CAST(abs(CAST(sign(b_11 * 1000) * floor(abs(b_11 * 1000) + 0.5) AS BIGINT)) % 1000 AS VARCHAR), 3, '0') END) || chr(9) || (CASE WHEN a_12 IS NULL THEN '' ELSE (CASE WHEN CAST(sign(a_12 * 1000) * floor(abs(a_12 * 1000) + 0.5) AS BIGINT) < 0 THEN '-' ELSE '' END) || CAST(abs(CAST(sign(a_12 * 1000) * floor(abs(a_12 * 1000) + 0.5) AS BIGINT)) // 1000 AS VARCHAR) || '.' || lpad(CAST(abs(CAST(sign(a_12 * 1000) * floor(abs(a_12 * 1000) + 0.5) AS BIGINT)) % 1000 AS VARCHAR), 3, '0') END) || chr(9) || (CASE WHEN b_12 IS NULL THEN '' ELSE (CASE WHEN CAST(sign(b_12 * 1000) * floor(abs(b_12 * 1000) + 0.5) AS BIGINT) < 0 THEN '-' ELSE '' END) || CAST(abs(CAST(sign(b_12 * 1000) * floor(abs(b_12 * 1000) + 0.5) AS BIGINT)) // 1000 AS VARCHAR) || '.' || lpad(CAST(abs(CAST(sign(b_12 * 1000) * floor(abs(b_12 * 1000) + 0.5) AS BIGINT)) % 1000 AS VARCHAR), 3, '0') END) AS line
FROM pairs
ORDER BY line_no
