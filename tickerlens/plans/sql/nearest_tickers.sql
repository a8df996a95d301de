-- For each ticker, the ten others whose monthly returns of 2017 stayed closest to its own.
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
    SELECT x.ticker, y.ticker AS neighbour, max(abs(x.pm - y.pm)) AS gap
    FROM v x JOIN v y ON x.month = y.month AND x.ticker <> y.ticker
    GROUP BY x.ticker, y.ticker
)
SELECT ticker, CAST(row_number() OVER (PARTITION BY ticker ORDER BY gap, neighbour) AS INTEGER) AS nearness,
       neighbour, CAST(gap AS DOUBLE) / 1000 AS gap
FROM gaps QUALIFY nearness <= 10
