-- Similar pairs of 2017 with each ticker's own first and last usable close per month.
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
), o AS (
    SELECT ticker, CAST(month(date) AS INTEGER) AS month,
           arg_min(close, date) FILTER (WHERE close IS NOT NULL) AS sc,
           arg_max(close, date) FILTER (WHERE close IS NOT NULL) AS ec
    FROM s GROUP BY ticker, month(date)
), r AS (
    SELECT ticker, month, CAST(sign((((ec - sc) / sc) * 100) * 1000) * floor(abs((((ec - sc) / sc) * 100) * 1000) + 0.5) AS BIGINT) AS pm FROM o
    WHERE sc IS NOT NULL AND sc <> 0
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
