-- Keys delivered more than once, with copies, loads, distinct closes and conflicts.
WITH q AS (SELECT * FROM quotes WHERE date IS NOT NULL),
d AS (
    SELECT ticker, open, close, adj_close, low, high, volume, date, loaded_at, count(*) AS n
    FROM q GROUP BY ALL
), latest AS (
    SELECT ticker, date, max(loaded_at) AS ml FROM q GROUP BY ticker, date
)
SELECT d.ticker, d.date, CAST(sum(d.n) AS BIGINT) AS "rows", count(*) AS distinct_rows,
       count(DISTINCT d.loaded_at) AS loads, count(DISTINCT d.close) AS closes,
       count(*) FILTER (WHERE d.loaded_at = l.ml) > 1 AS conflicting
FROM d JOIN latest l ON d.ticker = l.ticker AND d.date = l.date
GROUP BY d.ticker, d.date
HAVING sum(d.n) > 1
