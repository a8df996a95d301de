-- Per year and fifth of the tickers by return: their mean return, and that of the next year.
WITH returns AS (
    WITH merged AS (
        SELECT ticker, date, loaded_at,
               max(open) AS open, max(close) AS close, max(adj_close) AS adj_close,
               min(low) AS low, max(high) AS high, max(volume) AS volume
        FROM quotes WHERE date IS NOT NULL
        GROUP BY ticker, date, loaded_at
    ), settled AS (
        SELECT * FROM merged
        QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY ticker, date)
    ), bounds AS (
        SELECT year(date) AS y, min(date) AS first_date, max(date) AS last_date
        FROM quotes WHERE date IS NOT NULL GROUP BY year(date)
    )
    SELECT a.ticker, CAST(b.y AS INTEGER) AS year, a.close AS start_close, z.close AS end_close,
           ((z.close - a.close) / a.close) * 100 AS pct
    FROM bounds b
    JOIN settled a ON a.date = b.first_date
    JOIN settled z ON z.date = b.last_date AND z.ticker = a.ticker
    WHERE a.close IS NOT NULL AND z.close IS NOT NULL AND a.close <> 0
), ranked AS (
    SELECT *, CAST(1 + floor(5 * (row_number() OVER (PARTITION BY year ORDER BY pct DESC, ticker) - 1)
                             / count(*) OVER (PARTITION BY year)) AS INTEGER) AS rank_group
    FROM returns
)
SELECT r.year, r.rank_group, count(*) AS tickers, avg(r.pct) AS pct, count(l.pct) AS followed, avg(l.pct) AS next_pct
FROM ranked r LEFT JOIN returns l ON l.ticker = r.ticker AND l.year = r.year + 1
GROUP BY r.year, r.rank_group
