-- Per ticker and year: the deepest fall of the settled close from its running peak.
WITH merged AS (
    SELECT ticker, date, loaded_at,
           max(open) AS open, max(close) AS close, max(adj_close) AS adj_close,
           min(low) AS low, max(high) AS high, max(volume) AS volume
    FROM quotes WHERE date IS NOT NULL
    GROUP BY ticker, date, loaded_at
), settled AS (
    SELECT * FROM merged
    QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY ticker, date)
), d AS (
    SELECT ticker, CAST(year(date) AS INTEGER) AS year, date, close,
           max(close) OVER w AS peak
    FROM settled WHERE close IS NOT NULL
    WINDOW w AS (PARTITION BY ticker, year(date) ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), dd AS (
    SELECT *, CASE WHEN peak <> 0 THEN ((close - peak) / peak) * 100 END AS drawdown_pct FROM d
), trough AS (
    SELECT * FROM dd WHERE drawdown_pct IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ticker, year ORDER BY drawdown_pct, date) = 1
)
SELECT t.ticker, t.year,
       (SELECT min(p.date) FROM d p WHERE p.ticker = t.ticker AND p.year = t.year AND p.date <= t.date AND p.close = t.peak) AS peak_date,
       t.peak AS peak_close, t.date AS trough_date, t.close AS trough_close, t.drawdown_pct
FROM trough t
