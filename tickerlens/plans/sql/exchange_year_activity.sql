-- Per exchange and year: tickers quoted, total volume, median yearly ticker return.
WITH merged AS (
    SELECT ticker, date, loaded_at,
           max(open) AS open, max(close) AS close, max(adj_close) AS adj_close,
           min(low) AS low, max(high) AS high, max(volume) AS volume
    FROM quotes WHERE date IS NOT NULL
    GROUP BY ticker, date, loaded_at
), settled AS (
    SELECT * FROM merged
    QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY ticker, date)
), base AS (
    SELECT ticker,
           replace(CASE WHEN exchange IN ('', 'nan', 'N/A', 'None') THEN NULL ELSE exchange END, ',', ' ') AS exchange,
           replace(CASE WHEN name IN ('', 'nan', 'N/A', 'None') THEN NULL ELSE name END, ',', ' ') AS name,
           replace(CASE WHEN sector IN ('', 'nan', 'N/A', 'None') THEN NULL ELSE sector END, ',', ' ') AS sector,
           replace(CASE WHEN industry IN ('', 'nan', 'N/A', 'None') THEN NULL ELSE industry END, ',', ' ') AS industry
    FROM listings WHERE ticker <> 'ticker'
), votes AS (
    SELECT name, sector, count(*) AS n FROM base WHERE name IS NOT NULL GROUP BY name, sector
), winner AS (
    SELECT name, sector AS fill FROM votes
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY n DESC, sector IS NULL DESC, sector DESC) = 1
), companies AS (
    SELECT b.ticker, b.exchange, b.name, coalesce(b.sector, w.fill) AS sector, b.industry
    FROM base b LEFT JOIN winner w ON b.name = w.name
), year_bounds AS (
    SELECT year(date) AS y, min(date) AS first_date, max(date) AS last_date
    FROM quotes WHERE date IS NOT NULL GROUP BY year(date)
), r AS (
    SELECT a.ticker, b.y, ((z.close - a.close) / a.close) * 100 AS pct
    FROM year_bounds b
    JOIN settled a ON a.date = b.first_date
    JOIN settled z ON z.date = b.last_date AND z.ticker = a.ticker
    WHERE a.close IS NOT NULL AND z.close IS NOT NULL AND a.close <> 0
), ty AS (
    SELECT s.ticker, year(s.date) AS y, sum(s.volume) AS vol
    FROM settled s GROUP BY s.ticker, year(s.date)
)
SELECT c.exchange, CAST(ty.y AS INTEGER) AS year, count(*) AS tickers, CAST(sum(ty.vol) AS BIGINT) AS volume,
       median(r.pct) AS median_pct
FROM ty JOIN companies c ON ty.ticker = c.ticker
LEFT JOIN r ON r.ticker = ty.ticker AND r.y = ty.y
WHERE c.exchange IS NOT NULL
GROUP BY c.exchange, ty.y
