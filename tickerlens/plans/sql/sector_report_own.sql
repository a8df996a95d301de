-- Sector report with each ticker's and sector's own first and last usable dates.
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
), s AS (
    SELECT settled.*, c.sector FROM settled JOIN companies c ON settled.ticker = c.ticker
    WHERE c.sector IS NOT NULL AND date BETWEEN DATE '2009-01-01' AND DATE '2018-12-31'
), tr AS (
    SELECT ticker, sector, CAST(year(date) AS INTEGER) AS year,
           arg_min(close, date) FILTER (WHERE close IS NOT NULL) AS sc,
           arg_max(close, date) FILTER (WHERE close IS NOT NULL) AS ec,
           coalesce(sum(volume), 0) AS vol
    FROM s GROUP BY ticker, sector, year(date)
), trp AS (
    SELECT *, CASE WHEN sc <> 0 THEN ((ec - sc) / sc) * 100 END AS pct FROM tr
), lvl AS (
    SELECT sector, date, CAST(sum(CAST(close AS DECIMAL(38,18))) AS DOUBLE) AS level
    FROM s GROUP BY sector, date HAVING count(close) > 0
), sl AS (
    SELECT sector, CAST(year(date) AS INTEGER) AS year, arg_min(level, date) AS a, arg_max(level, date) AS z
    FROM lvl GROUP BY sector, year(date)
), g AS (
    SELECT sector, year, ticker, pct FROM trp WHERE pct IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sector, year ORDER BY pct DESC, ticker) = 1
), v AS (
    SELECT sector, year, ticker, vol FROM trp
    QUALIFY row_number() OVER (PARTITION BY sector, year ORDER BY vol DESC, ticker) = 1
)
SELECT g.sector, g.year, CASE WHEN sl.a <> 0 THEN ((sl.z - sl.a) / sl.a) * 100 END AS sector_pct,
       g.ticker AS top_gainer, g.pct AS top_gainer_pct,
       v.ticker AS top_volume_ticker, CAST(v.vol AS BIGINT) AS top_volume
FROM g JOIN v ON g.sector = v.sector AND g.year = v.year
LEFT JOIN sl ON sl.sector = g.sector AND sl.year = g.year
ORDER BY g.sector, g.year
