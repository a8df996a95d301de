-- Distinct tickers quoted per year, overall and per cleaned sector.
WITH base AS (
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
), ty AS (
    SELECT DISTINCT ticker, CAST(year(date) AS INTEGER) AS year FROM quotes WHERE date IS NOT NULL
)
SELECT year, CAST(NULL AS VARCHAR) AS sector, count(*) AS tickers FROM ty GROUP BY year
UNION ALL
SELECT ty.year, c.sector, count(*) FROM ty JOIN companies c ON ty.ticker = c.ticker
WHERE c.sector IS NOT NULL GROUP BY ty.year, c.sector
