-- Most frequent sector per company name, null voting and winning ties.
WITH base AS (
    SELECT ticker,
           replace(CASE WHEN exchange IN ('', 'nan', 'N/A', 'None') THEN NULL ELSE exchange END, ',', ' ') AS exchange,
           replace(CASE WHEN name IN ('', 'nan', 'N/A', 'None') THEN NULL ELSE name END, ',', ' ') AS name,
           replace(CASE WHEN sector IN ('', 'nan', 'N/A', 'None') THEN NULL ELSE sector END, ',', ' ') AS sector,
           replace(CASE WHEN industry IN ('', 'nan', 'N/A', 'None') THEN NULL ELSE industry END, ',', ' ') AS industry
    FROM listings
    WHERE ticker <> 'ticker'
), votes AS (
    SELECT name, sector, count(*) AS n FROM base WHERE name IS NOT NULL GROUP BY name, sector
), tops AS (
    SELECT name, max(n) AS top FROM votes GROUP BY name
), ties AS (
    SELECT v.name, count(*) AS k FROM votes v JOIN tops t ON v.name = t.name AND v.n = t.top GROUP BY v.name
), winner AS (
    SELECT name, sector, n FROM votes
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY n DESC, sector IS NULL DESC, sector DESC) = 1
)
SELECT w.name, w.sector AS mode, w.n AS votes, t.k > 1 AS tied
FROM winner w JOIN ties t ON w.name = t.name
