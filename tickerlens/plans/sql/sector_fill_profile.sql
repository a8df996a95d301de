-- Rows per sector before cleaning, after the voting fill and after the known-only fill.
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
), by_votes AS (
    SELECT name, sector AS fill FROM votes
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY n DESC, sector IS NULL DESC, sector DESC) = 1
), by_known AS (
    SELECT name, sector AS fill FROM votes WHERE sector IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY n DESC, sector DESC) = 1
), raw AS (
    SELECT CASE WHEN sector IN ('', 'nan', 'N/A', 'None') THEN NULL ELSE sector END AS sector
    FROM listings WHERE ticker <> 'ticker'
), versions AS (
    SELECT sector, 1 AS b, 0 AS v, 0 AS k FROM raw
    UNION ALL
    SELECT coalesce(base.sector, by_votes.fill), 0, 1, 0 FROM base LEFT JOIN by_votes ON base.name = by_votes.name
    UNION ALL
    SELECT coalesce(base.sector, by_known.fill), 0, 0, 1 FROM base LEFT JOIN by_known ON base.name = by_known.name
)
SELECT sector, CAST(sum(b) AS BIGINT) AS before, CAST(sum(v) AS BIGINT) AS after_votes,
       CAST(sum(k) AS BIGINT) AS after_known
FROM versions GROUP BY sector
