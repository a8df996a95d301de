-- True nulls and missing spellings per company column, every row included.
SELECT 'ticker' AS "column", count(*) FILTER (WHERE ticker IS NULL) AS nulls,
       count(*) FILTER (WHERE ticker IS NULL OR ticker IN ('', 'nan', 'N/A', 'None')) AS missing,
       count(*) AS "rows"
FROM listings
UNION ALL
SELECT 'exchange' AS "column", count(*) FILTER (WHERE exchange IS NULL) AS nulls,
       count(*) FILTER (WHERE exchange IS NULL OR exchange IN ('', 'nan', 'N/A', 'None')) AS missing,
       count(*) AS "rows"
FROM listings
UNION ALL
SELECT 'name' AS "column", count(*) FILTER (WHERE name IS NULL) AS nulls,
       count(*) FILTER (WHERE name IS NULL OR name IN ('', 'nan', 'N/A', 'None')) AS missing,
       count(*) AS "rows"
FROM listings
UNION ALL
SELECT 'sector' AS "column", count(*) FILTER (WHERE sector IS NULL) AS nulls,
       count(*) FILTER (WHERE sector IS NULL OR sector IN ('', 'nan', 'N/A', 'None')) AS missing,
       count(*) AS "rows"
FROM listings
UNION ALL
SELECT 'industry' AS "column", count(*) FILTER (WHERE industry IS NULL) AS nulls,
       count(*) FILTER (WHERE industry IS NULL OR industry IN ('', 'nan', 'N/A', 'None')) AS missing,
       count(*) AS "rows"
FROM listings
