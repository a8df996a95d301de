-- Exact distinct values per company column, a null counting as one value.
SELECT 'ticker' AS "column", count(DISTINCT ticker) + max(CASE WHEN ticker IS NULL THEN 1 ELSE 0 END) AS "distinct" FROM listings
UNION ALL SELECT 'exchange', count(DISTINCT exchange) + max(CASE WHEN exchange IS NULL THEN 1 ELSE 0 END) FROM listings
UNION ALL SELECT 'name', count(DISTINCT name) + max(CASE WHEN name IS NULL THEN 1 ELSE 0 END) FROM listings
UNION ALL SELECT 'sector', count(DISTINCT sector) + max(CASE WHEN sector IS NULL THEN 1 ELSE 0 END) FROM listings
UNION ALL SELECT 'industry', count(DISTINCT industry) + max(CASE WHEN industry IS NULL THEN 1 ELSE 0 END) FROM listings
