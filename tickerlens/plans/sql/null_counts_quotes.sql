-- Null count per column of the delivered quotes.
SELECT 'ticker' AS "column", count(*) FILTER (WHERE ticker IS NULL) AS nulls, count(*) AS "rows" FROM quotes
UNION ALL
SELECT 'open' AS "column", count(*) FILTER (WHERE open IS NULL) AS nulls, count(*) AS "rows" FROM quotes
UNION ALL
SELECT 'close' AS "column", count(*) FILTER (WHERE close IS NULL) AS nulls, count(*) AS "rows" FROM quotes
UNION ALL
SELECT 'adj_close' AS "column", count(*) FILTER (WHERE adj_close IS NULL) AS nulls, count(*) AS "rows" FROM quotes
UNION ALL
SELECT 'low' AS "column", count(*) FILTER (WHERE low IS NULL) AS nulls, count(*) AS "rows" FROM quotes
UNION ALL
SELECT 'high' AS "column", count(*) FILTER (WHERE high IS NULL) AS nulls, count(*) AS "rows" FROM quotes
UNION ALL
SELECT 'volume' AS "column", count(*) FILTER (WHERE volume IS NULL) AS nulls, count(*) AS "rows" FROM quotes
UNION ALL
SELECT 'date' AS "column", count(*) FILTER (WHERE date IS NULL) AS nulls, count(*) AS "rows" FROM quotes
UNION ALL
SELECT 'loaded_at' AS "column", count(*) FILTER (WHERE loaded_at IS NULL) AS nulls, count(*) AS "rows" FROM quotes
