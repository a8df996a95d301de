-- Quote and company records of mixed files, told apart by field count.
WITH m AS (
    SELECT line_id, string_split(rtrim(line, chr(13)), ',') AS f
    FROM quote_lines WHERE starts_with(file, 'mixed_')
), k AS (
    SELECT line_id, f, CASE len(f) WHEN 8 THEN 'quote' WHEN 6 THEN 'company' END AS kind FROM m
    WHERE len(f) IN (6, 8) AND f[1] NOT IN ('ticker', 'id')
)
SELECT line_id, kind,
       CASE WHEN kind = 'quote' THEN f[1] ELSE f[2] END AS ticker,
       CASE WHEN kind = 'quote' THEN CASE WHEN regexp_matches(f[8], '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(f[8] AS DATE) END END AS date,
       CASE WHEN kind = 'quote' THEN CASE WHEN regexp_matches(f[3], '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(f[3] AS DOUBLE) END END AS close,
       CASE WHEN kind = 'company' AND f[5] NOT IN ('', 'nan', 'N/A', 'None') THEN f[5] END AS sector
FROM k
