-- Rejected raw price lines with the reason (headers are dropped, not quarantined).
WITH p AS (
    SELECT line_id, file, line_no, line, rtrim(CASE WHEN starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END, chr(13)) AS text
    FROM quote_lines WHERE starts_with(file, 'prices_')
), f AS (
    SELECT line_id, file, line_no, line, text, list_transform(string_split(text, ','), lambda x: trim(x)) AS f FROM p
), c AS (
    SELECT *, CASE
        WHEN f[1] = 'ticker' THEN 'header'
        WHEN trim(text) = '' THEN 'blank'
        WHEN len(f) <> 8 THEN 'field_count'
        WHEN f[1] = '' THEN 'no_ticker'
        WHEN (CASE WHEN regexp_matches(f[8], '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(f[8] AS DATE) END) IS NULL THEN 'bad_date'
        ELSE 'accepted' END AS outcome
    FROM f
)
SELECT line_id, file, line_no, line, outcome AS reason
FROM c WHERE outcome NOT IN ('accepted', 'header')
