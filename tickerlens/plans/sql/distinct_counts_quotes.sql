-- Distinct tickers, dates, ticker-date keys and whole rows, and the row count.
SELECT 'ticker' AS measure, (SELECT count(*) FROM (SELECT DISTINCT ticker FROM quotes)) AS n
UNION ALL SELECT 'date', (SELECT count(*) FROM (SELECT DISTINCT date FROM quotes))
UNION ALL SELECT 'ticker_date', (SELECT count(*) FROM (SELECT DISTINCT ticker, date FROM quotes))
UNION ALL SELECT 'rows', (SELECT count(*) FROM quotes)
UNION ALL SELECT 'distinct_rows', (SELECT count(*) FROM (SELECT DISTINCT * FROM quotes))
