-- Trading days strictly inside a ticker's quoted span on which it has no quote.
WITH k AS (SELECT DISTINCT ticker, date FROM quotes WHERE date IS NOT NULL),
days AS (SELECT DISTINCT date FROM k),
span AS (SELECT ticker, min(date) AS f, max(date) AS l FROM k GROUP BY ticker)
SELECT s.ticker, d.date
FROM span s JOIN days d ON d.date > s.f AND d.date < s.l
WHERE NOT EXISTS (SELECT 1 FROM k WHERE k.ticker = s.ticker AND k.date = d.date)
