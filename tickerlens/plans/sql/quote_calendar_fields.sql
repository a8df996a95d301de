-- Calendar fields of every settled quote (UTC).
SELECT DISTINCT ticker, date,
       CAST(year(date) AS INTEGER) AS year,
       CAST(month(date) AS INTEGER) AS month,
       CAST(isodow(date) AS INTEGER) AS weekday,
       CAST((date - DATE '1970-01-01') AS BIGINT) * 86400 AS epoch_seconds,
       strftime(date, '%Y-%m-%d') AS iso
FROM quotes
WHERE date IS NOT NULL
