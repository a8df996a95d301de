-- Per ticker and UTC load month: rows loaded more than three days after their date.
WITH q AS (
    SELECT ticker, date, CAST(timezone('UTC', loaded_at) AS DATE) AS loaded_on
    FROM quotes WHERE date IS NOT NULL
), l AS (
    SELECT ticker, date, date_diff('day', date, loaded_on) AS delay,
           CAST(date_trunc('month', loaded_on) AS DATE) AS load_month
    FROM q
)
SELECT ticker, load_month, count(*) AS late_rows, CAST(max(delay) AS INTEGER) AS max_delay_days,
       min(date) AS oldest_date
FROM l WHERE delay > 3
GROUP BY ticker, load_month
