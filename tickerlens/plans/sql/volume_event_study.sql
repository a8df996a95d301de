-- Mean return beyond the market's, 10 trading dates before to 20 after a ticker's volume exceeds three times its 20-day mean.
WITH merged AS (
    SELECT ticker, date, loaded_at,
           max(open) AS open, max(close) AS close, max(adj_close) AS adj_close,
           min(low) AS low, max(high) AS high, max(volume) AS volume
    FROM quotes WHERE date IS NOT NULL
    GROUP BY ticker, date, loaded_at
), priced AS (
    SELECT ticker, date, close, volume FROM (
        SELECT * FROM merged QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY ticker, date)
    ) WHERE close > 0
), days AS (
    SELECT date, row_number() OVER (ORDER BY date) AS n FROM (SELECT DISTINCT date FROM priced)
), numbered AS (
    SELECT ticker, n, close, volume FROM priced JOIN days USING (date)
), steps AS (
    SELECT b.ticker, b.n, a.close AS p, b.close AS c, ((b.close - a.close) / a.close) * 100 AS pct
    FROM numbered b JOIN numbered a ON a.ticker = b.ticker AND a.n = b.n - 1
), market AS (
    SELECT n, ((sum(c) - sum(p)) / sum(p)) * 100 AS market FROM steps GROUP BY n
), events AS (
    SELECT e.ticker, e.n FROM numbered e JOIN numbered b ON b.ticker = e.ticker AND b.n BETWEEN e.n - 20 AND e.n - 1
    WHERE e.volume IS NOT NULL
    GROUP BY e.ticker, e.n, e.volume
    HAVING count(b.volume) = 20 AND 20 * CAST(e.volume AS HUGEINT) > 3 * sum(b.volume)
), effects AS (
    SELECT o.day_offset, count(s.pct) AS events, avg(s.pct - m.market) AS abnormal
    FROM (SELECT CAST(range AS INTEGER) AS day_offset FROM range(-10, 21)) o
    LEFT JOIN events e ON true
    LEFT JOIN steps s ON s.ticker = e.ticker AND s.n = e.n + o.day_offset
    LEFT JOIN market m ON m.n = s.n
    GROUP BY o.day_offset
)
SELECT day_offset, events, abnormal, sum(coalesce(abnormal, 0)) OVER (ORDER BY day_offset) AS cumulative FROM effects
