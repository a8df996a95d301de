-- Trades that buy when the 50-day average close rises above the 200-day average and sell when it no longer is.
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
), averages AS (
    SELECT ticker, date, close, row_number() OVER (PARTITION BY ticker ORDER BY date) AS n,
           sum(exact) OVER (PARTITION BY ticker ORDER BY date ROWS 49 PRECEDING) AS sum50,
           sum(exact) OVER (PARTITION BY ticker ORDER BY date ROWS 199 PRECEDING) AS sum200
    FROM (SELECT *, CAST(round(close, 4) AS DECIMAL(28, 4)) AS exact FROM priced)
), signals AS (
    SELECT ticker, date, close, n, 4 * sum50 > sum200 AS above FROM averages WHERE n >= 200
), buys AS (
    SELECT b.* FROM signals b JOIN signals a ON a.ticker = b.ticker AND a.n = b.n - 1 WHERE b.above AND NOT a.above
), ends AS (
    SELECT b.ticker, b.date, min(s.n) AS n FROM buys b JOIN signals s ON s.ticker = b.ticker AND s.n > b.n AND NOT s.above
    GROUP BY b.ticker, b.date
)
SELECT b.ticker, b.date AS buy_date, b.close AS buy_close, s.date AS sell_date, s.close AS sell_close,
       ((s.close - b.close) / b.close) * 100 AS pct
FROM buys b LEFT JOIN ends e ON e.ticker = b.ticker AND e.date = b.date
LEFT JOIN signals s ON s.ticker = e.ticker AND s.n = e.n
