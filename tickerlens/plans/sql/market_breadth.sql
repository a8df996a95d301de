-- Per trading date: tickers that rose, fell, stood still, or closed beyond all their closes of the year before.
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
), compared AS (
    SELECT ticker, date, close,
           lag(close) OVER (PARTITION BY ticker ORDER BY date) AS previous,
           min(date) OVER (PARTITION BY ticker) AS first_date,
           max(close) OVER year_before AS high, min(close) OVER year_before AS low
    FROM priced
    WINDOW year_before AS (PARTITION BY ticker ORDER BY date RANGE BETWEEN INTERVAL 365 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
)
SELECT date, count(*) AS tickers,
       count(*) FILTER (close > previous) AS advances,
       count(*) FILTER (close < previous) AS declines,
       count(*) FILTER (close = previous) AS unchanged,
       count(*) FILTER (close > high AND date - first_date >= 365) AS new_highs,
       count(*) FILTER (close < low AND date - first_date >= 365) AS new_lows
FROM compared GROUP BY date
