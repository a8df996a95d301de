-- Per ticker and year: volatility of daily returns and beta to the summed closes of all tickers.
WITH merged AS (
    SELECT ticker, date, loaded_at,
           max(open) AS open, max(close) AS close, max(adj_close) AS adj_close,
           min(low) AS low, max(high) AS high, max(volume) AS volume
    FROM quotes WHERE date IS NOT NULL
    GROUP BY ticker, date, loaded_at
), settled AS (
    SELECT * FROM merged
    QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY ticker, date)
), priced AS (
    SELECT ticker, date, close FROM settled WHERE close > 0
), days AS (
    SELECT date, row_number() OVER (ORDER BY date) AS n FROM (SELECT DISTINCT date FROM priced)
), numbered AS (
    SELECT ticker, date, close, n FROM priced JOIN days USING (date)
), steps AS (
    SELECT b.ticker, b.date, a.close AS p, b.close AS c, ((b.close - a.close) / a.close) * 100 AS pct
    FROM numbered b JOIN numbered a ON a.ticker = b.ticker AND a.n = b.n - 1
), market AS (
    SELECT date, ((sum(c) - sum(p)) / sum(p)) * 100 AS market FROM steps GROUP BY date
)
SELECT ticker, CAST(year(date) AS INTEGER) AS year, count(*) AS returns, stddev_samp(pct) AS volatility,
       CASE WHEN var_samp(market) <> 0 THEN covar_samp(pct, market) / var_samp(market) END AS beta
FROM steps JOIN market USING (date)
GROUP BY ticker, year(date) HAVING count(*) >= 2
