-- Distinct delivered rows breaking a price rule, one row per broken rule.
WITH d AS (SELECT DISTINCT * FROM quotes)
SELECT ticker, date, loaded_at, close, 'no_date' AS rule FROM d WHERE date IS NULL
UNION ALL
SELECT ticker, date, loaded_at, close, 'no_close' AS rule FROM d WHERE close IS NULL
UNION ALL
SELECT ticker, date, loaded_at, close, 'bad_close' AS rule FROM d WHERE close <= 0
UNION ALL
SELECT ticker, date, loaded_at, close, 'low_above_high' AS rule FROM d WHERE low > high
UNION ALL
SELECT ticker, date, loaded_at, close, 'close_outside' AS rule FROM d WHERE low IS NOT NULL AND high IS NOT NULL AND (close < low OR close > high)
UNION ALL
SELECT ticker, date, loaded_at, close, 'open_outside' AS rule FROM d WHERE (open < low OR open > high)
UNION ALL
SELECT ticker, date, loaded_at, close, 'bad_volume' AS rule FROM d WHERE volume < 0
UNION ALL
SELECT ticker, date, loaded_at, close, 'bad_adjusted' AS rule FROM d WHERE adj_close <= 0
