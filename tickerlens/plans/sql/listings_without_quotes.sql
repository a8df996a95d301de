-- Company rows whose ticker never appears in the quotes.
SELECT ticker, exchange, name, sector FROM listings
WHERE ticker <> 'ticker' AND ticker NOT IN (SELECT DISTINCT ticker FROM quotes)
