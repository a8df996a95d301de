-- Every version of every quote, from the load that brought it to the load that replaced it.
WITH merged AS (
    SELECT ticker, date, loaded_at,
           max(open) AS open, max(close) AS close, max(adj_close) AS adj_close,
           min(low) AS low, max(high) AS high, max(volume) AS volume
    FROM quotes WHERE date IS NOT NULL
    GROUP BY ticker, date, loaded_at
), compared AS (
    SELECT *, row_number() OVER loads = 1
           OR open IS DISTINCT FROM lag(open) OVER loads OR close IS DISTINCT FROM lag(close) OVER loads
           OR adj_close IS DISTINCT FROM lag(adj_close) OVER loads OR low IS DISTINCT FROM lag(low) OVER loads
           OR high IS DISTINCT FROM lag(high) OVER loads OR volume IS DISTINCT FROM lag(volume) OVER loads AS changed
    FROM merged WINDOW loads AS (PARTITION BY ticker, date ORDER BY loaded_at)
)
SELECT ticker, date, CAST(row_number() OVER loads AS INTEGER) AS version, open, close, adj_close, low, high, volume,
       loaded_at AS valid_from, lead(loaded_at) OVER loads AS valid_to
FROM compared WHERE changed WINDOW loads AS (PARTITION BY ticker, date ORDER BY loaded_at)
