-- Settled quotes of tickers with a known cleaned sector, with that sector.
WITH merged AS (
    SELECT ticker, date, loaded_at,
           max(open) AS open, max(close) AS close, max(adj_close) AS adj_close,
           min(low) AS low, max(high) AS high, max(volume) AS volume
    FROM quotes WHERE date IS NOT NULL
    GROUP BY ticker, date, loaded_at
), settled AS (
    SELECT * FROM merged
    QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY ticker, date)
), base AS (
    SELECT ticker,
           replace(CASE WHEN exchange IN ('', 'nan', 'N/A', 'None') THEN NULL ELSE exchange END, ',', ' ') AS exchange,
           replace(CASE WHEN name IN ('', 'nan', 'N/A', 'None') THEN NULL ELSE name END, ',', ' ') AS name,
           replace(CASE WHEN sector IN ('', 'nan', 'N/A', 'None') THEN NULL ELSE sector END, ',', ' ') AS sector,
           replace(CASE WHEN industry IN ('', 'nan', 'N/A', 'None') THEN NULL ELSE industry END, ',', ' ') AS industry
    FROM listings WHERE ticker <> 'ticker'
), votes AS (
    SELECT name, sector, count(*) AS n FROM base WHERE name IS NOT NULL GROUP BY name, sector
), winner AS (
    SELECT name, sector AS fill FROM votes
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY n DESC, sector IS NULL DESC, sector DESC) = 1
), companies AS (
    SELECT b.ticker, b.exchange, b.name, coalesce(b.sector, w.fill) AS sector, b.industry
    FROM base b LEFT JOIN winner w ON b.name = w.name
), attached AS (
    SELECT s.ticker, s.date, s.close, s.volume, c.sector
    FROM settled s JOIN companies c ON s.ticker = c.ticker WHERE c.sector IS NOT NULL
)
SELECT * FROM attached
