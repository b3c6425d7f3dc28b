-- Bars that landed more than once with different values.
WITH v AS (
    SELECT ticker, trade_date,
           count(DISTINCT (open, high, low, close, volume, dividends, stock_splits)) AS versions,
           arg_min_null(close, (fetched_at, close IS NULL, coalesce(close, 0))) AS first_close,
           arg_max_null(close, (fetched_at, close IS NOT NULL, coalesce(close, 0))) AS last_close,
           min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
    FROM price_bars GROUP BY ticker, trade_date)
SELECT * FROM v WHERE versions >= 2
