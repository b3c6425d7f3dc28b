-- Second strict table-wide high-water load of staged prices, upserted by ticker and trade day.
WITH target AS (SELECT open AS open_price, high AS high_price, low AS low_price, close AS close_price, volume, dividends,
       stock_splits, ticker, trade_date
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY ticker, trade_date
        ORDER BY fetched_at DESC, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST,
                 close DESC NULLS LAST, volume DESC NULLS LAST, dividends DESC NULLS LAST,
                 stock_splits DESC NULLS LAST) AS rn
    FROM price_bars WHERE fetched_at < TIMESTAMPTZ '2025-12-15 00:00:00+00')
WHERE rn = 1),
full_build AS (SELECT open AS open_price, high AS high_price, low AS low_price, close AS close_price, volume, dividends,
       stock_splits, ticker, trade_date
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY ticker, trade_date
        ORDER BY fetched_at DESC, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST,
                 close DESC NULLS LAST, volume DESC NULLS LAST, dividends DESC NULLS LAST,
                 stock_splits DESC NULLS LAST) AS rn
    FROM price_bars )
WHERE rn = 1),
delta AS (SELECT * FROM full_build WHERE trade_date > (SELECT max(trade_date) FROM target)
                                      OR (SELECT max(trade_date) FROM target) IS NULL)
SELECT * FROM target t WHERE NOT EXISTS (
    SELECT 1 FROM delta d WHERE d.ticker = t.ticker AND d.trade_date = t.trade_date)
UNION ALL
SELECT * FROM delta
