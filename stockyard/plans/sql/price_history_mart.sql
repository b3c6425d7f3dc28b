-- Staged daily bars, for serving.
SELECT ticker, trade_date, open AS open_price, high AS high_price, low AS low_price, close AS close_price, volume
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY ticker, trade_date
        ORDER BY fetched_at DESC, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST,
                 close DESC NULLS LAST, volume DESC NULLS LAST, dividends DESC NULLS LAST,
                 stock_splits DESC NULLS LAST) AS rn
    FROM price_bars)
WHERE rn = 1
