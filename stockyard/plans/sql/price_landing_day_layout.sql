-- Stored bars after both loads: configured tickers, latest fetch per ticker and trade day.
SELECT ticker, trade_date, open, high, low, close, volume, dividends, stock_splits
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY ticker, trade_date
        ORDER BY fetched_at DESC, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST,
                 close DESC NULLS LAST, volume DESC NULLS LAST, dividends DESC NULLS LAST,
                 stock_splits DESC NULLS LAST) AS rn
    FROM price_bars WHERE ticker IN (SELECT ticker FROM universe WHERE ticker IS NOT NULL))
WHERE rn = 1
