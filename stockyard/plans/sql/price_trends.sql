-- Averages over bars, range and change over calendar days, for every bar with a close.
WITH bars AS (SELECT ticker, trade_date, close_price FROM @stage_prices WHERE close_price IS NOT NULL AND NOT isnan(close_price)),
numbered AS (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY trade_date) AS n FROM bars),
based AS (
    SELECT b.*, o.close_price AS base
    FROM numbered b ASOF LEFT JOIN bars o ON b.ticker = o.ticker AND b.trade_date - 364 >= o.trade_date)
SELECT b.ticker, b.trade_date, b.close_price,
       CASE WHEN b.n >= 50 THEN (SELECT avg(o.close_price) FROM numbered o WHERE o.ticker = b.ticker AND o.n BETWEEN b.n - 49 AND b.n) END AS average_50,
       CASE WHEN b.n >= 200 THEN (SELECT avg(o.close_price) FROM numbered o WHERE o.ticker = b.ticker AND o.n BETWEEN b.n - 199 AND b.n) END AS average_200,
       max(b.close_price) OVER year AS high_52w, min(b.close_price) OVER year AS low_52w,
       CASE WHEN base <> 0 THEN 100 * (b.close_price / base - 1) END AS change_52w_pct
FROM based b
WINDOW year AS (PARTITION BY b.ticker ORDER BY b.trade_date RANGE BETWEEN INTERVAL 363 DAYS PRECEDING AND CURRENT ROW)
