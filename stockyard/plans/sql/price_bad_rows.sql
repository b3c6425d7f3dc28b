-- Rows of failed price batches breaking a failed rule, blamed on the last such rule.
WITH b AS (
    SELECT *, CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS batch_date,
           (open IS NOT NULL AND NOT isnan(open)) AS o_ok, (high IS NOT NULL AND NOT isnan(high)) AS h_ok,
           (low IS NOT NULL AND NOT isnan(low)) AS l_ok, (close IS NOT NULL AND NOT isnan(close)) AS c_ok
    FROM price_bars),
r AS (
    SELECT *,
           (o_ok AND open < 0.01) AS x1, (h_ok AND high < 0.01) AS x2, (l_ok AND low < 0.01) AS x3,
           (c_ok AND close < 0.01) AS x4, (NOT o_ok) AS x5, (NOT c_ok) AS x6,
           coalesce(volume < 0, false) AS x7,
           ((l_ok AND o_ok AND low > open) OR (l_ok AND c_ok AND low > close)
            OR (h_ok AND o_ok AND high < open) OR (h_ok AND c_ok AND high < close)) AS x8
    FROM b),
v AS (
    SELECT ticker, batch_date, bool_or(x1) AS f1, bool_or(x2) AS f2, bool_or(x3) AS f3, bool_or(x4) AS f4,
           bool_or(x5) AS f5, bool_or(x6) AS f6, bool_or(x7) AS f7, bool_or(x8) AS f8
    FROM r GROUP BY ticker, batch_date),
j AS (
    SELECT r.*, CASE
        WHEN x8 AND f8 THEN 'expect_ohlc_consistency|multi-column'
        WHEN x7 AND f7 THEN 'expect_column_values_to_be_between|Volume'
        WHEN x6 AND f6 THEN 'expect_column_values_to_not_be_null|Close'
        WHEN x5 AND f5 THEN 'expect_column_values_to_not_be_null|Open'
        WHEN x4 AND f4 THEN 'expect_column_values_to_be_between|Close'
        WHEN x3 AND f3 THEN 'expect_column_values_to_be_between|Low'
        WHEN x2 AND f2 THEN 'expect_column_values_to_be_between|High'
        WHEN x1 AND f1 THEN 'expect_column_values_to_be_between|Open' END AS blame
    FROM r JOIN v USING (ticker, batch_date))
SELECT ticker, trade_date, open, high, low, close, volume, dividends, stock_splits, fetched_at,
       split_part(blame, '|', 1) AS failed_expectation, split_part(blame, '|', 2) AS failed_column,
       'yahoo_finance' AS source, TIMESTAMP '2026-01-02 23:00:00' AS quarantined_at
FROM j WHERE blame IS NOT NULL
