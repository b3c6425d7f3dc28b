-- Price rule suite per ticker and UTC fetch day; NULL and NaN are missing.
WITH b AS (
    SELECT *, CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS batch_date,
           (open IS NOT NULL AND NOT isnan(open)) AS o_ok, (high IS NOT NULL AND NOT isnan(high)) AS h_ok,
           (low IS NOT NULL AND NOT isnan(low)) AS l_ok, (close IS NOT NULL AND NOT isnan(close)) AS c_ok
    FROM price_bars),
f AS (
    SELECT ticker, batch_date, count(*) AS row_count,
           coalesce(bool_or(o_ok AND open < 0.01), false) AS r1,
           coalesce(bool_or(h_ok AND high < 0.01), false) AS r2,
           coalesce(bool_or(l_ok AND low < 0.01), false) AS r3,
           coalesce(bool_or(c_ok AND close < 0.01), false) AS r4,
           coalesce(bool_or(NOT o_ok), false) AS r5,
           coalesce(bool_or(NOT c_ok), false) AS r6,
           coalesce(bool_or(volume IS NOT NULL AND volume < 0), false) AS r7,
           coalesce(bool_or((l_ok AND o_ok AND low > open) OR (l_ok AND c_ok AND low > close)
                            OR (h_ok AND o_ok AND high < open) OR (h_ok AND c_ok AND high < close)), false) AS r8
    FROM b GROUP BY ticker, batch_date)
SELECT ticker, batch_date, row_count,
       list_filter([
           CASE WHEN r1 THEN 'expect_column_values_to_be_between:Open' END,
           CASE WHEN r2 THEN 'expect_column_values_to_be_between:High' END,
           CASE WHEN r3 THEN 'expect_column_values_to_be_between:Low' END,
           CASE WHEN r4 THEN 'expect_column_values_to_be_between:Close' END,
           CASE WHEN r5 THEN 'expect_column_values_to_not_be_null:Open' END,
           CASE WHEN r6 THEN 'expect_column_values_to_not_be_null:Close' END,
           CASE WHEN r7 THEN 'expect_column_values_to_be_between:Volume' END,
           CASE WHEN r8 THEN 'expect_ohlc_consistency:multi-column' END], lambda x: x IS NOT NULL) AS failed_rules,
       NOT (r1 OR r2 OR r3 OR r4 OR r5 OR r6 OR r7 OR r8) AS passed
FROM f
