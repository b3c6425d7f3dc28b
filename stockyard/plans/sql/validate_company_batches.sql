-- Company rule suite per ticker and fetch time; a payload that is not a JSON object has every key missing.
WITH r AS (
    SELECT ticker, fetched_at, payload,
           coalesce(json_valid(payload), false) AS valid
    FROM company_payloads),
o AS (
    SELECT *, valid AND json_type(CASE WHEN valid THEN payload ELSE '{}' END) = 'OBJECT' AS is_obj,
           CASE WHEN valid THEN payload ELSE '{}' END AS pj
    FROM r),
k AS (
    SELECT *,
           CASE WHEN is_obj AND coalesce(json_type(pj, '$.symbol'), 'NULL') <> 'NULL'
                THEN CAST(json_extract(pj, '$.symbol') AS VARCHAR) END AS sym,
           NOT (is_obj AND coalesce(json_type(pj, '$.exchange'), 'NULL') <> 'NULL') AS x3,
           NOT (is_obj AND coalesce(json_type(pj, '$.sector'), 'NULL') <> 'NULL') AS x4,
           NOT (is_obj AND coalesce(json_type(pj, '$.industry'), 'NULL') <> 'NULL') AS x5,
           NOT (is_obj AND coalesce(json_type(pj, '$.currentPrice'), 'NULL') <> 'NULL') AS x6,
           coalesce(is_obj AND json_type(pj, '$.currentPrice') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT', 'INTEGER')
                    AND CAST(json_extract(pj, '$.currentPrice') AS DOUBLE) < 0.01, false) AS x7
    FROM o),
d AS (SELECT ticker, fetched_at, sym FROM k WHERE sym IS NOT NULL GROUP BY ALL HAVING count(*) > 1),
f AS (
    SELECT k.ticker, k.fetched_at, count(*) AS row_count, bool_or(k.sym IS NULL) AS r1,
           bool_or(d.sym IS NOT NULL) AS r2, bool_or(x3) AS r3, bool_or(x4) AS r4, bool_or(x5) AS r5,
           bool_or(x6) AS r6, bool_or(x7) AS r7
    FROM k LEFT JOIN d ON k.ticker = d.ticker AND k.fetched_at = d.fetched_at AND k.sym = d.sym
    GROUP BY k.ticker, k.fetched_at)
SELECT ticker, fetched_at, row_count,
       list_filter([CASE WHEN r1 THEN 'expect_column_values_to_not_be_null:symbol' END,
                    CASE WHEN r2 THEN 'expect_column_values_to_be_unique:symbol' END,
                    CASE WHEN r3 THEN 'expect_column_values_to_not_be_null:exchange' END,
                    CASE WHEN r4 THEN 'expect_column_values_to_not_be_null:sector' END,
                    CASE WHEN r5 THEN 'expect_column_values_to_not_be_null:industry' END,
                    CASE WHEN r6 THEN 'expect_column_values_to_not_be_null:currentPrice' END,
                    CASE WHEN r7 THEN 'expect_column_values_to_be_between:currentPrice' END],
                   lambda x: x IS NOT NULL) AS failed_rules,
       NOT (r1 OR r2 OR r3 OR r4 OR r5 OR r6 OR r7) AS passed
FROM f
