-- Company records breaking a failed company rule, blamed on the last such rule.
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
x AS (
    SELECT k.*, k.sym IS NULL AS x1, d.sym IS NOT NULL AS x2
    FROM k LEFT JOIN d ON k.ticker = d.ticker AND k.fetched_at = d.fetched_at AND k.sym = d.sym),
v AS (
    SELECT ticker, fetched_at, bool_or(x1) AS f1, bool_or(x2) AS f2, bool_or(x3) AS f3, bool_or(x4) AS f4,
           bool_or(x5) AS f5, bool_or(x6) AS f6, bool_or(x7) AS f7
    FROM x GROUP BY ALL),
j AS (
    SELECT x.*, CASE
        WHEN x7 AND f7 THEN 'expect_column_values_to_be_between|currentPrice'
        WHEN x6 AND f6 THEN 'expect_column_values_to_not_be_null|currentPrice'
        WHEN x5 AND f5 THEN 'expect_column_values_to_not_be_null|industry'
        WHEN x4 AND f4 THEN 'expect_column_values_to_not_be_null|sector'
        WHEN x3 AND f3 THEN 'expect_column_values_to_not_be_null|exchange'
        WHEN x2 AND f2 THEN 'expect_column_values_to_be_unique|symbol'
        WHEN x1 AND f1 THEN 'expect_column_values_to_not_be_null|symbol' END AS blame
    FROM x JOIN v USING (ticker, fetched_at))
SELECT ticker, fetched_at, payload, split_part(blame, '|', 1) AS failed_expectation,
       split_part(blame, '|', 2) AS failed_column, 'company_info' AS source,
       TIMESTAMP '2026-01-02 23:00:00' AS quarantined_at
FROM j WHERE blame IS NOT NULL
