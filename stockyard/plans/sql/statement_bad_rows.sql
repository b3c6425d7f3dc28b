-- Melted statement rows breaking a failed statement rule, blamed on the last such rule.
WITH melted AS (WITH u AS (
    UNPIVOT statement_wide
    ON COLUMNS(* EXCLUDE (ticker, statement, label, depth, is_abstract, is_total, section, confidence, fetched_at))
    INTO NAME period VALUE value)
SELECT ticker, statement, label, depth, is_abstract, is_total, section, confidence,
       CASE WHEN regexp_matches(period, '^fy_\d{4}$') THEN 'FY ' || substr(period, 4, 4)
            WHEN regexp_matches(period, '^q\d_\d{4}_\d{2}_\d{2}$') THEN
                strftime(make_date(CAST(substr(period, 4, 4) AS INTEGER), CAST(substr(period, 9, 2) AS INTEGER), 1), '%b')
                || ' ' || CAST(CAST(substr(period, 12, 2) AS INTEGER) AS VARCHAR) || ', ' || substr(period, 4, 4)
                || ' (Q' || substr(period, 2, 1) || ')'
            ELSE period END AS fiscal_year,
       CAST(value AS DOUBLE) AS value,
       TRY_CAST(regexp_extract(period, '(\d{4})', 1) AS INTEGER) AS year
FROM u WHERE value IS NOT NULL AND NOT isnan(value)),
x AS (
    SELECT *, label IS NULL AS x1,
           (confidence IS NOT NULL AND NOT isnan(confidence) AND (confidence < 0 OR confidence > 1)) AS x2,
           (value IS NULL OR isnan(value)) AS x3
    FROM melted),
v AS (
    SELECT ticker, statement, bool_or(x1) AS f1, bool_or(x2) AS f2,
           (count(*) - count_if(x3)) < 0.8 * count(*) AS f3
    FROM x GROUP BY ticker, statement),
j AS (
    SELECT x.*, CASE WHEN x3 AND f3 THEN 'expect_column_values_to_not_be_null|value'
                     WHEN x2 AND f2 THEN 'expect_column_values_to_be_between|confidence'
                     WHEN x1 AND f1 THEN 'expect_column_values_to_not_be_null|label' END AS blame
    FROM x JOIN v USING (ticker, statement))
SELECT ticker, statement, label, depth, is_abstract, is_total, section, confidence, fiscal_year, value, year,
       split_part(blame, '|', 1) AS failed_expectation, split_part(blame, '|', 2) AS failed_column,
       'sec_edgar' AS source, TIMESTAMP '2026-01-02 23:00:00' AS quarantined_at
FROM j WHERE blame IS NOT NULL
