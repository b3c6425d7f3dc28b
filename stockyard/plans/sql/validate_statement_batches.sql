-- Statement rule suite per ticker and statement over the melted rows.
WITH melted AS (
SELECT * FROM (WITH u AS (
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
FROM u WHERE value IS NOT NULL AND NOT isnan(value))),
f AS (
    SELECT ticker, statement, count(*) AS row_count, bool_or(label IS NULL) AS r1,
           bool_or(confidence IS NOT NULL AND NOT isnan(confidence) AND (confidence < 0 OR confidence > 1)) AS r2,
           (count(*) - count_if(value IS NULL OR isnan(value))) < 0.8 * count(*) AS r3
    FROM melted GROUP BY ticker, statement),
b AS (SELECT DISTINCT ticker, statement FROM statement_wide)
SELECT b.ticker, b.statement, coalesce(f.row_count, 0) AS row_count,
       list_filter([CASE WHEN coalesce(r1, false) THEN 'expect_column_values_to_not_be_null:label' END,
                    CASE WHEN coalesce(r2, false) THEN 'expect_column_values_to_be_between:confidence' END,
                    CASE WHEN coalesce(r3, false) THEN 'expect_column_values_to_not_be_null:value' END],
                   lambda x: x IS NOT NULL) AS failed_rules,
       NOT (coalesce(r1, false) OR coalesce(r2, false) OR coalesce(r3, false)) AS passed
FROM b LEFT JOIN f ON b.ticker = f.ticker AND b.statement = f.statement
