-- Quarantined rows and tickers by source and failed rule across the four suites.
WITH pb AS (WITH b AS (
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
FROM j WHERE blame IS NOT NULL),
cb AS (WITH r AS (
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
FROM j WHERE blame IS NOT NULL),
nb AS (WITH b AS (SELECT *, CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS batch_date FROM news_items),
d AS (SELECT ticker, batch_date, link FROM b WHERE link IS NOT NULL GROUP BY ALL HAVING count(*) > 1),
r AS (
    SELECT b.*, b.title IS NULL AS x1, b.published IS NULL AS x2, d.link IS NOT NULL AS x3
    FROM b LEFT JOIN d ON b.ticker = d.ticker AND b.batch_date = d.batch_date AND b.link = d.link),
v AS (SELECT ticker, batch_date, bool_or(x1) AS f1, bool_or(x2) AS f2, bool_or(x3) AS f3 FROM r GROUP BY ALL),
j AS (
    SELECT r.*, CASE WHEN x3 AND f3 THEN 'expect_column_values_to_be_unique|link'
                     WHEN x2 AND f2 THEN 'expect_column_values_to_not_be_null|published'
                     WHEN x1 AND f1 THEN 'expect_column_values_to_not_be_null|title' END AS blame
    FROM r JOIN v USING (ticker, batch_date))
SELECT ticker, id, summary, title, link, published, source, fetched_at,
       split_part(blame, '|', 1) AS failed_expectation, split_part(blame, '|', 2) AS failed_column,
       'rss_news' AS quarantine_source, TIMESTAMP '2026-01-02 23:00:00' AS quarantined_at
FROM j WHERE blame IS NOT NULL),
sb AS (WITH melted AS (WITH u AS (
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
FROM j WHERE blame IS NOT NULL),
r AS (
    SELECT ticker, source, failed_expectation, failed_column FROM pb
    UNION ALL SELECT ticker, source, failed_expectation, failed_column FROM cb
    UNION ALL SELECT ticker, source, failed_expectation, failed_column FROM sb
    UNION ALL SELECT ticker, quarantine_source, failed_expectation, failed_column FROM nb)
SELECT source, failed_expectation, failed_column, count(*) AS rows, count(DISTINCT ticker) AS tickers
FROM r GROUP BY ALL
