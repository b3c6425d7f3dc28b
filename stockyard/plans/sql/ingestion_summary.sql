-- Per source, configured tickers that succeeded, were quarantined or errored.
WITH vp AS (WITH b AS (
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
FROM f),
pf AS (SELECT ticker, batch_date, latest_date, CAST(batch_date - latest_date AS INTEGER) AS age_days,
       (batch_date - latest_date) > 3 AS stale
FROM (SELECT ticker, CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS batch_date, max(trade_date) AS latest_date
      FROM price_bars GROUP BY 1, 2)),
vc AS (WITH r AS (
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
FROM f),
vn AS (WITH b AS (SELECT *, CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS batch_date FROM news_items),
d AS (SELECT ticker, batch_date, link FROM b WHERE link IS NOT NULL GROUP BY ALL HAVING count(*) > 1),
f AS (
    SELECT b.ticker, b.batch_date, count(*) AS row_count, bool_or(title IS NULL) AS r1,
           bool_or(published IS NULL) AS r2, bool_or(d.link IS NOT NULL) AS r3
    FROM b LEFT JOIN d ON b.ticker = d.ticker AND b.batch_date = d.batch_date AND b.link = d.link
    GROUP BY b.ticker, b.batch_date)
SELECT ticker, batch_date, row_count,
       list_filter([CASE WHEN r1 THEN 'expect_column_values_to_not_be_null:title' END,
                    CASE WHEN r2 THEN 'expect_column_values_to_not_be_null:published' END,
                    CASE WHEN r3 THEN 'expect_column_values_to_be_unique:link' END], lambda x: x IS NOT NULL)
           AS failed_rules,
       NOT (r1 OR r2 OR r3) AS passed
FROM f),
nf AS (SELECT ticker, batch_date, latest_date, CAST(batch_date - latest_date AS INTEGER) AS age_days,
       (batch_date - latest_date) > 3 AS stale
FROM (SELECT ticker, CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS batch_date,
             max(CAST(published AT TIME ZONE 'UTC' AS DATE)) AS latest_date
      FROM news_items GROUP BY 1, 2)),
vs AS (WITH melted AS (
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
FROM b LEFT JOIN f ON b.ticker = f.ticker AND b.statement = f.statement),
ff AS (WITH melted AS (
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
e AS (
    SELECT ticker, max(CAST(try_strptime(trim(split_part(fiscal_year, '(', 1)), '%b %d, %Y') AS DATE)) AS latest_period_end
    FROM melted WHERE statement = 'income' GROUP BY ticker),
t AS (SELECT DISTINCT ticker FROM statement_wide)
SELECT t.ticker, e.latest_period_end, CAST(DATE '2026-01-02' - e.latest_period_end AS INTEGER) AS age_days,
       (DATE '2026-01-02' - e.latest_period_end) > 120 AS stale
FROM t LEFT JOIN e ON t.ticker = e.ticker),
u AS (SELECT DISTINCT ticker FROM universe WHERE ticker IS NOT NULL),
missing_statement AS (
    SELECT u.ticker FROM u CROSS JOIN (VALUES ('income'), ('balance'), ('cash')) s(statement)
    WHERE NOT EXISTS (SELECT 1 FROM statement_wide w WHERE w.ticker = u.ticker AND w.statement = s.statement)),
price_bad AS (SELECT ticker FROM vp WHERE NOT passed UNION SELECT ticker FROM pf WHERE stale
              UNION SELECT ticker FROM vc WHERE NOT passed),
news_bad AS (SELECT ticker FROM vn WHERE NOT passed UNION SELECT ticker FROM nf WHERE stale),
fin_bad AS (SELECT ticker FROM vs WHERE NOT passed UNION SELECT ticker FROM ff WHERE stale),
status AS (
    SELECT ticker, 'yahoo_finance' AS source,
           CASE WHEN ticker NOT IN (SELECT ticker FROM price_bars WHERE ticker IS NOT NULL) THEN 'errored'
                WHEN ticker IN (SELECT ticker FROM price_bad) THEN 'quarantined' ELSE 'succeeded' END AS status
    FROM u
    UNION ALL
    SELECT ticker, 'rss_news',
           CASE WHEN ticker NOT IN (SELECT ticker FROM news_items WHERE ticker IS NOT NULL) THEN 'errored'
                WHEN ticker IN (SELECT ticker FROM news_bad) THEN 'quarantined' ELSE 'succeeded' END
    FROM u
    UNION ALL
    SELECT ticker, 'sec_edgar',
           CASE WHEN ticker IN (SELECT ticker FROM missing_statement) THEN 'errored'
                WHEN ticker IN (SELECT ticker FROM fin_bad) THEN 'quarantined' ELSE 'succeeded' END
    FROM u)
SELECT source, count(*) AS total, count_if(status = 'succeeded') AS succeeded,
       count_if(status = 'quarantined') AS quarantined, count_if(status = 'errored') AS errored
FROM status GROUP BY source
