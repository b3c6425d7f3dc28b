-- Newest parseable income period end per ticker and whether it is older than 120 days on 2026-01-02.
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
e AS (
    SELECT ticker, max(CAST(try_strptime(trim(split_part(fiscal_year, '(', 1)), '%b %d, %Y') AS DATE)) AS latest_period_end
    FROM melted WHERE statement = 'income' GROUP BY ticker),
t AS (SELECT DISTINCT ticker FROM statement_wide)
SELECT t.ticker, e.latest_period_end, CAST(DATE '2026-01-02' - e.latest_period_end AS INTEGER) AS age_days,
       (DATE '2026-01-02' - e.latest_period_end) > 120 AS stale
FROM t LEFT JOIN e ON t.ticker = e.ticker
