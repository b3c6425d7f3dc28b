-- Whole batches rejected as stale for prices, news and financials.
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
pf AS (SELECT ticker, CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS batch_date, max(trade_date) AS latest_date, count(*) AS n
       FROM price_bars GROUP BY 1, 2),
nf AS (SELECT ticker, CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS batch_date,
              max(CAST(published AT TIME ZONE 'UTC' AS DATE)) AS latest_date, count(*) AS n
       FROM news_items GROUP BY 1, 2),
inc AS (SELECT ticker, max(CAST(try_strptime(trim(split_part(fiscal_year, '(', 1)), '%b %d, %Y') AS DATE)) AS pe, count(*) AS n
        FROM melted WHERE statement = 'income' GROUP BY ticker)
SELECT 'yahoo_finance' AS source, ticker, strftime(batch_date, '%Y-%m-%d') AS batch, n AS row_count,
       'freshness' AS failed_expectation, 'index' AS failed_column, latest_date AS quarantine_date
FROM pf WHERE batch_date - latest_date > 3
UNION ALL
SELECT 'rss_news', ticker, strftime(batch_date, '%Y-%m-%d'), n, 'freshness', 'published', latest_date
FROM nf WHERE batch_date - latest_date > 3
UNION ALL
SELECT 'sec_edgar', ticker, 'income', n, 'freshness', 'year', DATE '2026-01-02'
FROM inc WHERE DATE '2026-01-02' - pe > 120
