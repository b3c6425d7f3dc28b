-- Latest stored trade day per ticker from the raw price folder names.
WITH f AS (
    SELECT regexp_extract(path, '(?:^|/)ticker=([^/]*)/', 1) AS ticker,
           TRY_CAST(regexp_extract(path, '(?:^|/)year=([^/]*)/', 1) AS INTEGER) AS y,
           TRY_CAST(regexp_extract(path, '(?:^|/)month=([^/]*)/', 1) AS INTEGER) AS m,
           TRY_CAST(regexp_extract(path, '(?:^|/)date=([^/]*)/', 1) AS INTEGER) AS d
    FROM bronze_files
    WHERE starts_with(path, 'bronze/stock_prices/') AND ends_with(path, '.parquet')
      AND regexp_matches(path, '(^|/)ticker=[^/]*/') AND regexp_matches(path, '(^|/)year=[^/]*/')
      AND regexp_matches(path, '(^|/)month=[^/]*/') AND regexp_matches(path, '(^|/)date=[^/]*/')),
g AS (SELECT ticker, CAST(try_strptime(y || '-' || m || '-' || d, '%Y-%m-%d') AS DATE) AS day FROM f)
SELECT ticker, max(day) AS last_date, count(*) AS file_count FROM g WHERE day IS NOT NULL GROUP BY ticker
