-- Partition columns of every Parquet path, from its key=value folders.
SELECT path,
       nullif(regexp_extract(path, '(?:^|/)bronze/([^/]+)/', 1), '') AS dataset,
       CASE WHEN regexp_matches(path, '(^|/)ticker=[^/]*/') THEN regexp_extract(path, '(?:^|/)ticker=([^/]*)/', 1) END AS ticker,
       CASE WHEN regexp_matches(path, '(^|/)statement=[^/]*/') THEN regexp_extract(path, '(?:^|/)statement=([^/]*)/', 1) END AS statement,
       TRY_CAST(CASE WHEN regexp_matches(path, '(^|/)year=[^/]*/') THEN regexp_extract(path, '(?:^|/)year=([^/]*)/', 1) END AS INTEGER) AS year,
       TRY_CAST(CASE WHEN regexp_matches(path, '(^|/)month=[^/]*/') THEN regexp_extract(path, '(?:^|/)month=([^/]*)/', 1) END AS INTEGER) AS month,
       TRY_CAST(CASE WHEN regexp_matches(path, '(^|/)date=[^/]*/') THEN regexp_extract(path, '(?:^|/)date=([^/]*)/', 1) END AS INTEGER) AS day,
       bytes, modified_at
FROM bronze_files WHERE ends_with(path, '.parquet')
