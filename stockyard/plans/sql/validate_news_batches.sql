-- News rule suite per ticker and UTC fetch day.
WITH b AS (SELECT *, CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS batch_date FROM news_items),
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
FROM f
