-- News rows breaking a failed news rule, blamed on the last such rule.
WITH b AS (SELECT *, CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS batch_date FROM news_items),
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
FROM j WHERE blame IS NOT NULL
