-- Second strict table-wide high-water load of staged news, upserted by ticker and article.
WITH target AS (SELECT ticker, title AS headline, link AS source_link, (published AT TIME ZONE 'UTC') AS published_at,
       source AS source_name, article_id, summary
FROM (
    SELECT *, coalesce(id, link) AS article_id, row_number() OVER (
        PARTITION BY ticker, coalesce(id, link)
        ORDER BY fetched_at DESC, published DESC, title DESC NULLS LAST, link DESC NULLS LAST,
                 source DESC NULLS LAST, summary DESC NULLS LAST, id DESC NULLS LAST) AS rn
    FROM news_items
    WHERE coalesce(id, link) IS NOT NULL AND published IS NOT NULL AND fetched_at < TIMESTAMPTZ '2025-12-15 00:00:00+00')
WHERE rn = 1),
full_build AS (SELECT ticker, title AS headline, link AS source_link, (published AT TIME ZONE 'UTC') AS published_at,
       source AS source_name, article_id, summary
FROM (
    SELECT *, coalesce(id, link) AS article_id, row_number() OVER (
        PARTITION BY ticker, coalesce(id, link)
        ORDER BY fetched_at DESC, published DESC, title DESC NULLS LAST, link DESC NULLS LAST,
                 source DESC NULLS LAST, summary DESC NULLS LAST, id DESC NULLS LAST) AS rn
    FROM news_items
    WHERE coalesce(id, link) IS NOT NULL AND published IS NOT NULL )
WHERE rn = 1),
delta AS (SELECT * FROM full_build WHERE published_at > (SELECT max(published_at) FROM target)
                                      OR (SELECT max(published_at) FROM target) IS NULL)
SELECT * FROM target t WHERE NOT EXISTS (
    SELECT 1 FROM delta d WHERE d.ticker = t.ticker AND d.article_id = t.article_id)
UNION ALL
SELECT * FROM delta
