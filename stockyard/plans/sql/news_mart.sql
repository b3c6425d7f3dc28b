-- Staged articles per ticker, for serving.
SELECT ticker, article_id, (published AT TIME ZONE 'UTC') AS published_at, title AS headline,
       source AS source_name, link AS source_link
FROM (
    SELECT *, coalesce(id, link) AS article_id, row_number() OVER (
        PARTITION BY ticker, coalesce(id, link)
        ORDER BY fetched_at DESC, published DESC, title DESC NULLS LAST, link DESC NULLS LAST,
                 source DESC NULLS LAST, summary DESC NULLS LAST, id DESC NULLS LAST) AS rn
    FROM news_items
    WHERE coalesce(id, link) IS NOT NULL AND published IS NOT NULL)
WHERE rn = 1
