-- Articles per ticker and publication day in staged news.
WITH s AS (
    SELECT ticker, source AS source_name, (published AT TIME ZONE 'UTC') AS published_at
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY ticker, coalesce(id, link)
            ORDER BY fetched_at DESC, published DESC, title DESC NULLS LAST, link DESC NULLS LAST,
                     source DESC NULLS LAST, summary DESC NULLS LAST, id DESC NULLS LAST) AS rn
        FROM news_items WHERE coalesce(id, link) IS NOT NULL AND published IS NOT NULL)
    WHERE rn = 1)
SELECT ticker, CAST(published_at AS DATE) AS day, count(*) AS articles, count(DISTINCT source_name) AS sources,
       min(published_at) AS first_published, max(published_at) AS last_published
FROM s GROUP BY ALL
