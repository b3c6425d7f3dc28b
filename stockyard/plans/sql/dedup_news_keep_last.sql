-- Last-arrived copy per ticker, UTC publication day and id (NULL ids form one group).
SELECT ticker, id, summary, title, link, published, source, fetched_at
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY ticker, CAST(published AT TIME ZONE 'UTC' AS DATE), id
        ORDER BY fetched_at DESC, published DESC, title DESC NULLS LAST, link DESC NULLS LAST,
                 summary DESC NULLS LAST) AS rn
    FROM news_items WHERE published IS NOT NULL)
WHERE rn = 1
