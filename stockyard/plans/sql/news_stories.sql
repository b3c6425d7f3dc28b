-- Everything reachable from each article over shared links; the smallest article reached names the story.
WITH RECURSIVE news AS (SELECT * FROM @stage_news),
linked AS (SELECT DISTINCT article_id, source_link FROM news WHERE source_link <> ''),
steps AS (
    SELECT DISTINCT a.article_id AS a, b.article_id AS b
    FROM linked a JOIN linked b ON a.source_link = b.source_link WHERE a.article_id <> b.article_id),
reached AS (
    SELECT DISTINCT article_id, article_id AS other FROM news
    UNION SELECT r.article_id, s.b FROM reached r JOIN steps s ON r.other = s.a),
named AS (SELECT article_id, min(other) AS story_id FROM reached GROUP BY article_id),
rows AS (SELECT story_id, news.* FROM news JOIN named USING (article_id))
SELECT story_id, list_sort(list(DISTINCT ticker)) AS tickers, count(*) AS articles, min(published_at) AS first_published,
       max(published_at) AS last_published,
       first(headline ORDER BY published_at DESC, article_id, ticker) FILTER (WHERE headline IS NOT NULL) AS headline
FROM rows GROUP BY story_id
