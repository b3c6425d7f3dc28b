-- The bars around each article's publication day, by two as-of joins.
WITH bars AS (SELECT ticker, trade_date, close_price FROM @stage_prices WHERE close_price IS NOT NULL AND NOT isnan(close_price)),
news AS (SELECT ticker, article_id, published_at, CAST(published_at AS DATE) AS day FROM @stage_news)
SELECT n.ticker, n.article_id, n.published_at, b.trade_date AS date_before, b.close_price AS close_before,
       a.trade_date AS date_after, a.close_price AS close_after,
       CASE WHEN b.close_price <> 0 THEN 100 * (a.close_price / b.close_price - 1) END AS change_pct
FROM news n
ASOF LEFT JOIN bars b ON n.ticker = b.ticker AND n.day > b.trade_date
ASOF LEFT JOIN bars a ON n.ticker = a.ticker AND n.day <= a.trade_date
