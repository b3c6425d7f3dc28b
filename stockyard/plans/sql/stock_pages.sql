-- One page per configured ticker of the company mart: figures, score, price chart and the five newest articles.
WITH chart AS (
    SELECT ticker, list(struct_pack(trade_date, close_price) ORDER BY trade_date) AS price_chart
    FROM @stage_prices WHERE close_price IS NOT NULL AND NOT isnan(close_price) GROUP BY ticker),
news AS (
    SELECT ticker, list(struct_pack(published_at, headline, summary, source_name, source_link) ORDER BY place) AS recent_news
    FROM (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY published_at DESC, article_id) AS place
          FROM @stage_news WHERE published_at < TIMESTAMP '2026-01-03 00:00:00')
    WHERE place <= 5 GROUP BY ticker)
SELECT m.ticker, company_name, sector, current_price, trailing_pe, revenue, trailing_eps, total_score, health_label,
       coalesce(price_chart, []) AS price_chart, coalesce(recent_news, []) AS recent_news
FROM @company_mart m
LEFT JOIN @health_score_mart USING (ticker) LEFT JOIN chart USING (ticker) LEFT JOIN news USING (ticker)
WHERE m.ticker IN (SELECT ticker FROM universe)
