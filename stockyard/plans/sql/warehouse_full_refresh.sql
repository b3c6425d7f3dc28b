-- What each table holds after a rebuild from everything landed.
SELECT 'stage_prices' AS table_name, count(*) AS rows, count(DISTINCT ticker) AS tickers, CAST(min(trade_date) AS DATE) AS first_date, CAST(max(trade_date) AS DATE) AS last_date
FROM @stage_prices
UNION ALL SELECT 'stage_company', count(*), count(DISTINCT ticker), CAST(min(snapshot_date) AS DATE), CAST(max(snapshot_date) AS DATE) FROM @stage_company
UNION ALL SELECT 'stage_financials', count(*), count(DISTINCT ticker), NULL, NULL FROM @stage_financials
UNION ALL SELECT 'stage_news', count(*), count(DISTINCT ticker), CAST(min(published_at) AS DATE), CAST(max(published_at) AS DATE) FROM @stage_news
UNION ALL SELECT 'company_metrics', count(*), count(DISTINCT ticker), CAST(min(snapshot_date) AS DATE), CAST(max(snapshot_date) AS DATE) FROM @company_metrics
UNION ALL SELECT 'financials_pivot', count(*), count(DISTINCT ticker), NULL, NULL FROM @financials_pivot
UNION ALL SELECT 'company_mart', count(*), count(DISTINCT ticker), CAST(min(snapshot_date) AS DATE), CAST(max(snapshot_date) AS DATE) FROM @company_mart
UNION ALL SELECT 'health_score_mart', count(*), count(DISTINCT ticker), NULL, NULL FROM @health_score_mart
UNION ALL SELECT 'price_history_mart', count(*), count(DISTINCT ticker), CAST(min(trade_date) AS DATE), CAST(max(trade_date) AS DATE) FROM @price_history_mart
UNION ALL SELECT 'news_mart', count(*), count(DISTINCT ticker), CAST(min(published_at) AS DATE), CAST(max(published_at) AS DATE) FROM @news_mart
UNION ALL SELECT 'company_history_scd2', count(*), count(DISTINCT ticker), CAST(min(valid_from) AS DATE), CAST(max(valid_from) AS DATE) FROM @company_history_scd2
