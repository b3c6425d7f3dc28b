-- Landed tickers that are not configured, and configured tickers that never landed.
WITH seen AS (
    SELECT DISTINCT ticker, 0 AS o, 'price_bars' AS t FROM price_bars WHERE ticker IS NOT NULL
    UNION ALL SELECT DISTINCT ticker, 1, 'company_payloads' FROM company_payloads WHERE ticker IS NOT NULL
    UNION ALL SELECT DISTINCT ticker, 2, 'news_items' FROM news_items WHERE ticker IS NOT NULL
    UNION ALL SELECT DISTINCT ticker, 3, 'statement_wide' FROM statement_wide WHERE ticker IS NOT NULL),
g AS (SELECT ticker, list(t ORDER BY o) AS sources FROM seen GROUP BY ticker),
u AS (SELECT DISTINCT ticker FROM universe WHERE ticker IS NOT NULL)
SELECT ticker, 'unconfigured' AS kind, sources FROM g WHERE ticker NOT IN (SELECT ticker FROM u)
UNION ALL
SELECT ticker, 'never_landed', CAST([] AS VARCHAR[]) FROM u WHERE ticker NOT IN (SELECT ticker FROM g)
