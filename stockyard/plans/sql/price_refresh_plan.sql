-- Next price fetch per configured ticker as of 2026-01-02.
WITH u AS (SELECT DISTINCT ticker FROM universe WHERE ticker IS NOT NULL),
l AS (SELECT ticker, max(trade_date) AS last_date FROM price_bars GROUP BY ticker),
p AS (SELECT u.ticker, l.last_date, CAST(l.last_date + INTERVAL 1 DAY AS DATE) AS nxt FROM u LEFT JOIN l USING (ticker))
SELECT ticker, last_date,
       CASE WHEN last_date IS NULL THEN 'backfill' WHEN nxt >= DATE '2026-01-02' THEN 'skip' ELSE 'fetch' END AS action,
       CASE WHEN last_date IS NULL THEN DATE '2024-01-02' WHEN nxt < DATE '2026-01-02' THEN nxt END AS start_date,
       CASE WHEN last_date IS NULL OR nxt < DATE '2026-01-02' THEN DATE '2026-01-02' END AS end_date
FROM p
