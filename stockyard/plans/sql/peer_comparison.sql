-- Each value beside those of all companies of its sector, compared one by one.
WITH company AS (SELECT * FROM @company_mart WHERE sector IS NOT NULL),
vals AS (
    SELECT ticker, metric, sector, value FROM (
        UNPIVOT (SELECT ticker, sector, trailing_pe, profit_margin_pct, return_on_equity_pct, debt_to_equity, quick_ratio,
                        dividend_yield, revenue_growth_pct, earnings_growth_pct FROM company)
        ON trailing_pe, profit_margin_pct, return_on_equity_pct, debt_to_equity, quick_ratio, dividend_yield,
           revenue_growth_pct, earnings_growth_pct INTO NAME metric VALUE value)
    WHERE NOT isnan(value))
SELECT v.ticker, v.metric, v.sector, v.value, count(*) AS peers, median(p.value) AS sector_median,
       CASE WHEN count(*) > 1 THEN 100.0 * count(*) FILTER (WHERE p.value < v.value) / (count(*) - 1) END AS lower_pct
FROM vals v JOIN vals p ON v.sector = p.sector AND v.metric = p.metric
GROUP BY ALL
