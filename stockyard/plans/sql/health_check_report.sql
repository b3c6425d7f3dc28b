-- The nine health checks of every ticker in the company mart.
WITH metric AS (
    SELECT m.*, f.free_cash_flow
    FROM @company_mart m
    LEFT JOIN (SELECT ticker, arg_max(struct_pack(v := free_cash_flow), fiscal_year).v AS free_cash_flow
               FROM @financials_pivot GROUP BY ticker) f USING (ticker)),
checked AS (
    SELECT ticker, sector, 'profit_margin_pct' AS check_name, profit_margin_pct AS value, profit_margin_pct > 10 AS test FROM metric
    UNION ALL SELECT ticker, sector, 'return_on_equity_pct', return_on_equity_pct, return_on_equity_pct > 15 FROM metric
    UNION ALL SELECT ticker, sector, 'trailing_pe', trailing_pe, trailing_pe < 25 FROM metric
    UNION ALL SELECT ticker, sector, 'debt_to_equity', debt_to_equity, debt_to_equity < 100 FROM metric
    UNION ALL SELECT ticker, sector, 'quick_ratio', quick_ratio, quick_ratio > 1 FROM metric
    UNION ALL SELECT ticker, sector, 'dividend_yield', dividend_yield, dividend_yield > 1 FROM metric
    UNION ALL SELECT ticker, sector, 'revenue_growth_pct', revenue_growth_pct, revenue_growth_pct > 5 FROM metric
    UNION ALL SELECT ticker, sector, 'earnings_growth_pct', earnings_growth_pct, earnings_growth_pct > 5 FROM metric
    UNION ALL SELECT ticker, sector, 'free_cash_flow', free_cash_flow, free_cash_flow > 0 FROM metric)
SELECT ticker, check_name, value, coalesce(test AND NOT isnan(value), false) AS passed,
       NOT coalesce(check_name IN ('debt_to_equity', 'quick_ratio') AND sector IN ('Financial Services', 'Energy', 'Industrials')
                    OR check_name = 'free_cash_flow' AND sector = 'Financial Services', false) AS counted
FROM checked
