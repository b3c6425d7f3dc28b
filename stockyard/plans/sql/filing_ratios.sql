-- Ratios per ticker and reporting period from the most confident row of each line item.
WITH item AS (
    SELECT ticker, fiscal_year, statement || '/' || label AS name, value FROM (
        SELECT *, row_number() OVER (PARTITION BY ticker, fiscal_year, statement, label
                                     ORDER BY confidence DESC NULLS LAST, value DESC) AS rn
        FROM statement_lines WHERE value IS NOT NULL AND NOT isnan(value))
    WHERE rn = 1),
figure AS (
    SELECT p.ticker, p.fiscal_year AS period, try_cast(regexp_extract(p.fiscal_year, '^FY (\d{4})$', 1) AS INTEGER) AS year,
           max(value) FILTER (name = 'income/Total Revenue') AS r,
           max(value) FILTER (name = 'income/Net Income (Loss) Attributable to Parent') AS n,
           max(value) FILTER (name = 'income/Earnings Per Share, Basic') AS e,
           max(value) FILTER (name = 'balance/Stockholders'' Equity') AS q,
           max(value) FILTER (name = 'balance/Long-Term Debt') AS d,
           max(value) FILTER (name = 'balance/Assets, Current') AS ca,
           max(value) FILTER (name = 'balance/Liabilities, Current') AS cl,
           max(value) FILTER (name = 'cash/Net Cash Provided by (Used in) Operating Activities') AS oc,
           max(value) FILTER (name = 'cash/Payments to Acquire Property, Plant, and Equipment') AS cx
    FROM (SELECT DISTINCT ticker, fiscal_year FROM statement_lines) p LEFT JOIN item USING (ticker, fiscal_year)
    GROUP BY p.ticker, p.fiscal_year)
SELECT a.ticker, a.period, 100 * a.n / nullif(a.r, 0) AS net_margin_pct, 100 * a.n / nullif(a.q, 0) AS return_on_equity_pct,
       100 * a.d / nullif(a.q, 0) AS debt_to_equity_pct, a.ca / nullif(a.cl, 0) AS current_ratio, a.oc - a.cx AS free_cash_flow,
       CASE WHEN b.r > 0 THEN 100 * (a.r - b.r) / b.r END AS revenue_growth_pct,
       CASE WHEN b.e > 0 THEN 100 * (a.e - b.e) / b.e END AS eps_growth_pct
FROM figure a LEFT JOIN figure b ON a.ticker = b.ticker AND a.year = b.year + 1
