-- Six line items per ticker and fiscal year across statements, and free cash flow.
WITH l AS (
    SELECT *, TRY_CAST(regexp_extract(fiscal_year, '(\d{4})', 1) AS INTEGER) AS fy,
           CAST(try_strptime(trim(split_part(fiscal_year, '(', 1)), '%b %d, %Y') AS DATE) AS period_end
    FROM statement_lines),
s AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY ticker, statement, label, fy
            ORDER BY confidence DESC NULLS LAST, period_end DESC NULLS LAST, value DESC NULLS LAST,
                     section DESC NULLS LAST) AS rn
        FROM l)
    WHERE rn = 1),
p AS (
    SELECT ticker, fy AS fiscal_year,
           max(CASE WHEN label = 'Total Revenue' THEN value END) AS total_revenue,
           max(CASE WHEN label = 'Net Income (Loss) Attributable to Parent' THEN value END) AS net_income,
           max(CASE WHEN label = 'Net Cash Provided by (Used in) Operating Activities' THEN value END)
               AS operating_cash_flow,
           max(CASE WHEN label = 'Payments to Acquire Property, Plant, and Equipment' THEN value END) AS capex,
           max(CASE WHEN label = 'Assets' THEN value END) AS total_assets,
           max(CASE WHEN label = 'Liabilities' THEN value END) AS total_liabilities
    FROM s GROUP BY ticker, fy)
SELECT ticker, fiscal_year, total_revenue, net_income, operating_cash_flow, capex,
       operating_cash_flow - capex AS free_cash_flow, total_assets, total_liabilities
FROM p
