-- Second fiscal-year high-water load of the financials pivot, upserted by ticker and year.
WITH first_l AS (
    SELECT *, TRY_CAST(regexp_extract(fiscal_year, '(\d{4})', 1) AS INTEGER) AS fy,
           CAST(try_strptime(trim(split_part(fiscal_year, '(', 1)), '%b %d, %Y') AS DATE) AS period_end
    FROM statement_lines WHERE year <= 2024),
first_s AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY ticker, statement, label, fy
            ORDER BY confidence DESC NULLS LAST, period_end DESC NULLS LAST, value DESC NULLS LAST,
                     section DESC NULLS LAST) AS rn
        FROM first_l)
    WHERE rn = 1),
first_p AS (
    SELECT ticker, fy AS fiscal_year,
           max(CASE WHEN label = 'Total Revenue' THEN value END) AS total_revenue,
           max(CASE WHEN label = 'Net Income (Loss) Attributable to Parent' THEN value END) AS net_income,
           max(CASE WHEN label = 'Net Cash Provided by (Used in) Operating Activities' THEN value END)
               AS operating_cash_flow,
           max(CASE WHEN label = 'Payments to Acquire Property, Plant, and Equipment' THEN value END) AS capex,
           max(CASE WHEN label = 'Assets' THEN value END) AS total_assets,
           max(CASE WHEN label = 'Liabilities' THEN value END) AS total_liabilities
    FROM first_s GROUP BY ticker, fy),
first_pivot AS (SELECT ticker, fiscal_year, total_revenue, net_income, operating_cash_flow, capex,
       operating_cash_flow - capex AS free_cash_flow, total_assets, total_liabilities
FROM first_p),
all_l AS (
    SELECT *, TRY_CAST(regexp_extract(fiscal_year, '(\d{4})', 1) AS INTEGER) AS fy,
           CAST(try_strptime(trim(split_part(fiscal_year, '(', 1)), '%b %d, %Y') AS DATE) AS period_end
    FROM statement_lines ),
all_s AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY ticker, statement, label, fy
            ORDER BY confidence DESC NULLS LAST, period_end DESC NULLS LAST, value DESC NULLS LAST,
                     section DESC NULLS LAST) AS rn
        FROM all_l)
    WHERE rn = 1),
all_p AS (
    SELECT ticker, fy AS fiscal_year,
           max(CASE WHEN label = 'Total Revenue' THEN value END) AS total_revenue,
           max(CASE WHEN label = 'Net Income (Loss) Attributable to Parent' THEN value END) AS net_income,
           max(CASE WHEN label = 'Net Cash Provided by (Used in) Operating Activities' THEN value END)
               AS operating_cash_flow,
           max(CASE WHEN label = 'Payments to Acquire Property, Plant, and Equipment' THEN value END) AS capex,
           max(CASE WHEN label = 'Assets' THEN value END) AS total_assets,
           max(CASE WHEN label = 'Liabilities' THEN value END) AS total_liabilities
    FROM all_s GROUP BY ticker, fy),
all_pivot AS (SELECT ticker, fiscal_year, total_revenue, net_income, operating_cash_flow, capex,
       operating_cash_flow - capex AS free_cash_flow, total_assets, total_liabilities
FROM all_p),
delta AS (SELECT * FROM all_pivot WHERE fiscal_year > (SELECT max(fiscal_year) FROM first_pivot) OR (SELECT max(fiscal_year) FROM first_pivot) IS NULL)
SELECT * FROM first_pivot t WHERE NOT EXISTS (SELECT 1 FROM delta d WHERE d.ticker = t.ticker AND d.fiscal_year IS NOT DISTINCT FROM t.fiscal_year)
UNION ALL
SELECT * FROM delta
