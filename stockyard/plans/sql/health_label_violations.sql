-- Health score rows whose label is not accepted or contradicts the score band.
WITH t_health_score_mart AS (WITH p AS (
    SELECT ticker, fetched_at, payload, CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS snapshot_date
    FROM company_payloads
    WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'),
latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY ticker, snapshot_date ORDER BY fetched_at DESC, payload DESC) AS rn
        FROM p)
    WHERE rn = 1),
staged AS (
    SELECT
        CASE WHEN json_type(payload, '$.longName') = 'VARCHAR' THEN payload ->> '$.longName' END AS company_name,
        CASE WHEN json_type(payload, '$.longBusinessSummary') = 'VARCHAR' THEN payload ->> '$.longBusinessSummary' END AS description,
        CASE WHEN json_type(payload, '$.sectorDisp') = 'VARCHAR' THEN payload ->> '$.sectorDisp' END AS sector,
        CASE WHEN json_type(payload, '$.industryDisp') = 'VARCHAR' THEN payload ->> '$.industryDisp' END AS industry,
        CASE WHEN json_type(payload, '$.country') = 'VARCHAR' THEN payload ->> '$.country' END AS country,
        CASE WHEN json_type(payload, '$.currentPrice') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT', 'INTEGER') THEN CAST(json_extract(payload, '$.currentPrice') AS DOUBLE) END AS current_price,
        CASE WHEN json_type(payload, '$.trailingPE') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT', 'INTEGER') THEN CAST(json_extract(payload, '$.trailingPE') AS DOUBLE) END AS trailing_pe,
        CASE WHEN json_type(payload, '$.forwardPE') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT', 'INTEGER') THEN CAST(json_extract(payload, '$.forwardPE') AS DOUBLE) END AS forward_pe,
        CASE WHEN json_type(payload, '$.totalRevenue') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'INTEGER') THEN CAST(json_extract(payload, '$.totalRevenue') AS BIGINT) WHEN json_type(payload, '$.totalRevenue') = 'DOUBLE' THEN CAST(round(CAST(json_extract(payload, '$.totalRevenue') AS DOUBLE)) AS BIGINT) END AS revenue,
        CASE WHEN json_type(payload, '$.trailingEPS') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT', 'INTEGER') THEN CAST(json_extract(payload, '$.trailingEPS') AS DOUBLE) END AS trailing_eps,
        CASE WHEN json_type(payload, '$.forwardEPS') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT', 'INTEGER') THEN CAST(json_extract(payload, '$.forwardEPS') AS DOUBLE) END AS forward_eps,
        CASE WHEN json_type(payload, '$.profitMargins') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT', 'INTEGER') THEN CAST(json_extract(payload, '$.profitMargins') AS DOUBLE) END AS profit_margin,
        CASE WHEN json_type(payload, '$.returnOnEquity') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT', 'INTEGER') THEN CAST(json_extract(payload, '$.returnOnEquity') AS DOUBLE) END AS return_on_equity,
        CASE WHEN json_type(payload, '$.returnOnAssets') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT', 'INTEGER') THEN CAST(json_extract(payload, '$.returnOnAssets') AS DOUBLE) END AS return_on_assets,
        CASE WHEN json_type(payload, '$.revenueGrowth') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT', 'INTEGER') THEN CAST(json_extract(payload, '$.revenueGrowth') AS DOUBLE) END AS revenue_growth,
        CASE WHEN json_type(payload, '$.earningsGrowth') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT', 'INTEGER') THEN CAST(json_extract(payload, '$.earningsGrowth') AS DOUBLE) END AS earnings_growth,
        CASE WHEN json_type(payload, '$.debtToEquity') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT', 'INTEGER') THEN CAST(json_extract(payload, '$.debtToEquity') AS DOUBLE) END AS debt_to_equity,
        CASE WHEN json_type(payload, '$.quickRatio') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT', 'INTEGER') THEN CAST(json_extract(payload, '$.quickRatio') AS DOUBLE) END AS quick_ratio,
        CASE WHEN json_type(payload, '$.dividendYield') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT', 'INTEGER') THEN CAST(json_extract(payload, '$.dividendYield') AS DOUBLE) END AS dividend_yield,
        CASE WHEN json_type(payload, '$.marketCap') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'INTEGER') THEN CAST(json_extract(payload, '$.marketCap') AS BIGINT) WHEN json_type(payload, '$.marketCap') = 'DOUBLE' THEN CAST(round(CAST(json_extract(payload, '$.marketCap') AS DOUBLE)) AS BIGINT) END AS market_cap,
        CASE WHEN json_type(payload, '$.beta') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT', 'INTEGER') THEN CAST(json_extract(payload, '$.beta') AS DOUBLE) END AS beta,
        snapshot_date,
        CASE WHEN json_type(payload, '$.currency') = 'VARCHAR' THEN payload ->> '$.currency' END AS currency,
        ticker
    FROM latest),
metrics AS (
    SELECT
    company_name,
    description,
    sector,
    industry,
    country,
    current_price,
    trailing_pe,
    forward_pe,
    revenue,
    trailing_eps,
    forward_eps,
    profit_margin * 100.0 AS profit_margin_pct,
    return_on_equity * 100.0 AS return_on_equity_pct,
    return_on_assets * 100.0 AS return_on_assets_pct,
    revenue_growth * 100.0 AS revenue_growth_pct,
    earnings_growth * 100.0 AS earnings_growth_pct,
    debt_to_equity,
    quick_ratio,
    dividend_yield,
    market_cap,
    beta,
    snapshot_date,
    currency,
    ticker
    FROM staged),
mart AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY snapshot_date DESC) AS rn FROM metrics)
    WHERE rn = 1),
l AS (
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
piv AS (
    SELECT ticker, fy AS fiscal_year,
           max(CASE WHEN label = 'Total Revenue' THEN value END) AS total_revenue,
           max(CASE WHEN label = 'Net Income (Loss) Attributable to Parent' THEN value END) AS net_income,
           max(CASE WHEN label = 'Net Cash Provided by (Used in) Operating Activities' THEN value END)
               AS operating_cash_flow,
           max(CASE WHEN label = 'Payments to Acquire Property, Plant, and Equipment' THEN value END) AS capex,
           max(CASE WHEN label = 'Assets' THEN value END) AS total_assets,
           max(CASE WHEN label = 'Liabilities' THEN value END) AS total_liabilities
    FROM s GROUP BY ticker, fy),
latest_fin AS (
    SELECT ticker, operating_cash_flow - capex AS free_cash_flow FROM (
        SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY fiscal_year DESC) AS rn
        FROM piv WHERE fiscal_year IS NOT NULL)
    WHERE rn = 1),
flags AS (
    SELECT m.ticker, m.sector,
        CASE WHEN profit_margin_pct > 10 THEN 1 ELSE 0 END AS f_margin,
        CASE WHEN return_on_equity_pct > 15 THEN 1 ELSE 0 END AS f_roe,
        CASE WHEN trailing_pe < 25 THEN 1 ELSE 0 END AS f_pe,
        CASE WHEN debt_to_equity < 100 THEN 1 ELSE 0 END AS f_debt,
        CASE WHEN quick_ratio > 1.0 THEN 1 ELSE 0 END AS f_quick,
        CASE WHEN dividend_yield > 1 THEN 1 ELSE 0 END AS f_yield,
        CASE WHEN revenue_growth_pct > 5 THEN 1 ELSE 0 END AS f_rev,
        CASE WHEN earnings_growth_pct > 5 THEN 1 ELSE 0 END AS f_earn,
        CASE WHEN f.free_cash_flow > 0 THEN 1 ELSE 0 END AS f_cash
    FROM mart m LEFT JOIN latest_fin f ON m.ticker = f.ticker),
scored AS (
    SELECT ticker,
        CAST(round(CAST(CASE
            WHEN sector = 'Financial Services' THEN f_margin + f_roe + f_pe + f_yield + f_rev + f_earn
            WHEN sector IN ('Energy', 'Industrials') THEN f_margin + f_roe + f_pe + f_yield + f_rev + f_earn + f_cash
            ELSE f_margin + f_roe + f_pe + f_debt + f_quick + f_yield + f_rev + f_earn + f_cash END AS DOUBLE)
            / CASE WHEN sector = 'Financial Services' THEN 6 WHEN sector IN ('Energy', 'Industrials') THEN 7 ELSE 9 END
            * 9) AS INTEGER) AS total_score
    FROM flags)
SELECT ticker, total_score,
    CASE WHEN total_score >= 7 THEN 'Strong' WHEN total_score >= 4 THEN 'Moderate' ELSE 'Weak' END AS health_label
FROM scored)
SELECT ticker, total_score, health_label, 'accepted_values' AS assertion FROM t_health_score_mart
WHERE health_label IS NOT NULL AND health_label NOT IN ('Strong', 'Moderate', 'Weak')
UNION ALL
SELECT ticker, total_score, health_label, 'label_matches_score' FROM t_health_score_mart
WHERE health_label IS NOT NULL AND total_score IS NOT NULL AND health_label <>
    CASE WHEN total_score >= 7 THEN 'Strong' WHEN total_score >= 4 THEN 'Moderate' ELSE 'Weak' END
