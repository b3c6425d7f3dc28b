-- Each history version after a ticker's first: when it started and which attributes changed.
WITH p AS (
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
marked AS (
    SELECT ticker, snapshot_date, company_name, description, sector, industry, country,
           row_number() OVER w = 1
           OR company_name IS DISTINCT FROM lag(company_name) OVER w
           OR description IS DISTINCT FROM lag(description) OVER w
           OR sector IS DISTINCT FROM lag(sector) OVER w
           OR industry IS DISTINCT FROM lag(industry) OVER w
           OR country IS DISTINCT FROM lag(country) OVER w AS starts
    FROM staged WINDOW w AS (PARTITION BY ticker ORDER BY snapshot_date)),
v AS (SELECT *, lead(snapshot_date) OVER (PARTITION BY ticker ORDER BY snapshot_date) AS nxt FROM marked WHERE starts),
h AS (SELECT ticker, company_name, description, sector, industry, country,
             CAST(snapshot_date AS TIMESTAMP) AS valid_from FROM v),
c AS (
    SELECT ticker, valid_from,
           row_number() OVER w AS n,
           list_filter([
               CASE WHEN company_name IS DISTINCT FROM lag(company_name) OVER w THEN 'company_name' END,
               CASE WHEN description IS DISTINCT FROM lag(description) OVER w THEN 'description' END,
               CASE WHEN sector IS DISTINCT FROM lag(sector) OVER w THEN 'sector' END,
               CASE WHEN industry IS DISTINCT FROM lag(industry) OVER w THEN 'industry' END,
               CASE WHEN country IS DISTINCT FROM lag(country) OVER w THEN 'country' END],
               lambda x: x IS NOT NULL) AS changed_columns
    FROM h WINDOW w AS (PARTITION BY ticker ORDER BY valid_from))
SELECT ticker, valid_from AS changed_at, changed_columns FROM c WHERE n > 1
