-- Second fiscal-year high-water load of staged statements: filter raw rows, then the best-confidence choice.
WITH l AS (
    SELECT *, TRY_CAST(regexp_extract(fiscal_year, '(\d{4})', 1) AS INTEGER) AS fy,
           CAST(try_strptime(trim(split_part(fiscal_year, '(', 1)), '%b %d, %Y') AS DATE) AS period_end
    FROM statement_lines),
first_rows AS (SELECT * FROM l WHERE year <= 2024),
target AS (SELECT label, section, confidence AS confidence_score, fy AS fiscal_year, value, year AS ingestion_year,
       statement, ticker
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY ticker, statement, label, fy
        ORDER BY confidence DESC NULLS LAST, period_end DESC NULLS LAST, value DESC NULLS LAST,
                 section DESC NULLS LAST) AS rn
    FROM first_rows)
WHERE rn = 1),
fresh AS (SELECT * FROM l WHERE fy > (SELECT max(fiscal_year) FROM target) OR (SELECT max(fiscal_year) FROM target) IS NULL),
delta AS (SELECT label, section, confidence AS confidence_score, fy AS fiscal_year, value, year AS ingestion_year,
       statement, ticker
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY ticker, statement, label, fy
        ORDER BY confidence DESC NULLS LAST, period_end DESC NULLS LAST, value DESC NULLS LAST,
                 section DESC NULLS LAST) AS rn
    FROM fresh)
WHERE rn = 1)
SELECT * FROM target t WHERE NOT EXISTS (SELECT 1 FROM delta d WHERE d.ticker = t.ticker AND d.statement = t.statement
    AND d.label IS NOT DISTINCT FROM t.label AND d.fiscal_year IS NOT DISTINCT FROM t.fiscal_year)
UNION ALL
SELECT * FROM delta
