-- Best-confidence row per ticker, statement, label and fiscal year.
WITH l AS (
    SELECT *, TRY_CAST(regexp_extract(fiscal_year, '(\d{4})', 1) AS INTEGER) AS fy,
           CAST(try_strptime(trim(split_part(fiscal_year, '(', 1)), '%b %d, %Y') AS DATE) AS period_end
    FROM statement_lines)
SELECT label, section, confidence AS confidence_score, fy AS fiscal_year, value, year AS ingestion_year,
       statement, ticker
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY ticker, statement, label, fy
        ORDER BY confidence DESC NULLS LAST, period_end DESC NULLS LAST, value DESC NULLS LAST,
                 section DESC NULLS LAST) AS rn
    FROM l)
WHERE rn = 1
