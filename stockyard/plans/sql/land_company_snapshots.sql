-- Stored company snapshots: configured tickers, latest JSON object per ticker and UTC fetch day.
WITH p AS (
    SELECT ticker, fetched_at, payload, CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS snapshot_date
    FROM company_payloads
    WHERE ticker IN (SELECT ticker FROM universe WHERE ticker IS NOT NULL)
      AND json_valid(payload) AND json_type(payload) = 'OBJECT'),
latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY ticker, snapshot_date ORDER BY fetched_at DESC, payload DESC) AS rn
        FROM p)
    WHERE rn = 1)
SELECT ticker, snapshot_date, payload,
       CASE WHEN json_type(payload, '$.symbol') = 'VARCHAR' THEN payload ->> '$.symbol' END AS symbol,
       CASE WHEN json_type(payload, '$.sector') = 'VARCHAR' THEN payload ->> '$.sector' END AS sector,
       CASE WHEN json_type(payload, '$.currentPrice') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT', 'INTEGER')
            THEN CAST(json_extract(payload, '$.currentPrice') AS DOUBLE) END AS current_price
FROM latest
