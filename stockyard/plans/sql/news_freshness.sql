-- Newest publication day per ticker fetch day and whether it is older than three days.
SELECT ticker, batch_date, latest_date, CAST(batch_date - latest_date AS INTEGER) AS age_days,
       (batch_date - latest_date) > 3 AS stale
FROM (SELECT ticker, CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS batch_date,
             max(CAST(published AT TIME ZONE 'UTC' AS DATE)) AS latest_date
      FROM news_items GROUP BY 1, 2)
