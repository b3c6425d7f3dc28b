-- The stored history after the last run holds the rows of the one-pass history.
SELECT * FROM @company_history_scd2
