-- Bars whose low or high contradicts open or close; NULL and NaN never flag.
SELECT * FROM price_bars
WHERE coalesce((NOT isnan(low) AND NOT isnan(open) AND low > open)
            OR (NOT isnan(low) AND NOT isnan(close) AND low > close)
            OR (NOT isnan(high) AND NOT isnan(open) AND high < open)
            OR (NOT isnan(high) AND NOT isnan(close) AND high < close), false)
