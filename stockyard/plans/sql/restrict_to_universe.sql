-- Price bars of configured tickers, exact text match.
SELECT * FROM price_bars WHERE ticker IN (SELECT ticker FROM universe WHERE ticker IS NOT NULL)
