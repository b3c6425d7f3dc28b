"""stockyard: a Spark-native warehouse for stock fundamentals.

Landed prices, company records, financial statements and news feeds are checked for quality and freshness,
rejects are quarantined, and the rest is loaded incrementally into staged tables, from which the library builds
company history, a latest-company view and a sector-adjusted 0-9 financial health score.

Every operator is a function from DataFrames to a DataFrame that handles all tickers at once; the only actions are
writes and the small scalar reads that plan an incremental load.
"""

__version__ = "0.1.0"
