"""Sources and sinks: landed tables, raw Parquet trees, feed and record parsers, partitioned writers."""
