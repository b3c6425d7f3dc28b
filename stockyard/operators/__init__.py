"""DataFrame operators: staging, reshaping, scoring, marts, quality rules, assertions and incremental loads."""
