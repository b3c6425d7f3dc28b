"""Operators that prepare text corpora: licences, quality, duplicates, contamination, tokens, URLs and pages."""
