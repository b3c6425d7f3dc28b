"""Named jobs over the landed tables: each takes (spark, root) and returns a DataFrame."""
