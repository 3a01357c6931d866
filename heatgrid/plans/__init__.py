"""Jobs over a tables root: each takes (spark, tables_root) and returns a DataFrame."""
