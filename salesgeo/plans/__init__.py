"""Reports, each a function of (spark, folder), with DuckDB reference SQL in sql/."""
