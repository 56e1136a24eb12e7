"""Ready-made jobs over the landing and expense tables, each a function of (spark, tables_dir)."""
