"""Ready-made jobs over the Parquet tables, each taking (spark, tables_dir)."""
