"""Report jobs and one entry point per query, each taking ``(spark, tables_root)``."""
