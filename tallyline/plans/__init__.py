"""Composed batch jobs.  Every job is a function of ``(spark, tables_dir)`` returning a DataFrame."""
