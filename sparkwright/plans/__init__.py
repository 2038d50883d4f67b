"""End-to-end analyses. Each public job takes ``(spark, data_dir)`` and returns a DataFrame."""
