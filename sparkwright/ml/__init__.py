"""Classification of check-ins by place with ``pyspark.ml`` random forests."""
