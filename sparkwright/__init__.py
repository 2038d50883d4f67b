"""sparkwright: Spark-native analytics jobs for movie reviews, auctions, police incidents,
passenger lists, retail orders, check-in classification and log and post streams.

Every job is a function from DataFrames (or a data folder) to a DataFrame, built from
Spark SQL expressions so that Catalyst can push filters into the scan, prune columns
and plan partial aggregation.
"""

__version__ = "0.1.0"
