"""Registering Python functions for SQL.

Prefer SQL functions (``functions.text.register_name_title``) or built-in expressions:
they stay inside generated code. When a computation needs Python, register it as a
vectorized ``pandas_udf`` so rows cross to Python in Arrow batches, never one at a time.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def register_function(spark: SparkSession, name: str, fn: Callable[[pd.Series], pd.Series],
                      return_type: T.DataType | str) -> Callable:
    """Register a Series -> Series Python function as a vectorized SQL function ``name``."""
    vectorized = F.pandas_udf(fn, return_type)
    return spark.udf.register(name, vectorized)
