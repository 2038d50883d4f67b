"""Keyed aggregates. All are single ``groupBy().agg()`` plans, so Spark aggregates partially
before the shuffle and a hot key costs one partial row per input partition."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_count(df: DataFrame, name: str = "rows") -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(name))


def count_where(df: DataFrame, cond: Column, name: str = "rows") -> DataFrame:
    return df.agg(F.count_if(F.coalesce(cond, F.lit(False))).alias(name))


def count_by(df: DataFrame, keys: str | list[str], of: str | None = None,
             name: str = "count") -> DataFrame:
    """Rows per key (``of`` given: non-null values of that column per key)."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    measure = F.count(F.lit(1)) if of is None else F.count(F.col(of))
    return df.groupBy(*keys).agg(measure.alias(name))


def mean_by(df: DataFrame, key: str, value: str, name: str = "mean") -> DataFrame:
    return df.groupBy(key).agg(F.avg(value).alias(name))


def exact_money_sum(c: Column) -> Column:
    """Sum of a money column exact to the cent, whatever the partitioning, as a double."""
    return F.sum(c.cast("decimal(18,2)")).cast("double")


def sum_count_by(df: DataFrame, key: str, value: str, total: str = "total",
                 rows: str = "rows") -> DataFrame:
    """Sum and row count per key in one pass."""
    return df.groupBy(key).agg(exact_money_sum(F.col(value)).alias(total),
                               F.count(F.lit(1)).alias(rows))


def sum_by(df: DataFrame, keys: list[str], values: dict[str, Column]) -> DataFrame:
    """Several sums per composite key: ``values`` maps output names to summed columns."""
    return df.groupBy(*keys).agg(*[F.sum(c).alias(n) for n, c in values.items()])


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    return df.select(column).distinct()


def distinct_count(df: DataFrame, column: str, name: str = "values") -> DataFrame:
    """Number of distinct values, null counting as one value when present."""
    return df.select(column).distinct().agg(F.count(F.lit(1)).alias(name))


def rows_per_distinct(df: DataFrame, key: str, of: str) -> DataFrame:
    """Rows per key, distinct non-null ``of`` per key and their ratio (null when no values)."""
    return (df.groupBy(key)
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(of).alias("distinct"))
            .withColumn("ratio", F.try_divide(F.col("rows").cast("double"), F.col("distinct"))))


def describe_by(df: DataFrame, key: str, value: str) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of ``value`` per key, in one scan."""
    v = F.col(value)
    return df.groupBy(key).agg(F.count(v).alias("n"), F.avg(v).alias("mean"),
                               F.stddev_samp(v).alias("stddev"), F.min(v).alias("min"),
                               F.max(v).alias("max"))


def max_group_size(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).count().agg(F.max("count").alias("largest"))


def histogram(values: DataFrame, value: str, bins: int, low: float, high: float,
              name: str = "count") -> DataFrame:
    """Equal-width histogram with underflow bucket 0 and overflow bucket ``bins + 1``.

    Every bucket 0..bins+1 gets a row, empty ones included; the bucket grid is a tiny
    generated range joined (broadcast, ``bins + 2`` rows) to the counted buckets.
    """
    width = (high - low) / bins
    v = F.col(value).cast("double")
    bucket = (F.when(v < F.lit(low), F.lit(0))
              .when(v >= F.lit(high), F.lit(bins + 1))
              .otherwise(F.floor((v - F.lit(low)) / F.lit(width)).cast("int") + 1))
    counted = (values.where(v.isNotNull()).groupBy(bucket.alias("bucket"))
               .agg(F.count(F.lit(1)).alias(name)))
    spark = values.sparkSession
    grid = (spark.range(0, bins + 2).select(F.col("id").cast("int").alias("bucket"))
            .withColumn("lower", F.when((F.col("bucket") >= 1) & (F.col("bucket") <= bins),
                                        F.lit(low) + (F.col("bucket") - 1) * F.lit(width))
                        .when(F.col("bucket") == bins + 1, F.lit(float(high))).cast("double"))
            .withColumn("upper", F.when((F.col("bucket") >= 1) & (F.col("bucket") <= bins),
                                        F.lit(low) + F.col("bucket") * F.lit(width))
                        .when(F.col("bucket") == 0, F.lit(float(low))).cast("double")))
    return (F.broadcast(grid).join(counted, "bucket", "left")
            .select("bucket", "lower", "upper", F.coalesce(F.col(name), F.lit(0)).cast("bigint").alias(name)))


def flag_counts(df: DataFrame, flags: list[str], key: str = "flag",
                name: str = "count") -> DataFrame:
    """Rows whose 0/1 flag equals 1, for every flag column; one row per flag, zeros included.

    One global aggregate computes all counts in a single scan; the one-row result is
    then unpivoted, so no shuffle of the input is needed.
    """
    counts = df.agg(*[F.count_if(F.col(f) == 1).alias(f) for f in flags])
    return counts.unpivot([], flags, key, name).select(key, F.col(name).cast("bigint").alias(name))


def count_by_date(df: DataFrame, date: str, among: DataFrame | None = None,
                  name: str = "count") -> DataFrame:
    """Rows per date, optionally only for dates present in ``among`` (a semi-join)."""
    rows = df if among is None else df.join(among.select(date).distinct(), date, "left_semi")
    return rows.groupBy(date).agg(F.count(F.lit(1)).alias(name))


def stack(*dfs: DataFrame) -> DataFrame:
    """Union by column name that keeps duplicates."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df)
    return out
