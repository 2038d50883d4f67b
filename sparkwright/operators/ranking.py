"""Ordering, top-k and global ranks.

* ``top_k``: a ``row_number() <= k`` filter over a global order, which Spark plans as
  ``TakeOrderedAndProject`` (a per-partition top-k, then a merge of k rows per partition).
* ``top_k_per_group``: ``row_number() <= k`` per group; Spark inserts a partial
  ``WindowGroupLimit`` before the shuffle, so at most k rows per group and input
  partition are moved.
* ``with_global_rank``: a 1-based rank over every row, for reports that rank all
  groups. It uses a range-partitioned sort and per-partition offsets instead of a
  single-partition window, so no one task holds all rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based rank (order must be total)."""
    ranked = df.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
    return ranked.where(F.col(rank_col) <= k)


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, with their 1-based rank."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def first_by(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    """First ``n`` rows in sort order (O5), without a rank column."""
    return df.orderBy(*order).limit(n)


def with_global_rank(df: DataFrame, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """Attach the 1-based position of each row in a total ``order``.

    The rows are range-partitioned and sorted once; each row's position inside its
    sorted partition comes from ``monotonically_increasing_id`` (partition id in the
    upper bits, position in the lower 33), and a table of partition sizes - one row per
    partition, so its size is bounded by the partition count - supplies the offsets.
    Both branches read the same sorted exchange, which Spark reuses.
    """
    part, local = "_rank_part", "_rank_local"
    sorted_rows = (df.orderBy(*order)
                   .withColumn(part, F.spark_partition_id())
                   .withColumn(local, F.monotonically_increasing_id()
                               - F.shiftleft(F.col(part).cast("bigint"), 33)))
    sizes = sorted_rows.groupBy(part).agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        part, (F.sum("_n").over(Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    ranked = sorted_rows.join(F.broadcast(offsets), part)
    return (ranked.withColumn(rank_col, (F.coalesce(F.col("_offset"), F.lit(0)) + F.col(local) + 1)
                              .cast("int"))
            .drop(part, local, "_offset"))


def rank_by_count(df: DataFrame, key: str, count_name: str = "count",
                  rank_col: str = "rank") -> DataFrame:
    """Every group of ``key`` ranked by row count descending, then key ascending (nulls last)."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
    ranked = with_global_rank(counts, [F.col(count_name).desc(), F.col(key).asc_nulls_last()],
                              rank_col)
    return ranked.select(rank_col, key, count_name)


def top_k_by_count(df: DataFrame, key: str, k: int, count_name: str = "count",
                   rank_col: str = "rank") -> DataFrame:
    """The ``k`` most frequent values of ``key``; ties by key ascending."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
    ranked = top_k(counts, [F.col(count_name).desc(), F.col(key).asc_nulls_last()], k, rank_col)
    return ranked.select(rank_col, key, count_name)
