"""Joins with a checked broadcast.

A lookup side is broadcast only when the planner's size estimate proves it small; otherwise the
join is left to Spark (sort-merge, with adaptive skew-join splitting of hot keys).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest lookup, by the planner's estimate in bytes, that is shipped whole to every task.
BROADCAST_BYTES = 64 << 20


def estimated_bytes(df: DataFrame) -> int:
    """The optimizer's size estimate of ``df`` (from file sizes for scans); runs no job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_small(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> bool:
    return estimated_bytes(df) <= max_bytes


def join_lookup(facts: DataFrame, lookup: DataFrame, on: list[str] | str | Column,
                how: str = "inner", max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Join a large table to a lookup, broadcasting the lookup when it is known to be small."""
    return facts.join(F.broadcast(lookup) if is_small(lookup, max_bytes) else lookup, on, how)


PAIR_KEY = ["user_id", "movie_id"]


def tagged_rating_pairs(ratings: DataFrame, tags: DataFrame,
                        rating_keys: list[str | Column] | None = None,
                        tag_keys: list[str | Column] | None = None) -> DataFrame:
    """Rating-tag pairs on (user_id, movie_id) in weighted form.

    Every rating pairs with every tag of the same (user, film): a rating with three tags
    counts three times, untagged ratings and unrated tags drop out. Instead of emitting
    each pair, both sides are first reduced per (user, film) and their own grouping keys
    (``rating_keys``, e.g. month and rating; ``tag_keys``, e.g. the tag) with map-side
    combining, and the join returns one row per key combination with:

    * ``r_rows`` / ``r_rated``: rating rows / rating rows with a non-null rating,
    * ``t_rows``: tag rows,
    * ``pairs`` = r_rows * t_rows and ``rated_pairs`` = r_rated * t_rows.

    A (user, film) pair holding a large share of all rows therefore costs a few rows.
    """
    rated = (ratings.groupBy(*PAIR_KEY, *(rating_keys or []))
             .agg(F.count(F.lit(1)).alias("r_rows"), F.count("rating").alias("r_rated")))
    tagged = tags.groupBy(*PAIR_KEY, *(tag_keys or [])).agg(F.count(F.lit(1)).alias("t_rows"))
    return (rated.join(tagged, PAIR_KEY)
            .withColumn("pairs", F.col("r_rows") * F.col("t_rows"))
            .withColumn("rated_pairs", F.col("r_rated") * F.col("t_rows")))
