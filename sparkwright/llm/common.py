"""Helpers shared by the training-data operators: table access, saved intermediate tables, components."""

from __future__ import annotations

import sys
from collections.abc import Callable
from types import ModuleType
from typing import Any

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.session import run_path
from sparkwright.sources.tables import table_path


def ship(module: str) -> None:
    """Send a module's code along with its tasks, so executors need no installed copy of the package."""
    cloudpickle.register_pickle_by_value(sys.modules[module])


def kept_by_worker(key: tuple, make: Callable[[], Any]) -> Any:
    """An object that later tasks of the same Python worker find again, such as a tokenizer with what it has learned."""
    kept = sys.modules.setdefault("_kept_by_worker", ModuleType("_kept_by_worker")).__dict__
    if key not in kept:
        kept[key] = make()
    return kept[key]


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate result to the shared folder and read it back.

    Cuts the lineage: a lost executor costs no recomputation of what stands before, and
    later plans see the real size of the table.
    """
    path = run_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(edges: DataFrame, max_rounds: int = 60) -> DataFrame:
    """Component of every node that has an edge: (node, component), component being its smallest node.

    ``edges`` has two bigint columns ``a`` and ``b``; loops and repeats are ignored. Alternates
    the large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce and
    Beyond", 2014), in which every node hands its neighbours to the smallest of them, until the
    edges form one star per component. No step gathers a node's neighbours in one row, and
    the joins can be split by adaptive execution where a node has very many.
    """
    a, b = F.col("a"), F.col("b")
    stars = saved(edges.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(), "edges")
    mark = None
    for _ in range(max_rounds):
        both = stars.union(stars.select(b.alias("a"), a.alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where(b > a).join(least, "a").select(b.alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        moved = large.join(least, "a").where(b != F.col("m")).select(b.alias("a"), F.col("m").alias("b"))
        stars = saved(moved.union(least.select("a", F.col("m").alias("b"))).distinct(), "edges")
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark:
            break
        mark = now
    else:
        raise RuntimeError(f"components did not settle in {max_rounds} rounds")
    return stars.select(a.alias("node"), b.alias("component")).union(
        stars.select(b.alias("node"), b.alias("component")).distinct())


ship(__name__)
