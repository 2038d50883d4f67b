"""Exact top-k search by inner product, skipping blocks of documents that cannot reach the top k.

Vectors are cut into ranges by id, and ranges into blocks. A block keeps the largest and smallest value
of every component, whose products with a query, summed over the components, bound the score of all its
vectors. Each query takes the blocks of a range from the highest bound down, scores them through their
forward index (the block's rows), and stops at the first bound below its k-th best score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkwright.llm.common import saved, ship, table

ship(__name__)

#: Vectors in a block, and in a range (what one task holds at a time); queries in a group.
BLOCK, RANGE, GROUP = 512, 16_384, 1_024


def quantized(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = 64) -> DataFrame:
    """(vec_id, v) with whole-number components floor(scale * x); rows without a usable vector are left out."""
    usable = F.col(vector_col).isNotNull() & F.col(id_col).isNotNull() & F.forall(
        vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(usable).select(F.col(id_col).alias("vec_id"), F.transform(
        vector_col, lambda x: F.floor(x.cast("double") * scale)).alias("v"))


def best_in_range(queries: np.ndarray, query_ids: np.ndarray, ids: np.ndarray, rows: np.ndarray, k: int) -> pd.DataFrame:
    """The k best rows of a range for every query, other than the query itself; ties go to the smaller id."""
    order = np.argsort(ids, kind="stable")
    ids, rows = ids[order], rows[order]
    starts = np.arange(0, len(rows), BLOCK)
    most, least = np.maximum.reduceat(rows, starts), np.minimum.reduceat(rows, starts)
    bounds = np.maximum(queries, 0) @ most.T + np.minimum(queries, 0) @ least.T
    turn = np.argsort(-bounds, axis=1, kind="stable")
    top = np.full((len(queries), k), -np.inf)
    found = np.full((len(queries), k), np.iinfo(np.int64).max)
    for rank in range(len(starts)):
        block = turn[:, rank]
        alive = bounds[np.arange(len(queries)), block] >= top[:, -1]
        if not alive.any():
            break
        for b in np.unique(block[alive]):
            at = np.flatnonzero(alive & (block == b))
            own = ids[starts[b]:starts[b] + BLOCK]
            scores = queries[at] @ rows[starts[b]:starts[b] + BLOCK].T
            scores[query_ids[at][:, None] == own] = -np.inf
            if len(own) > k:  # all that reach the k-th score stay in, for ties
                kth = -np.partition(-scores, k - 1, axis=1)[:, k - 1]
                scores[scores < np.maximum(kth, top[at, -1])[:, None]] = -np.inf
            some = np.flatnonzero((scores > -np.inf).any(axis=0))
            both = np.hstack([top[at], scores[:, some]])
            names = np.hstack([found[at], np.broadcast_to(own[some], (len(at), len(some)))])
            best = np.lexsort((names, -both), axis=1)[:, :k]
            top[at], found[at] = np.take_along_axis(both, best, 1), np.take_along_axis(names, best, 1)
    q, place = np.nonzero(top > -np.inf)
    return pd.DataFrame({"query_id": query_ids[q], "vec_id": found[q, place], "score": top[q, place].astype(np.int64)})


def _packed(rows: DataFrame, size: int, name: str) -> DataFrame:
    """Rows gathered to ranges of at most ``size`` vectors: (name, ids, values), values being the components in a row."""
    part = rows.groupBy(name).agg(F.sort_array(F.collect_list(F.struct("vec_id", "v"))).alias("all"))
    return part.select(name, F.col("all.vec_id").alias("ids"), F.flatten("all.v").alias("values"))


def _numbered(vectors: DataFrame, size: int, name: str) -> DataFrame:
    """Give every vector the number of its range: ids are dealt in order, ``size`` to a range."""
    spread = vectors.repartitionByRange("vec_id").withColumn("_part", F.spark_partition_id())
    spread = saved(spread.sortWithinPartitions("vec_id"), name)
    parts = spread.groupBy("_part").count()
    before = parts.select("_part", (F.sum("count").over(Window.orderBy("_part")) - F.col("count")).alias("_before"))
    place = F.row_number().over(Window.partitionBy("_part").orderBy("vec_id")) + F.col("_before") - 1
    return spread.join(F.broadcast(before), "_part").select("vec_id", "v", F.floor(place / size).alias(name))


def top_k(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query vector its k best others, all of them if fewer.

    ``vectors`` has vec_id and v (whole-number components); ``is_query`` picks the queries among
    them. Missing components of shorter vectors count as zero. Ties go to the smaller vec_id. Scores have
    to stay under 2**53, up to which doubles are exact.
    """
    width = vectors.agg(F.max(F.size("v"))).first()[0] or 0
    padded = vectors.select("vec_id", F.concat("v", F.array_repeat(F.lit(0).cast("bigint"), F.lit(width) - F.size("v"))).alias("v"))
    ranges = saved(_packed(_numbered(padded, RANGE, "range"), RANGE, "range"), "vector-ranges")
    groups = _packed(_numbered(padded.where(is_query), GROUP, "group"), GROUP, "group")
    count = ranges.count()
    # Every group of queries meets every range once: the queries against all rows, in blocks.
    sent = groups.select(F.col("ids").alias("query_ids"), F.col("values").alias("queries"),
                         F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(max(count - 1, 0)).cast("bigint"))).alias("range"))
    # Either side takes far more memory than its files suggest, so none is gathered for a broadcast.
    met = sent.join(ranges.hint("merge"), "range").select("query_ids", "queries", "ids", "values")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for qid, q, ids, rows in batch.itertuples(index=False):
                shape = lambda x, n: np.asarray(x, dtype=np.float64).reshape(n, -1)
                yield best_in_range(shape(q, len(qid)), np.asarray(qid), np.asarray(ids), shape(rows, len(ids)), k)

    best = met.mapInPandas(run, "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all others."""
    return top_k(quantized(table(spark, data_dir, "embeddings")), F.col("vec_id") % 20 == 0)
