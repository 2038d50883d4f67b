"""Centroid clustering of vectors by Lloyd's rounds, sharded by dimension.

Vectors are cut into blocks of a few components each, so that no task needs whole vectors or whole centroids.
In a round every column block measures its part of the squared distances against its slice of the centroids; the
parts of a vector are added up by key, and the nearest centroid is taken. The choice goes back to the
column blocks, each of which moves its own slice. Components are integers, so sums are exact and do not depend
on how the rows are divided among tasks.

The column blocks stay partitioned by key over all rounds: only distances and choices are shuffled, never vectors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.llm.common import saved, ship, table

ship(__name__)

#: Components of a column block, and vectors handled together.
WIDTH, CHUNK = 16, 4096
#: Beyond this, squared distances would leave 64 bits.
LARGEST = 1 << 27


def usable(vector: Column, dims: int, scale: int) -> Column:
    """Vectors of ``dims`` components, all finite and small enough for exact distances."""
    return (F.size(vector) == dims) & F.forall(vector, lambda x: F.coalesce(F.abs(x * scale) < LARGEST, F.lit(False)))


def whole_numbers(flat: np.ndarray, dims: int, scale: int) -> np.ndarray:
    return np.floor(scale * flat.astype(np.float64)).astype(np.int32).reshape(-1, dims)


def column_blocks(vectors: DataFrame, dims: int, scale: int, width: int = WIDTH) -> DataFrame:
    """(chunk, block, ids, numbers): a chunk of vectors as one row for each block of components; block 0 has the ids."""
    names = ["chunk", "block", "ids", "numbers"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId() << 32
        for whole in batches:
            for at in range(0, whole.num_rows, CHUNK):
                ids, lists = whole.slice(at, CHUNK).columns
                numbers = whole_numbers(lists.flatten().to_numpy(), dims, scale)
                starts = range(0, dims, width)
                rows = [[chunk] * len(starts), range(len(starts)), [ids.to_pylist()] + [[]] * (len(starts) - 1),
                        [numbers[:, a:a + width].tobytes() for a in starts]]
                types = [pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(r, t) for r, t in zip(rows, types, strict=True)], names)
                chunk += 1

    return vectors.mapInArrow(run, "chunk bigint, block int, ids array<bigint>, numbers binary")


def partial_distances(numbers: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances over some components: one row for each vector, one column for each centroid."""
    largest = max(np.abs(numbers).max(initial=0), np.abs(centroids).max(initial=0))
    kind = np.float64 if 4 * centroids.shape[1] * int(largest) ** 2 < 1 << 53 else np.int64  # floats are faster
    a, b = numbers.astype(kind), centroids.astype(kind)
    return ((a * a).sum(1)[:, None] - 2 * (a @ b.T) + (b * b).sum(1)).astype(np.int64)


def nearest(distances: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid, the smaller one of equally near ones, and the distance to it."""
    return distances.argmin(1).astype(np.int32), distances.min(1)


def choices(columns: RDD, slices: dict[int, np.ndarray], tasks: int) -> RDD:
    """(chunk, (centroid numbers, distances)), the distances being added up over the column blocks."""
    parts = columns.map(lambda kv: (kv[0][1], partial_distances(kv[1], slices[kv[0][0]])))
    return parts.reduceByKey(np.add, tasks).mapValues(nearest)


def moved(columns: RDD, chosen: RDD, slices: dict[int, np.ndarray], tasks: int) -> dict[int, np.ndarray]:
    """The centroids' slices after a round, each worked out by its own column block; empty centroids stay."""
    k = len(slices[0])

    def sums(pair: tuple[tuple[int, int], tuple[np.ndarray, np.ndarray]]) -> tuple[int, np.ndarray]:
        (block, _), (numbers, near) = pair
        total = np.zeros((k, numbers.shape[1] + 1), dtype=np.int64)
        np.add.at(total, near, np.column_stack([numbers, np.ones(len(near), dtype=np.int64)]))
        return block, total

    def floor_mean(block: int, total: np.ndarray) -> np.ndarray:
        count = total[:, -1:]
        return np.where(count > 0, total[:, :-1] // np.maximum(count, 1), slices[block])

    back = chosen.flatMap(lambda kv: [((block, kv[0]), kv[1][0]) for block in slices])
    return (columns.join(back, tasks).map(sums).reduceByKey(np.add, len(slices))
            .map(lambda kv: (kv[0], floor_mean(*kv))).collectAsMap())


def cluster(vectors: DataFrame, first: Column, k: int, rounds: int, dims: int, scale: int) -> DataFrame:
    """Assign every vector of ``vectors`` (vec_id, embedding) to one of ``k`` centroids.

    A component x counts as floor(``scale`` * x). The ``k`` usable vectors that come first by ``first`` are the first
    centroids; null ids come last. Returns vec_id, cluster, distance (squared), cluster_inertia and inertia
    (distance summed over the cluster and over all), and centroid_sha256.

    Vectors that are null, of another length, or hold null, non-finite or huge components (see ``LARGEST``) take
    no part. Repeated rows count each. Fewer than ``k`` usable vectors give fewer centroids, none gives no rows.
    """
    spark = vectors.sparkSession
    kept = vectors.select(F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>")).where(
        usable(F.col("embedding"), dims, scale))
    seeds = kept.orderBy(first.asc_nulls_last(), "embedding").limit(k).collect()
    result = "vec_id bigint, cluster int, distance bigint, cluster_inertia bigint, inertia bigint, centroid_sha256 string"
    if not seeds:
        return spark.createDataFrame([], result)
    centroids = whole_numbers(np.array([s.embedding for s in seeds]), dims, scale).astype(np.int64)
    slices = {i: centroids[:, a:a + WIDTH] for i, a in enumerate(range(0, dims, WIDTH))}
    widths = {i: s.shape[1] for i, s in slices.items()}

    blocks = saved(column_blocks(kept, dims, scale), "column-blocks")
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    columns = (blocks.select("block", "chunk", "numbers").rdd
               .map(lambda r: ((r[0], r[1]), np.frombuffer(r[2], dtype=np.int32).reshape(-1, widths[r[0]])))
               .partitionBy(tasks).persist(StorageLevel.MEMORY_AND_DISK))
    try:
        for _ in range(rounds):
            slices = moved(columns, choices(columns, slices, tasks), slices, tasks)
        rows = choices(columns, slices, tasks).map(lambda kv: (kv[0], bytearray(kv[1][0]), bytearray(kv[1][1])))
        chosen = saved(spark.createDataFrame(rows, "chunk bigint, cluster binary, distance binary"), "choices")
    finally:
        columns.unpersist()

    centroids = np.hstack([slices[i] for i in sorted(slices)])
    digests = pa.array([hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()])
    names = [c.split()[0] for c in result.split(", ")][:3]

    def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, near, far in zip(*batch.columns, strict=True):
                near, far = np.frombuffer(near.as_py(), dtype=np.int32), np.frombuffer(far.as_py(), dtype=np.int64)
                yield pa.RecordBatch.from_arrays([ids.values, pa.array(near), pa.array(far)], names)

    found = saved(blocks.where("block = 0").join(chosen, "chunk").select("ids", "cluster", "distance").mapInArrow(
        rows_of, ", ".join(result.split(", ")[:3])), "clusters")
    inertia = {r[0]: r[1] for r in found.groupBy("cluster").agg(F.sum("distance")).collect()}
    facts = spark.createDataFrame([(i, s, sum(inertia.values()), digests[i].as_py()) for i, s in inertia.items()],
                                  "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return found.join(F.broadcast(facts), "cluster").select(*[c.split()[0] for c in result.split(", ")])


def clustered_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All vectors of the ``embeddings`` table in eight clusters, after ten rounds from pseudo-random vectors of it."""
    order = F.sha2(F.concat(F.lit("3:"), F.col("vec_id").cast("string")), 256)
    return cluster(table(spark, data_dir, "embeddings"), order, k=8, rounds=10, dims=64, scale=1024)
