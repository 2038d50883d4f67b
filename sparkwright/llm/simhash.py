"""SimHash near-duplicate detection with BK-trees over shards of fingerprints.

A document's fingerprint has a bit set where more than half of its word shingles' hashes have it.
Documents whose fingerprints differ in few bits are near copies; linked documents form groups.

Finding the links: 64 bits are cut into ``radius + 2`` blocks, of which fingerprints within the
radius share at least two unchanged. Every pair of blocks with its value therefore names a shard,
and each link lies inside some shard. A shard's distinct fingerprints are put into a BK-tree, whose
children are keyed by their Hamming distance to the parent, so a search follows only the edges
within the radius of the query's own distance. The trees live in the tasks that hold their shards:
all fingerprints together have no size bound, so no tree is sent through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.llm.common import connected_components, saved, ship, table

ship(__name__)

SHINGLE_WORDS = 3
MAX_BITS = 3
#: Shards with more fingerprints are cut again by their remaining bits before a tree is built.
TREE_SIZE = 2_000


def fingerprint(text: bytes | None, size: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a UTF-8 text; 0 where it has no word."""
    words = (text or b"").lower().split()  # bytes: folds A-Z only and splits at ASCII white space only
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(size)), strict=False) if len(words) >= size else [words]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, runs), repeat(42)), dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 65_536):
        part = hashes[at:at + 65_536].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = SHINGLE_WORDS, versions: bool = False) -> DataFrame:
    """(doc_id, fp) of every row; ``fp`` is the fingerprint as a signed bigint.

    With ``versions`` a hash of the text stands between them, which tells the texts of one id apart.
    """
    names = ["doc_id", "version", "fp"] if versions else ["doc_id", "fp"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = np.fromiter((fingerprint(t, shingle_words) for t in batch.columns[-1].to_pylist()),
                              dtype=np.uint64, count=batch.num_rows)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(fps.view(np.int64))], names)

    version = [F.xxhash64(text_col).alias("version")] if versions else []
    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), *version, F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(run, ", ".join(f"{name} bigint" for name in names))


def tree_links(fps: list[int], radius: int) -> Iterator[tuple[int, int]]:
    """Positions (i, j) that join everything linked within ``radius``; a spanning set, not all pairs."""
    group = list(range(len(fps)))

    def top(i: int) -> int:
        while group[i] != i:
            group[i] = group[group[i]]
            i = group[i]
        return i

    children: list[dict[int, int]] = [{}]
    for i in range(1, len(fps)):
        todo = [0]
        while todo:
            node = todo.pop()
            away = (fps[i] ^ fps[node]).bit_count()
            if away <= radius and (a := top(i)) != (b := top(node)):
                group[a] = b
                yield i, node
            todo += [child for d, child in children[node].items() if away - radius <= d <= away + radius]
        node = 0
        while (child := children[node].get(away := (fps[i] ^ fps[node]).bit_count())) is not None:
            node = child
        children[node][away] = i
        children.append({})


def _bits(low: int, high: int) -> int:
    return (1 << high) - (1 << low)


def shard_links(fps: np.ndarray, free: list[int], radius: int, tree_size: int = TREE_SIZE) -> Iterator[tuple[int, int]]:
    """Links among distinct fingerprints that agree on all but the ``free`` bits.

    A large shard is cut again: of ``radius + 1`` parts of the free bits, linked fingerprints share one.
    """
    if len(fps) <= tree_size or len(free) <= radius + 1:
        yield from tree_links(fps.tolist(), radius)
        return
    for part in np.array_split(np.array(free), radius + 1):
        mask = np.uint64(sum(1 << int(bit) for bit in part))
        order = np.argsort(fps & mask, kind="stable")
        cuts = np.flatnonzero(np.diff((fps & mask)[order])) + 1
        rest = [bit for bit in free if bit not in part]
        for members in np.split(order, cuts):
            if len(members) > 1:
                for i, j in shard_links(fps[members], rest, radius, tree_size):
                    yield int(members[i]), int(members[j])


def near_duplicate_links(fps: DataFrame, radius: int = MAX_BITS, tree_size: int = TREE_SIZE) -> DataFrame:
    """Edges (a, b) between the ``node`` values of fingerprints at most ``radius`` bits apart.

    ``fps`` holds one row (fp, node) per distinct fingerprint. Linked fingerprints are connected
    through the edges, which need not name every pair.
    """
    ends = [round(64 * i / (radius + 2)) for i in range(radius + 3)]
    blocks = [_bits(lo, hi) for lo, hi in zip(ends, ends[1:], strict=False)]
    masks = [a | b for a, b in combinations(blocks, 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    shards = F.explode(F.array(*(F.struct(F.lit(i).alias("pair"), F.col("fp").bitwiseAND(F.lit(m)).alias("value"))
                                 for i, m in enumerate(signed)))).alias("shard")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(pair, value, fp, node):
            new = np.flatnonzero((np.diff(pair) != 0) | (np.diff(value) != 0)) + 1
            starts = np.concatenate([[0], new])
            sizes = np.diff(np.concatenate([starts, [len(pair)]]))
            a, b = [], []
            for at, size in zip(starts[sizes > 1].tolist(), sizes[sizes > 1].tolist(), strict=True):
                mask = masks[pair[at]]
                free = [bit for bit in range(64) if not mask >> bit & 1]
                for i, j in shard_links(fp[at:at + size], free, radius, tree_size):
                    a.append(node[at + i])
                    b.append(node[at + j])
            return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

        held = None
        for batch in batches:
            if not batch.num_rows:
                continue
            cols = [batch.column(i).to_numpy() for i in range(4)]
            cols[2] = cols[2].view(np.uint64)
            held = cols if held is None else [np.concatenate(x) for x in zip(held, cols, strict=True)]
            last = (held[0] != held[0][-1]) | (held[1] != held[1][-1])
            cut = int(np.flatnonzero(last)[-1]) + 1 if last.any() else 0  # the last shard may go on
            if cut:
                yield links(*(c[:cut] for c in held))
                held = [c[cut:] for c in held]
        if held is not None:
            yield links(*held)

    keyed = fps.select(shards, "fp", "node").select("shard.pair", "shard.value", "fp", "node")
    met = keyed.repartition("pair", "value").sortWithinPartitions("pair", "value")
    return met.mapInArrow(run, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS, radius: int = MAX_BITS) -> DataFrame:
    """Group every document with its near copies: (doc_id, fingerprint, component_id).

    ``fingerprint`` has 16 lower-case hex digits; ``component_id`` is the smallest doc_id that links
    reach, the document's own included. A null or empty text has fingerprint zero and is linked like
    any other. Rows without a doc_id get the group of their fingerprint, or null if it has no id.
    Repeated rows stay repeated.
    """
    each = saved(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    # One node per distinct fingerprint, named by its smallest doc_id: exact copies never meet in a tree.
    nodes = saved(each.groupBy("fp").agg(F.min("doc_id").alias("node"), F.count("*").alias("copies")), "fingerprint-nodes")
    links = near_duplicate_links(nodes.where("node is not null").select("fp", "node"), radius)
    parts = connected_components(links)
    grouped = nodes.join(parts, "node", "left").select("fp", F.coalesce("component", "node").alias("component_id"), "copies", "node")
    groups = saved(grouped.where("copies > 1 or component_id != node").select("fp", "component_id"), "fingerprint-groups")
    return each.join(groups, "fp", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        F.coalesce("component_id", "doc_id").alias("component_id"))


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                            shingle_words: int = SHINGLE_WORDS, radius: int = MAX_BITS) -> DataFrame:
    """The documents, with one row kept from each group of near copies: the one of smallest id.

    Different texts may share an id: rows are told apart by id and text, and groups are formed by text alone. Of rows
    equal in both, any one stays. A row without an id stays only where its group has none with an id.
    """
    each = saved(fingerprints(docs, id_col, text_col, shingle_words, versions=True), "fingerprints")
    nodes = each.select("fp", F.col("fp").alias("node")).distinct()
    parts = connected_components(near_duplicate_links(nodes, radius)).withColumnRenamed("node", "fp")
    grouped = each.join(parts, "fp", "left").select(
        F.coalesce("component", "fp").alias("family"), F.struct(F.col("doc_id").isNull(), "doc_id", "version").alias("row"))
    families = grouped.groupBy("family", "row").agg(F.count("*").alias("n"))
    first = families.groupBy("family").agg(F.min("row").alias("first"), F.sum("n").alias("rows")).where("rows > 1")
    copies = saved(families.join(first, "family").select(
        F.col("row.doc_id").alias("_id"), F.col("row.version").alias("_version"),
        (F.col("row") == F.col("first")).alias("_stays"), "n").where("not _stays or n > 1"), "near-copies")

    def same(rows: DataFrame) -> Column:
        return docs[id_col].cast("bigint").eqNullSafe(rows["_id"]) & (F.xxhash64(docs[text_col]) == rows["_version"])

    repeated = copies.where("_stays")
    single = docs.join(copies, same(copies), "left_anti")
    if repeated.isEmpty():
        return single
    return single.union(docs.join(repeated, same(repeated), "left_semi").dropDuplicates([id_col, text_col]))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table."""
    return near_duplicates(table(spark, data_dir, "documents"))
