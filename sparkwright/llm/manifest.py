"""A Merkle tree over a dataset: one root hash for all documents, and a short proof for each.

Documents of a group (a language, say) are the leaves of a tree, in order of their id; the groups' roots are the
leaves of a last tree. A node is the hash of its children's hashes.

Every leaf gets its rank, whose digits say where it stands: leaves that differ in the last digit alone share a
parent. So the digits are grouped away one after the other, each time nesting the children in a struct
of their parent, until one row holds a block of the tree. A block has a fixed number of levels, so no row grows
with the data; the roots of all blocks are the leaves of the next ones. On the way back a block hands each of its leaves
the hashes beside its path by transforming the nested structs: leaves are never joined, whole blocks are, once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkwright.llm.common import saved
from sparkwright.operators.joins import join_lookup
from sparkwright.operators.ranking import with_global_rank

FANOUT = 2
#: Levels in a block; with two children a node, it has up to 512 leaves.
LEVELS = 9
#: The hashes before and after a node among its parent's children, for every level up to the root.
STEPS = "array<struct<left: string, right: string>>"


def field_text(value: Column) -> Column:
    """A value told apart from its neighbours: its length in bytes, a colon and the value; a dash for null."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf_hash(*values: Column) -> Column:
    return F.sha2(F.concat(*map(field_text, values)), 256)


def proof_hash(steps: Column) -> Column:
    """One hash for all hashes of a proof, from the leaf's level up."""
    return F.sha2(F.array_join(F.transform(steps, lambda s: F.concat(s.left, s.right)), ""), 256)


def folded(leaf: Column, steps: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(steps, leaf, lambda h, s: F.sha2(F.concat(s.left, h, s.right), 256))


def ranked(leaves: DataFrame) -> DataFrame:
    """(tree, rank, total, item): ``leaves`` (tree, doc_id, hash, ...) numbered from 0 in their tree, by id.

    Rows are sorted over many tasks; each task's share of a tree starts where those before it end.
    """
    name = [c for c in leaves.columns if c != "tree"]
    spread = leaves.repartitionByRange("tree", "doc_id", "hash").sortWithinPartitions("tree", "doc_id", "hash")
    rows = saved(spread.select("tree", F.struct(*name).alias("item"), F.spark_partition_id().alias("part"),
                               F.monotonically_increasing_id().alias("place")), "sorted-leaves")
    shares = rows.groupBy("tree", "part").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("part")) - F.col("n") - F.col("first")
    shares = shares.select("tree", "part", before.alias("shift"), F.sum("n").over(tree).alias("total"))
    return join_lookup(rows, shares, ["tree", "part"]).select("tree", (F.col("place") + F.col("shift")).alias("rank"), "total", "item")


def rolled_up(nodes: DataFrame, fanout: int, levels: int) -> DataFrame:
    """(tree, block, total, node): the blocks of nodes (tree, rank, total, item), each in one nested struct.

    ``total`` counts the nodes of the tree. A level is hashed while its tree still has several nodes there.
    """
    digits = [f"digit_{i}" for i in range(levels)]
    rows = nodes.select("tree", F.expr(f"rank div {fanout ** levels}").alias("block"), "total", F.col("item").alias("node"),
                        *[F.expr(f"cast(rank div {fanout ** i} % {fanout} as int)").alias(d) for i, d in enumerate(digits)])
    rows = rows.repartition("tree", "block")  # every later grouping finds its rows together
    for i, digit in enumerate(digits):
        kept, several = ["tree", "block", "total", *digits[i + 1:]], f"total > {fanout ** i}"
        kids = F.expr(f"transform(sort_array(collect_list(struct({digit}, node))), kid -> kid.node)").alias("kids")
        top = f"if({several}, sha2(array_join(kids.hash, ''), 256), kids[0].hash)"
        rows = rows.groupBy(*kept).agg(kids).selectExpr(*kept, f"struct({top} as hash, {several} as hashed, kids) as node")
    return rows


def unrolled(node: str, steps: str, levels: int) -> Column:
    """All leaves of a block with their steps; ``steps`` are those above the block."""
    left = "array_join(slice(x.node.kids.hash, 1, i), '') as left"
    right = "array_join(slice(x.node.kids.hash, i + 2, size(x.node.kids)), '') as right"
    beside = f"concat(if(x.node.hashed, array(struct({left}, {right})), array()), x.steps)"
    found = f"array(struct({node} as node, {steps} as steps))"
    for _ in range(levels):
        found = f"flatten(transform({found}, x -> transform(x.node.kids, (kid, i) -> struct(kid as node, {beside} as steps))))"
    return F.expr(found)


def proofs(nodes: DataFrame, above: Callable[[DataFrame], DataFrame], fanout: int, levels: int) -> DataFrame:
    """(tree, item, steps, subroot, root) for all nodes (tree, rank, total, item).

    ``above`` takes the trees' roots (tree, hash) and returns (tree, steps, subroot, root), what stands above them.
    """
    blocks = saved(rolled_up(nodes, fanout, levels), "tree-blocks")
    if (blocks.agg(F.max("total")).first()[0] or 0) <= fanout ** levels:
        placed = join_lookup(blocks, above(blocks.select("tree", "node.hash")), "tree")
    else:
        parents = blocks.select("tree", F.col("block").alias("rank"), F.expr(f"(total - 1) div {fanout ** levels} + 1").alias("total"),
                                F.struct("node.hash", "block").alias("item"))
        higher = proofs(parents, above, fanout, levels).select("tree", "item.block", "steps", "subroot", "root")
        placed = join_lookup(blocks, saved(higher, "block-proofs"), ["tree", "block"])
    leaves = placed.select("tree", "subroot", "root", F.explode(unrolled("node", "steps", levels)).alias("leaf"))
    return leaves.select("tree", "leaf.node", "leaf.steps", "subroot", "root").withColumnRenamed("node", "item")


def manifest(leaves: DataFrame, group: str, fanout: int = FANOUT, levels: int = LEVELS) -> DataFrame:
    """The proof of every document: the columns of ``leaves`` but ``group``, then steps, subroot and root.

    ``leaves`` has doc_id, ``hash``, the group and any columns to be carried along. A group's documents stand by id,
    null ids first, repeated ids by hash; the groups by their text's bytes, null first. An empty table gives no rows.
    ``folded`` and ``proof_hash`` work on the steps.
    """
    def none(roots: DataFrame) -> DataFrame:
        return roots.select("tree", F.array().cast(STEPS).alias("steps"), F.col("hash").alias("subroot"), F.col("hash").alias("root"))

    def over_groups(roots: DataFrame) -> DataFrame:
        counted = with_global_rank(roots, [F.col("tree")], "rank")
        nodes = counted.select(F.lit("").alias("tree"), (F.col("rank") - 1).cast("bigint").alias("rank"),
                               F.lit(roots.count()).cast("bigint").alias("total"), F.struct("hash", F.col("tree").alias("group")).alias("item"))
        tops = proofs(nodes, none, fanout, levels)
        return saved(tops.select(F.col("item.group").alias("tree"), "steps", F.col("item.hash").alias("subroot"), "root"), "group-proofs")

    # The sign before a group's name keeps null apart from the empty text, and first.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    rows = saved(leaves.select(tree.alias("tree"), *[c for c in leaves.columns if c != group]), "leaves")
    return proofs(ranked(rows), over_groups, fanout, levels).select("item.*", "steps", "subroot", "root")
