"""The dataset manifest against a plain recursive tree, on documents made up for the test."""

import hashlib

import pytest
from pyspark.sql import functions as F

from sparkwright.llm.manifest import folded, leaf_hash, manifest, proof_hash


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(hashes, fanout):
    """Root and, for every leaf, the hashes beside its path."""
    levels, beside, at = [hashes], [[] for _ in hashes], list(range(len(hashes)))
    while len(levels[-1]) > 1:
        runs = [levels[-1][i:i + fanout] for i in range(0, len(levels[-1]), fanout)]
        for leaf, i in enumerate(at):
            beside[leaf] += [h for j, h in enumerate(runs[i // fanout]) if j != i % fanout]
            at[leaf] = i // fanout
        levels.append([digest(*run) for run in runs])
    return levels[-1][0], beside


@pytest.mark.parametrize("fanout,levels", [(2, 9), (2, 2), (3, 1)])
def test_proofs_equal_a_plain_tree(spark, fanout, levels):
    sizes = {None: 1, "": 2, "de": 37, "en": 70, "é": 5}
    docs = [(1000 * g + i, f"text {i}" if i % 5 else None, lang, "clash") for g, (lang, n) in enumerate(sizes.items()) for i in range(n)]
    rows = spark.createDataFrame(docs, "doc_id bigint, text string, lang string, item string").repartition(7)
    leaves = rows.select("doc_id", "lang", "item", leaf_hash(F.col("doc_id"), F.col("text")).alias("hash"))
    out = manifest(leaves, "lang", fanout, levels).withColumn("fold", folded(F.col("hash"), F.col("steps")))
    got = {r.doc_id: r for r in out.withColumn("proof", proof_hash(F.col("steps"))).collect()}

    fields = [(f"{len(str(i))}:{i}" + ("-" if t is None else f"{len(t)}:{t}"), i, lang) for i, t, lang, _ in docs]
    trees = [tree([digest(f) for f, _, g in fields if g == lang], fanout) for lang in sizes]
    root, above = tree([t[0] for t in trees], fanout)
    for g, lang in enumerate(sizes):
        for n, (f, i) in enumerate((f, i) for f, i, x in fields if x == lang):
            r = got.pop(i)
            assert (r.hash, r.subroot, r.root, r.fold, r.item) == (digest(f), trees[g][0], root, root, "clash")
            assert r.proof == digest(*trees[g][1][n], *above[g])
    assert not got


def test_changed_and_odd_documents(spark):
    leaves = spark.createDataFrame([(None, "a", "1"), (5, "a", "2"), (5, "a", "2"), (6, None, "3")], "doc_id bigint, lang string, hash string")
    out = manifest(leaves, "lang").select("root", folded(F.col("hash"), F.col("steps")).alias("same"), folded(F.lit("x"), F.col("steps")).alias("other"))
    assert all(r.same == r.root != r.other for r in out.collect()) and out.count() == 4
    assert manifest(leaves.where("false"), "lang").collect() == []
