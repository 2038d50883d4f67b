"""Spark operators against plain-Python versions of the same rules on random inputs."""

import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from sparkwright.functions.text import explode_ngrams

ALPHABET = list("abcXYZ019  '’!?.,-éßЖ")
WORD = regex.compile(r"(?:[\p{L}\p{N}]|(?<=\p{L})['’](?=\p{L}))+")


def python_ngrams(texts, ns=(2, 3, 4)):
    out = []
    for text in texts:
        for sentence in regex.split(r"[!?]", text.lower()):
            words = WORD.findall(sentence)
            for n in ns:
                for i in range(len(words) - n + 1):
                    out.append((n, " ".join(words[i:i + n])))
    return sorted(out)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.text(alphabet=ALPHABET, max_size=40), min_size=1, max_size=12))
def test_ngrams_match_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "tag string")
    got = sorted((r["n"], r["ngram"]) for r in explode_ngrams(df, "tag", [2, 3, 4]).collect())
    assert got == python_ngrams(texts)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c", "d", None]), st.integers(0, 3)), min_size=1,
                max_size=60), st.integers(1, 5))
def test_rank_by_count_matches_python(spark, rows, parts):
    from sparkwright.operators.ranking import rank_by_count
    df = spark.createDataFrame(rows, "k string, v int").repartition(parts)
    got = [(r["rank"], r["k"], r["count"]) for r in rank_by_count(df, "k").orderBy("rank").collect()]
    counts = {}
    for k, _ in rows:
        counts[k] = counts.get(k, 0) + 1
    ordered = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0] is None, kv[0] or ""))
    assert got == [(i + 1, k, c) for i, (k, c) in enumerate(ordered)]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.one_of(st.none(), st.floats(-5, 15, allow_nan=False)), min_size=1, max_size=50))
def test_histogram_matches_python(spark, values):
    import math

    from sparkwright.operators.aggregates import histogram
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = {r["bucket"]: r["count"] for r in histogram(df, "v", 5, 0, 10).collect()}
    want = {b: 0 for b in range(7)}
    for v in values:
        if v is None:
            continue
        b = 0 if v < 0 else 6 if v >= 10 else math.floor(v / 2) + 1
        want[b] += 1
    assert got == want
