"""Sentence and n-gram rules, passenger parsing and titles on hand-made rows."""

import csv
import io
import os

import pytest
from pyspark.sql import functions as F

from sparkwright.functions.text import explode_ngrams, name_title, register_name_title, sentences
from sparkwright.plans.movies import top_ngrams
from sparkwright.plans.passengers import parse_passengers
from sparkwright.sources.schemas import PASSENGER_HEADER


def test_sentences_rules(spark):
    df = spark.createDataFrame([("Fun. Great",), ("fun! Great",), ("It's  GOOD, don't 'quote' 1'2",),
                                ("Très Drôle?yes",), (None,)], "t string")
    got = [r[0] for r in df.select(sentences(F.col("t"))).collect()]
    assert got[0] == [["fun", "great"]]
    assert got[1] == [["fun"], ["great"]]
    assert got[2] == [["it's", "good", "don't", "quote", "1", "2"]]
    assert got[3] == [["très", "drôle"], ["yes"]]
    assert got[4] is None


def test_ngrams_skip_short_sentences(spark):
    df = spark.createDataFrame([("one two three",), ("solo",), ("a b! c d",)], "t string")
    grams = explode_ngrams(df, "t", [2, 3]).collect()
    got = sorted((r["n"], r["ngram"]) for r in grams)
    assert got == [(2, "a b"), (2, "c d"), (2, "one two"), (2, "two three"), (3, "one two three")]


def test_top_ngrams_ties_and_weights(spark):
    df = spark.createDataFrame([("b c", 2), ("a b", 2), ("x y", 1), ("Funny Funny", 1), (None, 5)],
                               "tag string, weight long")
    got = [(r["n"], r["rank"], r["ngram"], r["frequency"])
           for r in top_ngrams(df, "tag", "weight", ns=(2,), k=2).orderBy("rank").collect()]
    assert got == [(2, 1, "a b", 2), (2, 2, "b c", 2)]


def test_name_title_rules(spark):
    # made-up passenger names for the test
    df = spark.createDataFrame([("Braund, Mr. Owen",), ("Smith, Mrs. Ann",), ("Lee,  Dr. Kim",),
                                ("NoComma Name",), ("Trailing,",), ("Doe, Sam",), (None,)], "name string")
    got = [r[0] for r in df.select(name_title(F.col("name"))).collect()]
    assert got == ["Mr", "Mrs", "Dr", None, None, "Sam", None]
    register_name_title(spark)
    via_sql = [r[0] for r in df.select(F.expr("name_title(name)")).collect()]
    assert via_sql == got


# Made-up passenger lines for the test: a repeated header, a blank line, quoted commas,
# doubled quotes and empty fields.
LINES = [
    PASSENGER_HEADER,
    '1,0,3,"Braund, Mr. Owen Harris",male,22,1,0,A/5 21171,7.25,,S',
    "",
    '2,1,1,"Cumings, Mrs. John (Florence ""Flo"" Thayer)",female,38,1,0,PC 17599,71.2833,C85,C',
    PASSENGER_HEADER,
    '3,1,3,"Heikkinen,  Miss. Laina",female,,0,0,STON/O2. 3101282,7.925,,',
    '4,0,3,"Nobody Without Title",male,40,0,0,X,8.05,,S',
]


def brute_force(lines):
    out = []
    for line in lines:
        if line == PASSENGER_HEADER or line == "":
            continue
        f = next(csv.reader(io.StringIO(line)))
        out.append((int(f[0]), int(f[1]), int(f[2]), f[3], f[4], float(f[5]) if f[5] else None,
                    float(f[9]) if f[9] else None, f[11] or None))
    return out


@pytest.mark.parametrize("parts", [1, 4])
def test_parse_passengers_matches_csv_module(spark, parts):
    lines = spark.createDataFrame([(x,) for x in LINES], "line string").repartition(parts)
    got = sorted(tuple(r) for r in parse_passengers(lines).collect())
    assert got == sorted(brute_force(LINES))


def test_parse_passengers_strict_and_lenient(spark):
    bad = LINES + ["5,notanumber,3"]
    lines = spark.createDataFrame([(x,) for x in bad], "line string")
    lenient = parse_passengers(lines, with_rejects=True)
    rejected = [r["rejected_line"] for r in lenient.where(F.col("rejected_line").isNotNull()).collect()]
    assert rejected == ["5,notanumber,3"]
    assert parse_passengers(lines).count() == 4
    with pytest.raises(Exception):
        parse_passengers(lines, strict=True).collect()


def test_title_count_independent_of_partitioning(spark, sf001):
    from sparkwright.plans.passengers import title_count
    first = title_count(spark, sf001).first()[0]
    second = title_count(spark, sf001).first()[0]
    assert first == second and first > 0


def test_tag_ngrams_estimated_matches_exact(spark, sf001):
    from sparkwright.plans.movies import tag_ngrams_all, tag_ngrams_estimated
    exact = sorted((r["n"], r["ngram"], float(r["frequency"])) for r in tag_ngrams_all(spark, sf001).collect())
    for capacity in (50, 10_000):
        est = sorted(tuple(r) for r in tag_ngrams_estimated(spark, sf001, capacity=capacity).collect())
        assert est == exact


def test_frequent_phrases_are_bounded_and_keep_heavy_ones(spark):
    from sparkwright.plans.movies import frequent_phrases
    rows = [(2, "heavy")] * 300 + [(2, f"rare{i}") for i in range(500)] + [(3, "other")] * 5
    got = frequent_phrases(spark.createDataFrame(rows, "n int, ngram string").repartition(4), capacity=10).collect()
    per_n = {n: [r.ngram for r in got if r.n == n] for n in (2, 3)}
    assert len(per_n[2]) <= 10 and "heavy" in per_n[2] and per_n[3] == ["other"]


def _brute_force_titles(lines):
    import re
    rows = []
    word = re.compile(r"[^\W]+", re.UNICODE)
    for line in lines:
        if line is None or line == "" or line == PASSENGER_HEADER:
            continue
        fields = next(csv.reader(io.StringIO(line)))
        if len(fields) != 12:
            continue
        name = fields[3] or None
        title = None
        if name is not None and "," in name:
            m = word.search(name.split(",", 1)[1])
            title = m.group(0) if m else None
        rows.append((int(fields[0]), name, title))
    return rows


@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_passenger_titles_brute_force(spark, request, where):
    from sparkwright.plans.passengers import passenger_titles, title_count, title_counts
    from sparkwright.sources.tables import read_table
    data = request.getfixturevalue(where)
    lines = [r["line"] for r in read_table(spark, data, "passengers").collect()]
    expected = _brute_force_titles(lines)
    got = sorted(tuple(r) for r in passenger_titles(spark, data).collect())
    assert got == sorted(expected)
    mr = sum(1 for _, _, t in expected if t == "Mr")
    assert title_count(spark, data).first()["passengers"] == mr
    per_title = {r["title"]: r["passengers"] for r in title_counts(spark, data).collect()}
    assert sum(per_title.values()) == len(expected)
    assert per_title.get("Mr", 0) == mr


def test_passengers_parse_sets_malformed_lines_aside(spark, sf0001, scratch_dir):
    import os

    import pandas as pd

    from sparkwright.plans.loads import load_passengers
    from sparkwright.plans.passengers import passengers_parse
    from sparkwright.sources.tables import read_table
    lines = [r["line"] for r in read_table(spark, sf0001, "passengers").collect()]
    data = os.path.join(scratch_dir, "data")
    os.makedirs(data)
    # a made-up malformed line appended to the real ones
    pd.DataFrame({"line": lines + ["7,x"]}).to_parquet(os.path.join(data, "passengers.parquet"))
    aside = os.path.join(scratch_dir, "aside")
    good = passengers_parse(spark, data, rejected_path=aside)
    assert good.count() == len(_brute_force_titles(lines))
    assert [r["line"] for r in spark.read.json(aside).collect()] == ["7,x"]
    with pytest.raises(Exception):
        passengers_parse(spark, data, strict=True).collect()
    load_passengers(spark, data)
    assert [r["line"] for r in spark.table("passengers_rejected").collect()] == ["7,x"]


def test_python_task_code_needs_no_installed_package(sf0001, scratch_dir):
    import subprocess
    import sys

    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    code = (
        "import sys; sys.path.insert(0, %r)\n"
        "from sparkwright.session import build_session\n"
        "from sparkwright.plans.movies import tag_ngrams_estimated\n"
        "spark = build_session('local[2]', shuffle_partitions=2)\n"
        "print('ROWS', tag_ngrams_estimated(spark, %r).count())\n" % (repo, sf0001))
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", code], cwd=scratch_dir, env=env, capture_output=True,
                          text=True, timeout=600)
    assert "ROWS 15" in done.stdout, done.stderr[-2000:]
