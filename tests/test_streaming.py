"""Streams over several files equal the batch result, survive restarts, and follow the token rules."""

import datetime as dt
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from sparkwright.sources.tables import read_table
from sparkwright.streaming import io, posts

# Parquet timestamps in microseconds, as Spark reads them.
US = {"coerce_timestamps": "us", "allow_truncated_timestamps": True}


def _write_parts(spark, df, folder, key, parts):
    """Split a table into ``parts`` Parquet files by ``key`` order, one per micro-batch."""
    os.makedirs(folder, exist_ok=True)
    pdf = df.orderBy(key).toPandas()
    size = -(-len(pdf) // parts)
    for i in range(parts):
        pdf.iloc[i * size:(i + 1) * size].to_parquet(os.path.join(folder, f"part-{i:03d}.parquet"), **US)


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_archive_exactly_once_over_restart(spark, sf0001, scratch_dir):
    lines = read_table(spark, sf0001, "log_lines")
    src, out, ckpt = (os.path.join(scratch_dir, p) for p in ("src", "out", "ckpt"))
    _write_parts(spark, lines, src, "seq", 3)
    first = sorted(os.listdir(src))
    hold = os.path.join(scratch_dir, "hold")
    os.makedirs(hold)
    os.replace(os.path.join(src, first[-1]), os.path.join(hold, first[-1]))
    io.run(io.archive(io.folder_stream(spark, src, "log_lines"), out, ckpt, trigger=None))
    io.run(io.archive(io.folder_stream(spark, src, "log_lines"), out, ckpt, trigger=None))
    os.replace(os.path.join(hold, first[-1]), os.path.join(src, first[-1]))
    io.run(io.archive(io.folder_stream(spark, src, "log_lines"), out, ckpt, trigger=None))
    archived = spark.read.schema("seq bigint, ts timestamp, line string").parquet(out)
    assert archived.count() == lines.count()
    assert archived.exceptAll(lines).count() == 0 and lines.exceptAll(archived).count() == 0


def test_filter_posts_keywords(spark):
    rows = [(1, "Spark is fun"), (2, "sparkling"), (3, "LAUNCH!"), (4, "we launch today")]
    df = spark.createDataFrame(rows, "post_id long, text string")
    assert sorted(r[0] for r in posts.filter_posts(df, ["spark", "launch"]).collect()) == [1, 4]
    assert posts.filter_posts(df, []).count() == 4


def test_trending_reports_close_windows_once(spark, scratch_dir):
    src, out, ckpt = (os.path.join(scratch_dir, p) for p in ("src", "out", "ckpt"))
    os.makedirs(src)
    base = pd.Timestamp("2026-03-02 00:00:00", tz="UTC")
    early = pd.DataFrame({"post_id": [1, 2, 3], "ts": [base, base + pd.Timedelta(seconds=1), base],
                          "author": ["a", "b", "c"], "text": ["#x #y", "#x", "#z"]})
    late = pd.DataFrame({"post_id": [4], "ts": [base + pd.Timedelta(hours=2)], "author": ["d"], "text": ["#w"]})
    early.to_parquet(os.path.join(src, "part-000.parquet"), **US)
    late.to_parquet(os.path.join(src, "part-001.parquet"), **US)
    for _ in range(2):
        io.run(posts.trending_reports(io.folder_stream(spark, src, "posts", max_files_per_trigger=1), out, ckpt, trigger=None))
    late.assign(post_id=[5], ts=[base + pd.Timedelta(hours=4)]).to_parquet(os.path.join(src, "part-002.parquet"), **US)
    io.run(posts.trending_reports(io.folder_stream(spark, src, "posts", max_files_per_trigger=1), out, ckpt, trigger=None))
    reports = io.all_batches(spark, out)
    first_window = reports.where(F.col("window_start") == F.lit(base.to_pydatetime())).orderBy("rank").collect()
    assert [(r["hashtag"], r["occurrences"], r["distinct_tags"]) for r in first_window] == [
        ("#x", 2, 3), ("#y", 1, 3), ("#z", 1, 3)]
    per_window = reports.groupBy("window_start", "rank").count().where("count > 1")
    assert per_window.count() == 0


def test_text_stream_and_for_each_batch(spark, sf0001, scratch_dir):
    src = os.path.join(scratch_dir, "src")
    _write_parts(spark, read_table(spark, sf0001, "posts"), src, "post_id", 2)
    text_out, text_ck = os.path.join(scratch_dir, "text"), os.path.join(scratch_dir, "text_ck")
    tags = posts.hashtags(io.folder_stream(spark, src, "posts"))
    io.run(io.write_text_stream(tags, "hashtag", text_out, text_ck, trigger=None))
    written = sorted(r["value"] for r in spark.read.text(text_out).collect())
    expected = sorted(r["hashtag"] for r in posts.hashtags(read_table(spark, sf0001, "posts")).collect())
    assert written == expected
    seen = []
    batch_ck = os.path.join(scratch_dir, "batch_ck")
    io.run(io.for_each_batch(io.folder_stream(spark, src, "posts", max_files_per_trigger=1),
                             lambda df, batch_id: seen.append((batch_id, df.count())), batch_ck, trigger=None))
    assert [b for b, _ in seen] == [0, 1]
    assert sum(n for _, n in seen) == read_table(spark, sf0001, "posts").count()


def test_compacted_snapshot_reads_like_full_history(spark, sf0001, scratch_dir):
    posts_table = read_table(spark, sf0001, "posts")
    src, out, ckpt = (os.path.join(scratch_dir, p) for p in ("src", "out", "ckpt"))
    _write_parts(spark, posts_table, src, "post_id", 3)
    first = sorted(os.listdir(src))
    hold = os.path.join(scratch_dir, "hold")
    os.makedirs(hold)
    os.replace(os.path.join(src, first[-1]), os.path.join(hold, first[-1]))

    def counts():
        tags = posts.hashtags(io.folder_stream(spark, src, "posts"))
        return tags.groupBy("hashtag").agg(F.count(F.lit(1)).alias("occurrences"))

    io.run(io.versioned(counts(), out, ckpt, trigger=None))
    snap = io.compact(spark, out, ["hashtag"], os.path.join(scratch_dir, "snap"))
    os.replace(os.path.join(hold, first[-1]), os.path.join(src, first[-1]))
    io.run(io.versioned(counts(), out, ckpt, trigger=None))
    full = _sorted(io.latest_by_key(spark, out, ["hashtag"]))
    assert _sorted(io.latest_by_key(spark, out, ["hashtag"], snapshot=snap)) == full
    expected = posts.hashtags(posts_table).groupBy("hashtag").agg(F.count(F.lit(1)).alias("occurrences"))
    assert full == _sorted(expected)


def test_hashtag_archive_restart_without_loss_or_repeats(spark, sf0001, scratch_dir):
    table = read_table(spark, sf0001, "posts")
    src, out, ckpt = (os.path.join(scratch_dir, p) for p in ("src", "out", "ckpt"))
    _write_parts(spark, table, src, "post_id", 3)
    names = sorted(os.listdir(src))
    hold = os.path.join(scratch_dir, "hold")
    os.makedirs(hold)
    os.replace(os.path.join(src, names[-1]), os.path.join(hold, names[-1]))
    io.run(posts.archive_hashtags(io.folder_stream(spark, src, "posts"), out, ckpt, trigger=None))
    os.replace(os.path.join(hold, names[-1]), os.path.join(src, names[-1]))
    io.run(posts.archive_hashtags(io.folder_stream(spark, src, "posts"), out, ckpt, trigger=None))
    io.run(posts.archive_hashtags(io.folder_stream(spark, src, "posts"), out, ckpt, trigger=None))
    expected = posts.hashtags(table).select("post_id", "ts", "hashtag")
    rows = spark.read.parquet(os.path.join(out, "rows")).drop("batch_id")
    assert _sorted(rows) == _sorted(expected)
    text = sorted(r["value"] for r in spark.read.text(os.path.join(out, "text")).collect())
    assert text == sorted(r["hashtag"] for r in expected.collect())


def test_one_batch_by_default(spark, sf0001, scratch_dir):
    src = os.path.join(scratch_dir, "src")
    _write_parts(spark, read_table(spark, sf0001, "posts"), src, "post_id", 6)
    for limit, batches in ((None, 1), (2, 3)):
        out = os.path.join(scratch_dir, f"out-{limit}")
        stream = io.folder_stream(spark, src, "posts", max_files_per_trigger=limit)
        io.run(io.versioned(stream, out, out + "-ckpt", output_mode="append", trigger=None))
        assert io.all_batches(spark, out).select("batch_id").distinct().count() == batches
