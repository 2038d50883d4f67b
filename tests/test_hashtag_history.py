"""Hashtag counts merged over levels of folders, on posts made up for the test."""

import datetime as dt
import os

from sparkwright.sources.tables import read_table
from sparkwright.streaming import io
from sparkwright.streaming.hashtag_history import add_batch, folders_to_read, history, merged, period_counts
from sparkwright.streaming.posts import hashtags
from tests.test_streaming import _sorted, _write_parts


def test_few_folders_hold_every_batch_once(spark, scratch_dir):
    start, batches = dt.datetime(2026, 3, 2, 23, 58), []
    for n in range(14):
        rows = [(start + dt.timedelta(seconds=20 * n), "#a"), (start - dt.timedelta(hours=n), "#b")]
        batches.append(spark.createDataFrame(rows, "ts timestamp, hashtag string"))
        add_batch(batches[n], n, scratch_dir, fanout=3)
        if n in (4, 8, 13):
            add_batch(batches[n], n, scratch_dir, fanout=3)  # a replay after a failure
            every = batches[0]
            for b in batches[1:]:
                every = every.union(b)
            assert _sorted(history(spark, scratch_dir, fanout=3)) == _sorted(merged(period_counts(every)))
    assert [f.split("height-")[1] for f in folders_to_read(spark, scratch_dir, 3)] == ["2/0", "1/3", "0/12", "0/13"]
    days = history(spark, scratch_dir, "day", fanout=3)
    assert {r.level for r in days.collect()} == {"day"}
    plan = days._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == plan.count("PartitionFilters: [isnotnull(level") >= 4


def test_resumed_stream_equals_one_count(spark, sf0001, scratch_dir):
    posts = read_table(spark, sf0001, "posts")
    source, path, checkpoint = (os.path.join(scratch_dir, p) for p in ("in", "out", "checkpoint"))
    _write_parts(spark, posts, source, "post_id", 5)

    def run(files_per_batch):
        tags = hashtags(io.folder_stream(spark, source, "posts", max_files_per_trigger=files_per_batch))
        io.run(io.for_each_batch(tags, lambda b, n: add_batch(b, n, path, 2), checkpoint, trigger=None))

    run(1)
    posts.limit(50).withColumn("post_id", posts.post_id + 10_000_000).coalesce(1).write.mode("append").parquet(source)
    run(1)
    expected = merged(period_counts(hashtags(spark.read.schema(posts.schema).parquet(source))))
    assert _sorted(history(spark, path, fanout=2)) == _sorted(expected)
