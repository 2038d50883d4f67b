"""Hashtag analytics on a stream of posts: extraction and archiving, keyword filtering,
running and sliding-window counts, per-window top ten and distinct-tag estimates.

A hashtag is any token of the text split on the single space character that starts
with ``#``; case and punctuation are kept (``#a,`` and ``#A`` differ from ``#a``), a bare
``#`` counts, and ``x#a`` does not.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.functions.text import space_tokens
from sparkwright.operators.ranking import top_k_per_group
from sparkwright.sources.tables import read_table
from sparkwright.streaming import io
from sparkwright.streaming.logs import (LATENESS, pane_counts, partial_results, spread_to_windows,
                                       windows_from_pane_counts)

WINDOW, SLIDE = "60 seconds", "2 seconds"


def hashtags(posts: DataFrame) -> DataFrame:
    """One row per hashtag occurrence: post_id, ts, author, hashtag."""
    tokens = posts.select("post_id", "ts", "author", F.explode(space_tokens(F.col("text"))).alias("hashtag"))
    return tokens.where(F.col("hashtag").startswith("#"))


def filter_posts(posts: DataFrame, keywords: list[str] | tuple[str, ...]) -> DataFrame:
    """Posts with a space-separated token equal to a keyword, case-insensitively; an empty
    keyword list keeps every post."""
    if not keywords:
        return posts
    wanted = F.array(*[F.lit(k.lower()) for k in keywords])
    tokens = F.transform(space_tokens(F.col("text")), lambda t: F.lower(t))
    return posts.where(F.arrays_overlap(tokens, wanted))


def rank_windows(counts: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` hashtags of each window (occurrences desc, hashtag asc) with the window's
    number of distinct hashtags. Works on static frames and on micro-batches."""
    distinct = counts.groupBy("window_start").agg(F.count(F.lit(1)).alias("distinct_tags"))
    top = top_k_per_group(counts, ["window_start"],
                          [F.col("occurrences").desc(), F.col("hashtag").asc()], k)
    return (top.join(distinct, "window_start")
            .select("window_start", "window_end", F.col("rank").cast("int").alias("rank"), "hashtag",
                    F.col("occurrences").cast("bigint").alias("occurrences"),
                    F.col("distinct_tags").cast("bigint").alias("distinct_tags")))


def trending_reports(stream: DataFrame, path: str, checkpoint: str, k: int = 10,
                     size: str = WINDOW, slide: str = SLIDE, lateness: str = LATENESS,
                     trigger: str | None = io.BATCH_INTERVAL):
    """Report each window's top ``k`` once, when the watermark closes the window.

    Two chained aggregations in ``append`` mode: hashtags are first counted per tumbling
    pane of one slide (each occurrence counted once), then pane counts are summed into the
    sliding windows holding each pane. There a window is keyed by its last moment alone, as
    every hashtag of every window is shuffled and kept in state. A window's counts arrive
    together in one micro-batch after the watermark passes its end; each micro-batch is
    ranked and written to its own ``batch_id`` folder, so a restart never repeats a report.
    """
    tags = hashtags(stream).withWatermark("ts", lateness)
    panes = tags.groupBy(F.window("ts", slide).alias("pane"), "hashtag").agg(F.count(F.lit(1)).alias("n"))
    windows = panes.select(F.window(F.window_time("pane"), size, slide).alias("w"), "hashtag", "n")
    end = F.timestamp_micros(F.unix_micros("last") + F.lit(1))
    counts = (windows.groupBy(F.window_time("w").alias("last"), "hashtag").agg(F.sum("n").alias("occurrences"))
              .select((end - F.lit(size).cast("interval")).alias("window_start"), end.alias("window_end"),
                      "hashtag", "occurrences"))
    return io.versioned(counts, path, checkpoint, output_mode="append", trigger=trigger,
                        transform=lambda batch, _id: rank_windows(batch, k))


# ------------------------------------------------------------------ jobs over the post table

def archive_hashtags(stream: DataFrame, path: str, checkpoint: str,
                     trigger: str | None = io.BATCH_INTERVAL):
    """Each micro-batch writes its hashtags as text lines under ``path/text`` and as rows
    (post_id, ts, hashtag) under ``path/rows``, each in a ``batch_id`` folder."""
    tags = hashtags(stream).select("post_id", "ts", "hashtag")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        batch.select("hashtag").write.mode("overwrite").text(f"{path}/text/batch_id={batch_id}")
        batch.write.mode("overwrite").parquet(f"{path}/rows/batch_id={batch_id}")
        batch.unpersist()

    writer = tags.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)
    return writer.start()


def stream_hashtags(spark: SparkSession, data_dir: str, path: str | None = None, checkpoint: str | None = None,
                    trigger: str | None = io.BATCH_INTERVAL, keep_running: bool = False) -> DataFrame:
    """Every hashtag occurrence of the post stream, archived as text lines per batch."""
    path, checkpoint = io.places(spark, "hashtags", path, checkpoint)
    io.finish(archive_hashtags(io.table_stream(spark, data_dir, "posts"), path, checkpoint, trigger=trigger), trigger, keep_running)
    return spark.read.parquet(f"{path}/rows").drop("batch_id")


def stream_filter_posts(spark: SparkSession, data_dir: str, keywords: tuple[str, ...] = ("spark", "launch"),
                        path: str | None = None, checkpoint: str | None = None,
                        trigger: str | None = io.BATCH_INTERVAL, keep_running: bool = False) -> DataFrame:
    """Posts of the stream mentioning any keyword, appended exactly once to Parquet files."""
    path, checkpoint = io.places(spark, "filter_posts", path, checkpoint)
    kept = filter_posts(io.table_stream(spark, data_dir, "posts"), list(keywords))
    io.finish(io.archive(kept, path, checkpoint, trigger=trigger), trigger, keep_running)
    return spark.read.schema("post_id bigint, ts timestamp, author string, text string").parquet(path)


def stream_hashtag_counts(spark: SparkSession, data_dir: str, size: str = WINDOW, slide: str = SLIDE, **run: Any) -> DataFrame:
    """Sliding 60-second hashtag counts every 2 seconds.

    Each micro-batch counts its occurrences once, per 2-second pane; each window sums its 30 panes
    when the result is read. ``run`` takes path, checkpoint, trigger and keep_running.
    """
    tags = hashtags(io.table_stream(spark, data_dir, "posts"))
    panes = partial_results(tags, "hashtag_counts", lambda batch: pane_counts(batch, "hashtag", slide), **run)
    return windows_from_pane_counts(panes, "hashtag", size, slide).select(
        "window_start", "window_end", "hashtag", "occurrences")


def stream_trending(spark: SparkSession, data_dir: str, k: int = 10, size: str = WINDOW, slide: str = SLIDE,
                    path: str | None = None, checkpoint: str | None = None, trigger: str | None = io.BATCH_INTERVAL,
                    keep_running: bool = False) -> DataFrame:
    """Top ten hashtags per sliding window with the window's distinct hashtag count, over all posts.

    While the stream runs, ``trending_reports`` writes each window's report to ``path``-reports as the window
    closes. The returned result is built from all panes, so it also has late posts and windows still open.
    """
    path, checkpoint = io.places(spark, "trending", path, checkpoint)
    live = trending_reports(io.table_stream(spark, data_dir, "posts"), f"{path}-reports", f"{checkpoint}-reports",
                            k, size, slide, trigger=trigger)
    try:
        counts = stream_hashtag_counts(spark, data_dir, size, slide, path=path, checkpoint=checkpoint, trigger=trigger,
                                       keep_running=keep_running)
        io.finish(live, trigger)
    finally:
        live.stop()
    return rank_windows(counts, k)


def stream_distinct_hashtags_estimate(spark: SparkSession, data_dir: str, size: str = WINDOW, slide: str = SLIDE,
                                      lg_config_k: int = 14, **run: Any) -> DataFrame:
    """Estimated distinct hashtags per sliding window, from fixed-size mergeable sketches.

    Each micro-batch makes one HyperLogLog sketch (2^``lg_config_k`` buckets, about 0.8% error at 14)
    per 2-second pane; each window unions the sketches of its 30 panes.
    """
    def sketches(batch: DataFrame) -> DataFrame:
        return (batch.groupBy(F.window("ts", slide).alias("p")).agg(F.hll_sketch_agg("hashtag", lg_config_k).alias("sketch"))
                .select(F.col("p.start").alias("pane_start"), "sketch"))

    parts = partial_results(hashtags(io.table_stream(spark, data_dir, "posts")), "distinct_hashtags", sketches, **run)
    panes = parts.groupBy("pane_start").agg(F.hll_union_agg("sketch").alias("sketch"))
    return (spread_to_windows(panes, size, slide).groupBy("window_start", "window_end")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("bigint").alias("distinct_tags")))


def stream_running_hashtags(spark: SparkSession, data_dir: str, path: str | None = None, checkpoint: str | None = None,
                            trigger: str | None = io.BATCH_INTERVAL, keep_running: bool = False) -> DataFrame:
    """Running count of every hashtag; only changed keys are written per batch (update mode)."""
    path, checkpoint = io.places(spark, "running_hashtags", path, checkpoint)
    tags = hashtags(io.table_stream(spark, data_dir, "posts"))
    counts = tags.groupBy("hashtag").agg(F.count(F.lit(1)).alias("occurrences"))
    io.finish(io.versioned(counts, path, checkpoint, output_mode="update", trigger=trigger), trigger, keep_running)
    return io.latest_by_key(spark, path, ["hashtag"])


def author_top_hashtags(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Batch report: each author's ten most used hashtags over the whole post table."""
    tags = hashtags(read_table(spark, data_dir, "posts"))
    counts = tags.groupBy("author", "hashtag").agg(F.count(F.lit(1)).alias("occurrences"))
    ranked = top_k_per_group(counts, ["author"], [F.col("occurrences").desc(), F.col("hashtag").asc()], k)
    return ranked.select("author", F.col("rank").cast("int").alias("rank"), "hashtag", "occurrences")


# ------------------------------------------------------------------ reference SQL (DuckDB)

_HASHTAGS = """
tags as (
  select post_id, ts, author, unnest(string_split(text, ' ')) as hashtag from posts
), hashtags as (select * from tags where starts_with(hashtag, '#'))"""

STREAM_HASHTAGS_SQL = f"with {_HASHTAGS} select post_id, ts, hashtag from hashtags"

STREAM_FILTER_POSTS_SQL = """
select post_id, ts, author, text from posts
where list_has_any(list_transform(string_split(text, ' '), lambda t: lower(t)), ['spark', 'launch'])
"""

STREAM_HASHTAG_COUNTS_SQL = f"""
with {_HASHTAGS}
select ws as window_start, ws + interval 60 second as window_end, hashtag,
       cast(count(*) as bigint) as occurrences
from hashtags, (select range as k from range(0, 30)) k,
     lateral (select to_timestamp(floor(epoch(ts) / 2) * 2 - k.k * 2) as ws)
group by 1, 2, 3
"""

STREAM_TRENDING_SQL = f"""
with counts as ({STREAM_HASHTAG_COUNTS_SQL}),
ranked as (
  select *, row_number() over (partition by window_start order by occurrences desc, hashtag) as rank,
         count(*) over (partition by window_start) as distinct_tags
  from counts)
select window_start, window_end, cast(rank as integer) as rank, hashtag, occurrences,
       cast(distinct_tags as bigint) as distinct_tags
from ranked where rank <= 10
"""

STREAM_RUNNING_HASHTAGS_SQL = f"""
with {_HASHTAGS}
select hashtag, cast(count(*) as bigint) as occurrences from hashtags group by hashtag
"""

AUTHOR_TOP_HASHTAGS_SQL = f"""
with {_HASHTAGS},
counts as (select author, hashtag, count(*) as occurrences from hashtags group by 1, 2),
ranked as (
  select *, row_number() over (partition by author order by occurrences desc, hashtag) as rank
  from counts)
select author, cast(rank as integer) as rank, hashtag, cast(occurrences as bigint) as occurrences
from ranked where rank <= 10
"""
