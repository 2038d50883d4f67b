"""Hashtag counts per minute, hour and day, kept up to date from the post stream.

Every micro-batch writes its own counts. When ``FANOUT`` batches are complete, their counts are merged into one
folder, ``FANOUT`` of these into the next larger one, and so on. Folder n of level k covers the batches from
n * FANOUT^k on, so a reader needs no list of folders: it takes the largest ones first. After a million batches that is
fewer than a hundred folders. A replayed batch writes the same folders again, so nothing is lost or counted twice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.session import path_exists
from sparkwright.streaming import io
from sparkwright.streaming.posts import hashtags

FANOUT = 16
#: Kinds of period, with their seconds.
LEVELS = {"minute": 60, "hour": 3_600, "day": 86_400}
SCHEMA = "period_start timestamp, hashtag string, occurrences bigint, level string"


def period_counts(tags: DataFrame) -> DataFrame:
    """Occurrences (ts, hashtag) per calendar minute, hour and day in UTC."""
    minutes = tags.groupBy(F.window("ts", "1 minute").start.alias("minute"), "hashtag").agg(F.count("*").alias("n"))
    starts = F.explode(F.array(*[F.struct(F.timestamp_seconds(F.floor(F.unix_seconds("minute") / s) * s).alias("period_start"),
                                          F.lit(level).alias("level")) for level, s in LEVELS.items()]))
    return minutes.select(starts.alias("p"), "hashtag", "n").groupBy("p.period_start", "hashtag", "p.level").agg(F.sum("n").alias("occurrences"))


def merged(counts: DataFrame) -> DataFrame:
    return counts.groupBy("level", "period_start", "hashtag").agg(F.sum("occurrences").alias("occurrences"))


def folder(path: str, height: int, n: int) -> str:
    return f"{path}/height-{height}/{n}"


def read_folders(spark: SparkSession, folders: list[str]) -> DataFrame:
    counts = [spark.read.schema(SCHEMA).parquet(f) for f in folders]
    return reduce(DataFrame.unionByName, counts, spark.createDataFrame([], SCHEMA))


def write_counts(counts: DataFrame, path: str) -> None:
    """A folder for each level, with few files unless it is large; sorted, so that a period's rows lie together."""
    counts.hint("rebalance", "level").sortWithinPartitions("level", "period_start").write.mode("overwrite").partitionBy("level").parquet(path)


def add_batch(batch: DataFrame, batch_id: int, path: str, fanout: int = FANOUT) -> None:
    """Write a micro-batch's counts and merge the folders that it completes."""
    write_counts(period_counts(batch), folder(path, 0, batch_id))
    height, done = 1, batch_id + 1
    while done % fanout == 0:
        done //= fanout
        parts = [folder(path, height - 1, n) for n in range((done - 1) * fanout, done * fanout)]
        write_counts(merged(read_folders(batch.sparkSession, parts)), folder(path, height, done - 1))
        height += 1


def folders_to_read(spark: SparkSession, path: str, fanout: int = FANOUT) -> list[str]:
    """The fewest complete folders that hold every batch once, the largest first."""
    def complete(height: int, n: int) -> bool:
        return path_exists(spark, f"{folder(path, height, n)}/_SUCCESS")

    height = 0
    while complete(height + 1, 0):
        height += 1
    found, n = [], 0
    while height >= 0:
        while complete(height, n):
            found.append(folder(path, height, n))
            n += 1
        height, n = height - 1, n * fanout
    return found


def history(spark: SparkSession, path: str, level: str | None = None, fanout: int = FANOUT) -> DataFrame:
    """Counts so far: level, period_start, hashtag, occurrences; also while the stream runs.

    With ``level``, or a filter on it, only that level's files are read.
    """
    rows = read_folders(spark, folders_to_read(spark, path, fanout))
    return merged(rows.where(F.col("level") == level) if level else rows)


def hashtag_history(spark: SparkSession, data_dir: str, path: str | None = None, checkpoint: str | None = None,
                    trigger: str | None = io.BATCH_INTERVAL, keep_running: bool = False) -> DataFrame:
    """Count the hashtags of the post stream per minute, hour and day, however late a post comes.

    Give the folders of an earlier run to resume it; with ``keep_running`` it goes on until it is stopped, and
    ``history`` reads the counts meanwhile.
    """
    path, checkpoint = io.places(spark, "hashtag_history", path, checkpoint)
    tags = hashtags(io.table_stream(spark, data_dir, "posts"))
    io.finish(io.for_each_batch(tags, lambda batch, n: add_batch(batch, n, path), checkpoint, trigger=trigger), trigger, keep_running)
    return history(spark, path)


# Reference SQL (DuckDB).
HASHTAG_HISTORY_SQL = """
with tags as (select ts, unnest(string_split(text, ' ')) as hashtag from posts),
periods as (select unnest(['minute', 'hour', 'day']) as level)
select level, to_timestamp(floor(epoch(ts) / s) * s) as period_start, hashtag, cast(count(*) as bigint) as occurrences
from tags, periods, lateral (select case level when 'minute' then 60 when 'hour' then 3600 else 86400 end as s)
where starts_with(hashtag, '#') group by 1, 2, 3
"""
