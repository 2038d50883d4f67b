"""The whole text of sliding windows of log lines, in pieces of limited length.

A window's text can be longer than one value can hold, and one window can hold most of the lines. So lines get their
place in the text of all lines: they are sorted over many tasks, and each task's share starts where those before
it end. A window is a stretch of that text, and each line knows which pieces of the window it belongs to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkwright.operators.joins import join_lookup
from sparkwright.session import run_path
from sparkwright.streaming import io
from sparkwright.streaming.logs import sliding_windows_sql, spread_to_windows

PIECE_LENGTH = 4_000


def text_places(lines: DataFrame) -> DataFrame:
    """(ts, line, length, place): each line's length and the number of characters before it, by ts, then seq."""
    spark, path, order = lines.sparkSession, run_path(lines.sparkSession, "sorted-lines"), ["ts", "seq", "line"]
    lines.select(*order).repartitionByRange(*order).withColumn("part", F.spark_partition_id()).write.parquet(path)
    rows = spark.read.parquet(path).withColumn("length", F.length("line").cast("bigint"))
    within = F.sum("length").over(Window.partitionBy("part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)) - F.col("length")
    shares = rows.groupBy("part").agg(F.sum("length").alias("share"))
    before = F.sum("share").over(Window.orderBy("part")) - F.col("share")  # one row for each task
    return join_lookup(rows.withColumn("within", within), shares.select("part", before.alias("before")), "part").select(
        "ts", "line", "length", (F.col("before") + F.col("within")).alias("place"))


def window_texts(lines: DataFrame, piece_length: int = PIECE_LENGTH, size: str = "10 seconds", slide: str = "2 seconds") -> DataFrame:
    """The text of every window with lines (ts, seq, line): window_start, window_end, piece from 1, text.

    Lines follow each other without separator, repeated ones included. All pieces but a window's last have
    ``piece_length`` characters; a window of empty lines has one empty piece.
    """
    if piece_length < 1:
        raise ValueError("pieces need at least one character")
    rows = text_places(lines).withColumn("pane_start", F.window("ts", slide).start)
    panes = rows.groupBy("pane_start").agg(F.min("place").alias("first"), F.sum("length").alias("length"))
    windows = spread_to_windows(panes, size, slide).groupBy("window_start", "window_end").agg(
        F.min("first").alias("first"), F.sum("length").alias("total"))
    parts = spread_to_windows(rows.where("length > 0").drop("ts"), size, slide)
    parts = join_lookup(parts, windows.select("window_start", "first"), "window_start").withColumn("at", F.expr("place - first"))
    parts = parts.select("*", F.explode(F.expr(f"sequence(at div {piece_length}, (at + length - 1) div {piece_length})")).alias("nth"))
    skipped = f"greatest(nth * {piece_length} - at, 0)"
    text = F.expr(f"substring(line, cast({skipped} + 1 as int), cast((nth + 1) * {piece_length} - at - {skipped} as int))")
    joined = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "text"))), lambda x: x.text), "")
    pieces = parts.withColumn("text", text).groupBy("window_start", "window_end", "nth").agg(joined.alias("text")).select(
        "window_start", "window_end", (F.col("nth") + 1).cast("int").alias("piece"), "text")
    empty = windows.where("total = 0").select("window_start", "window_end", F.lit(1).alias("piece"), F.lit("").alias("text"))
    return pieces.union(empty)


def stream_line_concat(spark: SparkSession, data_dir: str, piece_length: int = PIECE_LENGTH, path: str | None = None,
                       checkpoint: str | None = None, trigger: str | None = io.BATCH_INTERVAL, keep_running: bool = False) -> DataFrame:
    """Text of each 10-second window of the log stream, every 2 seconds, in numbered pieces.

    The stream archives its lines exactly once; windows are put together when they are read, so late lines count.
    """
    path, checkpoint = io.places(spark, "line_concat", path, checkpoint)
    io.finish(io.archive(io.table_stream(spark, data_dir, "log_lines"), path, checkpoint, trigger=trigger), trigger, keep_running)
    return window_texts(spark.read.schema("seq bigint, ts timestamp, line string").parquet(path), piece_length)


# Reference SQL (DuckDB).
STREAM_LINE_CONCAT_SQL = f"""
with texts as (
  select ws, string_agg(line, '' order by ts, seq, line) as text from log_lines, {sliding_windows_sql(10, 2)} group by 1)
select ws as window_start, ws + interval 10 second as window_end, cast(n as integer) as piece,
       substring(text, (n - 1) * {PIECE_LENGTH} + 1, {PIECE_LENGTH}) as text
from texts, lateral (select unnest(range(1, 2 + greatest(length(text) - 1, 0) // {PIECE_LENGTH})) as n)
"""
