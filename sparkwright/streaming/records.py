"""Typed records from the stream of log lines, with a quarantine for lines that do not parse.

A line's fields are its longest runs of characters other than space and tab. It parses when the first two are a
valid date and time and the fourth is a component in brackets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.streaming import io

RECORD = "seq bigint, ts timestamp, logged_at timestamp, level string, component string, message string"
QUARANTINE = "seq bigint, ts timestamp, line string, reason string"


def parsed(lines: DataFrame) -> DataFrame:
    """Lines with the columns of a record and ``reason``, which is null where the line parses."""
    fields = F.regexp_extract_all("line", F.lit("[^ \t]+"), F.lit(0))
    date, time, level, fourth = (F.get("_fields", F.lit(i)) for i in range(4))
    written = date.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & time.rlike(r"^[0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]{3}\z")
    moment = F.concat(date, F.lit("T"), F.translate(time, ",", "."), F.lit("Z")).try_cast("timestamp")
    message = F.regexp_extract("line", r"(?s)^[ \t]*+(?:[^ \t]++[ \t]++){4}(.+)", 1)
    return lines.withColumn("_fields", fields).select(
        "seq", "ts", "line", F.when(written, moment).alias("logged_at"), level.alias("level"),
        F.when(fourth.rlike(r"(?s)^\[.+\]\z"), F.substring(fourth, F.lit(2), F.length(fourth) - 2)).alias("component"),
        F.nullif(message, F.lit("")).alias("message"),
    ).withColumn("reason", F.when(F.col("logged_at").isNull(), "no valid date and time").when(F.col("component").isNull(), "no component"))


def one_per_seq(rows: DataFrame) -> DataFrame:
    """One row per ``seq``, the smallest where copies differ, so that the order of arrival does not matter."""
    rest = [c for c in rows.columns if c != "seq"]
    return rows.groupBy("seq").agg(F.min(F.struct(*rest)).alias("_row")).select("seq", *(F.col(f"_row.{c}") for c in rest))


def records(spark: SparkSession, path: str) -> DataFrame:
    """The records written under ``path``, each once."""
    return one_per_seq(spark.read.schema(RECORD).parquet(f"{path}/records/batch_id=*"))


def quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Lines set aside under ``path`` with the reason, each once; a line of which any copy parsed is a record."""
    aside = one_per_seq(spark.read.schema(QUARANTINE).parquet(f"{path}/quarantine/batch_id=*"))
    known = spark.read.schema(RECORD).parquet(f"{path}/records/batch_id=*").select(F.col("seq").alias("_seq"))
    return aside.join(known, F.col("seq").eqNullSafe(F.col("_seq")), "left_anti")


def log_records(spark: SparkSession, data_dir: str, path: str | None = None, checkpoint: str | None = None,
                trigger: str | None = io.BATCH_INTERVAL, keep_running: bool = False) -> DataFrame:
    """Parse the log stream into records, each line once however late a second copy comes.

    Every micro-batch writes its records and its quarantine to folders of its own, which a replay replaces.
    Copies that came in different micro-batches are merged on reading, so the stream keeps no state. Give the
    folders of an earlier run to resume it; with ``keep_running`` the stream goes on until it is stopped.
    """
    path, checkpoint = io.places(spark, "log_records", path, checkpoint)

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = parsed(batch).persist()
        io.write_versioned(one_per_seq(rows.where("reason is null").drop("line", "reason")), batch_id, f"{path}/records")
        io.write_versioned(one_per_seq(rows.where("reason is not null").select("seq", "ts", "line", "reason")), batch_id, f"{path}/quarantine")
        rows.unpersist()

    io.finish(io.for_each_batch(io.table_stream(spark, data_dir, "log_lines"), write, checkpoint, trigger=trigger), trigger, keep_running)
    return records(spark, path)


# Reference SQL (DuckDB); copies of a line are equal rows.
LOG_RECORDS_SQL = r"""
with split as (select distinct seq, ts, line, regexp_extract_all(line, '[^ \t]+') as f from log_lines),
typed as (
  select *, case when regexp_full_match(f[1], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                  and regexp_full_match(f[2], '[0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]{3}')
            then try_cast(f[1] || ' ' || replace(f[2], ',', '.') || '+00' as timestamptz) end as logged_at
  from split)
select seq, ts, logged_at, f[3] as level, f[4][2:-2] as component,
       nullif(regexp_extract(line, '(?s)^[ \t]*(?:[^ \t]+[ \t]+){4}([^ \t].*)$', 1), '') as message
from typed where logged_at is not null and regexp_full_match(f[4], '(?s)\[.+\]')
"""
