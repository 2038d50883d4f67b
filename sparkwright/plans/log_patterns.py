"""The log summed up by message pattern, so that new, rare and very frequent kinds of message stand out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.sources.tables import read_table
from sparkwright.streaming.records import LOG_RECORDS_SQL, one_per_seq, parsed


def message_pattern(message: Column) -> Column:
    """The message's fields joined by single spaces, "*" for those with a digit, without the stack trace after "|"."""
    fields = F.regexp_extract_all(message, F.lit("[^ \t]+"), F.lit(0))
    trace = F.array_position(fields, "|").cast("int")
    said = F.when(trace > 0, F.slice(fields, F.lit(1), F.greatest(trace - 1, F.lit(0)))).otherwise(fields)
    return F.array_join(F.transform(said, lambda field: F.when(field.rlike("[0-9]"), "*").otherwise(field)), " ")


def pattern_summary(records: DataFrame) -> DataFrame:
    """Per pattern: records, components, first and last time, and the record of smallest ``seq`` as an example.

    Records are first summed up per component, so that a pattern with most of the log reaches the second step as
    a few rows.
    """
    each = records.where("message is not null").withColumn("pattern", message_pattern(F.col("message")))
    parts = each.groupBy("pattern", "component").agg(
        F.count("*").alias("n"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.min(F.struct("seq", "message")).alias("example"))
    return parts.groupBy("pattern").agg(
        F.sum("n").alias("records"), F.count("component").alias("components"), F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"), F.min("example").alias("_example")).select(
        "pattern", "records", "components", "first_ts", "last_ts", F.col("_example.seq").alias("example_seq"), F.col("_example.message").alias("example"))


def log_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message patterns of all log lines that parse, each line counted once."""
    rows = parsed(read_table(spark, data_dir, "log_lines")).where("reason is null")
    return pattern_summary(one_per_seq(rows.select("seq", "ts", "component", "message")))


# Reference SQL (DuckDB).
LOG_PATTERNS_SQL = rf"""
with records as ({LOG_RECORDS_SQL}),
fields as (select *, regexp_extract_all(message, '[^ \t]+') as f from records where message is not null),
said as (select *, case when list_contains(f, '|') then f[1:list_position(f, '|') - 1] else f end as s from fields),
named as (
  select *, coalesce(array_to_string(list_transform(s, lambda w: case when regexp_matches(w, '[0-9]') then '*' else w end), ' '), '') as pattern
  from said)
select pattern, count(*) as records, count(distinct component) as components, min(ts) as first_ts, max(ts) as last_ts,
       min(seq) as example_seq, arg_min(message, seq) as example
from named group by pattern
"""
