"""The commonest tag phrases of a month, put together from summaries stored for each day.

A summary holds the frequent phrases of one day in bounded memory. Summaries merge, so a month never needs its tags
again, and a corrected day replaces its own summary alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.functions.text import explode_ngrams
from sparkwright.plans.loads import MOVIE_DATABASE
from sparkwright.session import run_path
from sparkwright.sources.catalog import replace_partitions, use_database
from sparkwright.sources.tables import read_table

TABLE = f"{MOVIE_DATABASE}.daily_tag_phrases"
#: Phrases that a summary can follow. Counts are exact up to three quarters of it; beyond, they are off by less than
#: the month's number of phrases divided by a third of it.
TRACKED = 100_000


def daily_summaries(tags: DataFrame, ns: tuple[int, ...] = (2, 3, 4), tracked: int = TRACKED) -> DataFrame:
    """(n, summary, day): the phrases of n words in the tags of each day in UTC; undated and null tags are left out."""
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("tagged_at") / 86_400).cast("int"))
    dated = tags.where("tag is not null and tagged_at is not null").select("tag", day.alias("day"))
    phrases = explode_ngrams(dated, "tag", list(ns), weight=F.col("day")).withColumnRenamed("weight", "day")  # each phrase brings its day
    return phrases.groupBy("day", "n").agg(F.expr(f"approx_top_k_accumulate(ngram, {tracked})").alias("summary")).select("n", "summary", "day")


def store_days(tags: DataFrame, table: str = TABLE, renew: bool = False) -> None:
    """Add the summaries of the days in ``tags`` to the table, in place of earlier ones of the same days.

    ``tags`` must hold all tags of these days. With ``renew`` the table starts anew, over a new folder.
    """
    spark, summaries = tags.sparkSession, daily_summaries(tags)
    if renew or not spark.catalog.tableExists(table):
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in summaries.schema)
        spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet PARTITIONED BY (day) LOCATION '{run_path(spark, 'tag-phrases')}' "
                  "COMMENT 'Summaries of the phrases in the tags of each day'")
    replace_partitions(summaries.hint("rebalance", "day"), table)


def monthly_phrases(summaries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` commonest phrases of each month and n, from daily summaries: year, month, n, ngram, frequency."""
    months = summaries.groupBy(F.year("day").alias("year"), F.month("day").alias("month"), "n").agg(
        F.expr(f"approx_top_k_combine(summary, {TRACKED})").alias("summary"))
    top = months.select("year", "month", "n", F.explode(F.expr(f"approx_top_k_estimate(summary, {k})")).alias("top"))
    return top.select("year", "month", F.col("n").cast("int").alias("n"), F.col("top.item").alias("ngram"), F.col("top.count").cast("double").alias("frequency"))


def monthly_tag_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a summary for every day of the tags, and return each month's five commonest phrases of 2, 3 and 4 words."""
    use_database(spark, MOVIE_DATABASE)
    store_days(read_table(spark, data_dir, "tags"), renew=True)
    return monthly_phrases(spark.table(TABLE))

