"""Ratings in a table divided by calendar month, so that a corrected month can be loaded again by itself."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.plans.loads import MOVIE_DATABASE
from sparkwright.session import run_path
from sparkwright.sources.catalog import replace_partitions, use_database
from sparkwright.sources.tables import read_table

TABLE = f"{MOVIE_DATABASE}.ratings_by_month"
#: A calendar month; ratings without a time are a month of their own, with neither year nor month.
Month = tuple[int | None, int | None]


def dated_ratings(ratings: DataFrame) -> DataFrame:
    """Ratings on the scale [0.5, 5.0] with the year and month of ``rated_at`` in UTC."""
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("rated_at") / 86_400).cast("int"))
    return ratings.where(F.col("rating").between(0.5, 5.0)).select(
        "user_id", "movie_id", "rating", "rated_at", F.year(day).alias("year"), F.month(day).alias("month"))


def in_months(months: Iterable[Month]) -> Column:
    found = F.lit(False)
    for year, month in months:
        found = found | (F.col("year").eqNullSafe(F.lit(year)) & F.col("month").eqNullSafe(F.lit(month)))
    return found


def partition_spec(month: Month) -> str:
    return ", ".join(f"{name} = {'null' if value is None else int(value)}" for name, value in zip(("year", "month"), month, strict=True))


def load_months(ratings: DataFrame, table: str = TABLE, months: Iterable[Month] | None = None) -> None:
    """Replace the given months in ``table`` by the ratings of these months; other months are not written.

    Without ``months`` the whole table is replaced: it is declared over a new folder, so results that still read
    the old one stay valid. A given month that ``ratings`` lacks becomes empty. Each month is replaced as a whole when
    its files are complete. A very busy month is divided among several tasks and files, small ones get one.
    """
    spark = ratings.sparkSession
    rows, whole = dated_ratings(ratings).hint("rebalance", "year", "month"), months is None
    if whole or not spark.catalog.tableExists(table):
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        spark.sql(f"CREATE TABLE {table} (user_id BIGINT, movie_id BIGINT, rating DOUBLE, rated_at BIGINT, year INT, month INT) USING parquet "
                  f"PARTITIONED BY (year, month) LOCATION '{run_path(spark, 'ratings-by-month')}' COMMENT 'Accepted ratings by calendar month'")
    if whole:
        rows.write.insertInto(table)
        return
    months = list(months)
    wanted = dated_ratings(ratings).where(in_months(months))
    replace_partitions(wanted.hint("rebalance", "year", "month"), table)
    present = {tuple(r) for r in wanted.select("year", "month").distinct().collect()}
    for month in set(months) - present:
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION ({partition_spec(month)})")


def ratings_by_month(spark: SparkSession, data_dir: str, months: Iterable[Month] | None = None) -> DataFrame:
    """Load the given months, by default all, and return the whole table; a filter on year and month reads these months only."""
    use_database(spark, MOVIE_DATABASE)
    load_months(read_table(spark, data_dir, "ratings"), TABLE, months)
    return spark.table(TABLE)


# Reference SQL (DuckDB).
RATINGS_BY_MONTH_SQL = """
select user_id, movie_id, rating, rated_at, cast(year(day) as integer) as year, cast(month(day) as integer) as month
from (select *, date '1970-01-01' + cast(floor(rated_at / 86400) as integer) as day from ratings where rating between 0.5 and 5)
"""
