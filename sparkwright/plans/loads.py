"""Loads of the raw datasets into typed, named tables.

Every load reads with an explicit schema, writes a managed table in the current
database and returns that table. Values are never altered: repeated rows, nulls, odd
spacing and case stay as they arrived.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.plans.passengers import parse_passengers, split_passengers
from sparkwright.session import path_exists, run_path, size_bytes
from sparkwright.sources import schemas
from sparkwright.sources.catalog import (create_external_table, create_table, describe_tables, load_into, save_table, sql,
                                         use_database)
from sparkwright.sources.tables import read_table, table_path

log = logging.getLogger(__name__)

MOVIE_DATABASE = "movielens"
# Ratings and tags are bucketed alike on their pair key, so joins of the loaded tables need
# no shuffle. Their number follows the size of the raw ratings, the larger table.
PAIR_KEY = ["user_id", "movie_id"]
BUCKET_BYTES = 256 << 20
ANALYTICS_DATABASE = "analytics"
# Delimited text that keeps quotes, line breaks and edge spaces, and nulls apart from empty values: a control
# character stands for null. Without a fixed line separator, a file that begins with other line breaks loses them.
WHOLE_TEXT = {"lineSep": "\n", "quote": '"', "escape": '"', "nullValue": "\u0001", "emptyValue": "",
              "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


@dataclass
class LoadResult:
    table: str
    accepted: int
    rejected: int = 0
    quarantine: str | None = None


def pair_buckets(spark: SparkSession, data_dir: str) -> int:
    """Buckets for ratings and tags, one for each ``BUCKET_BYTES`` of raw ratings and four at least."""
    return max(4, -(-size_bytes(spark, table_path(data_dir, "ratings")) // BUCKET_BYTES))


def _mode(overwrite: bool) -> str:
    return "overwrite" if overwrite else "append"


def load_ratings(spark: SparkSession, data_dir: str, table: str = "ratings",
                 quarantine: str = "ratings_quarantine", overwrite: bool = True,
                 buckets: int | None = None) -> LoadResult:
    """Accept ratings on the scale [0.5, 5.0]; quarantine the rest with a reason.

    Accepted rows are written unchanged (repeats and re-ratings kept). Each table takes one
    scan; the counts come from the file footers of the written tables.
    """
    raw = read_table(spark, data_dir, "ratings")
    on_scale = F.col("rating").isNotNull() & F.col("rating").between(0.5, 5.0)
    reason = (F.when(F.col("rating").isNull(), F.lit("rating is null"))
              .otherwise(F.lit("rating outside [0.5, 5.0]")))
    save_table(raw.where(on_scale), table, _mode(overwrite), bucket_by=PAIR_KEY,
               buckets=buckets or pair_buckets(spark, data_dir))
    save_table(raw.where(~F.coalesce(on_scale, F.lit(False))).withColumn("reason", reason),
               quarantine, _mode(overwrite))
    accepted = spark.table(table).count()
    rejected = spark.table(quarantine).count()
    log.info("ratings load: %d accepted, %d rejected", accepted, rejected)
    return LoadResult(table, accepted, rejected, quarantine)


def load_tags(spark: SparkSession, data_dir: str, table: str = "tags", overwrite: bool = True,
              buckets: int | None = None) -> LoadResult:
    """Tags as they are, into a table declared with a comment if absent (bucketed like ratings)."""
    buckets = buckets or pair_buckets(spark, data_dir)
    create_table(spark, table, schemas.TAGS, comment="Free-text tags viewers gave to films",
                 bucket_by=PAIR_KEY, buckets=buckets, renew=overwrite)
    load_into(read_table(spark, data_dir, "tags").repartition(buckets, *PAIR_KEY), table)
    return LoadResult(table, spark.table(table).count())


def load_movie_users(spark: SparkSession, data_dir: str, table: str = "movie_users",
                     overwrite: bool = True) -> LoadResult:
    """Viewers, zip codes kept as text, into a table declared with a comment if absent."""
    create_table(spark, table, schemas.MOVIE_USERS, comment="Viewers: age, gender, occupation, zip code",
                 renew=overwrite)
    load_into(read_table(spark, data_dir, "movie_users"), table)
    return LoadResult(table, spark.table(table).count())


def load_films(spark: SparkSession, data_dir: str, table: str = "films") -> LoadResult:
    """The film catalogue with its nineteen genre flags, replacing earlier contents."""
    create_table(spark, table, schemas.FILMS, comment="Film catalogue with 0/1 genre flags", renew=True)
    load_into(read_table(spark, data_dir, "films"), table)
    return LoadResult(table, spark.table(table).count())


def ratings_load(spark: SparkSession, data_dir: str) -> DataFrame:
    use_database(spark, MOVIE_DATABASE)
    return spark.table(f"{MOVIE_DATABASE}.{load_ratings(spark, data_dir).table}")


def tags_load(spark: SparkSession, data_dir: str) -> DataFrame:
    use_database(spark, MOVIE_DATABASE)
    return spark.table(f"{MOVIE_DATABASE}.{load_tags(spark, data_dir).table}")


def movie_users_load(spark: SparkSession, data_dir: str) -> DataFrame:
    use_database(spark, MOVIE_DATABASE)
    return spark.table(f"{MOVIE_DATABASE}.{load_movie_users(spark, data_dir).table}")


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """One row per viewer and film: the latest rating on the scale [0.5, 5.0], the greatest among equally late ones.

    A rating without a time is older than any other.
    """
    latest = F.max(F.struct("rated_at", "rating")).alias("latest")
    return (ratings.where(F.col("rating").between(0.5, 5.0)).groupBy(*PAIR_KEY).agg(latest)
            .select(*PAIR_KEY, "latest.rating", "latest.rated_at"))


def merge_ratings(batch: DataFrame, table: str, buckets: int, renew: bool = False) -> None:
    """Bring the current ratings in ``table`` up to date with a batch of raw ones, in any order, repeats included.

    The merged rows are written beside the table and take its name when they are complete, so a failed
    merge leaves the table as it was. One that was stopped before the complete rows had taken the name is finished
    first. With ``renew`` the table starts from this batch.
    """
    spark = batch.sparkSession
    if not spark.catalog.tableExists(table) and spark.catalog.tableExists(f"{table}_merged"):
        spark.sql(f"ALTER TABLE {table}_merged RENAME TO {table}")
    merged = latest_ratings(batch)
    if not renew and spark.catalog.tableExists(table):
        merged = latest_ratings(merged.unionByName(spark.table(table)))
    save_table(merged, f"{table}_merged", bucket_by=PAIR_KEY, buckets=buckets)
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(f"ALTER TABLE {table}_merged RENAME TO {table}")


def current_ratings(spark: SparkSession, data_dir: str, merge: bool = False) -> DataFrame:
    """The current rating of every viewer and film; with ``merge``, together with those already in the table."""
    use_database(spark, MOVIE_DATABASE)
    table = f"{MOVIE_DATABASE}.current_ratings"
    merge_ratings(read_table(spark, data_dir, "ratings"), table, pair_buckets(spark, data_dir), renew=not merge)
    return spark.table(table)


def content_digest(rows: DataFrame) -> str:
    """Number of rows and a sum of their hashes, whatever their order."""
    return "{}-{}".format(*rows.agg(F.count("*"), F.coalesce(F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)")), F.lit(0))).first())


def viewers_external_table(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Publish the viewers as pipe-delimited text and read them through an external table over the files.

    Every run publishes to a new folder, unless one is given. A given folder that holds these viewers is not written
    again; if it holds others, they stay, and the present ones go to a folder beside it, named for their content.
    Dropping the table leaves the files.
    """
    use_database(spark, MOVIE_DATABASE)
    path, table = folder or run_path(spark, "viewers"), f"{MOVIE_DATABASE}.viewers"
    viewers = read_table(spark, data_dir, "movie_users").select(*schemas.MOVIE_USERS.names)

    def declared(path: str) -> DataFrame:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        create_external_table(spark, table, schemas.MOVIE_USERS, path, sep="|", comment="Viewers, published as delimited text",
                              more_options=WHOLE_TEXT | {"multiLine": "true"})
        return sql(spark, f"SELECT * FROM {table}")

    if path_exists(spark, f"{path}/_SUCCESS") and content_digest(declared(path)) != (present := content_digest(viewers)):
        path = f"{path}-{present}"
    if not path_exists(spark, f"{path}/_SUCCESS"):
        viewers.write.options(sep="|", quoteAll=True, maxRecordsPerFile=1_000_000, **WHOLE_TEXT).csv(path)
    return declared(path)


def films_load(spark: SparkSession, data_dir: str) -> DataFrame:
    use_database(spark, MOVIE_DATABASE)
    return spark.table(f"{MOVIE_DATABASE}.{load_films(spark, data_dir).table}")


def catalog_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the four movie tables into one database, then list their columns and types."""
    use_database(spark, MOVIE_DATABASE)
    load_movie_users(spark, data_dir)
    load_films(spark, data_dir)
    load_ratings(spark, data_dir)
    load_tags(spark, data_dir)
    return describe_tables(spark, MOVIE_DATABASE, ["movie_users", "films", "ratings", "tags"])


def _load_and_register(spark: SparkSession, data_dir: str, name: str, table: str,
                       overwrite: bool = True) -> DataFrame:
    use_database(spark, ANALYTICS_DATABASE)
    raw = read_table(spark, data_dir, name)
    raw.createOrReplaceTempView(f"{name}_raw")
    save_table(raw, table, _mode(overwrite))
    return spark.table(f"{ANALYTICS_DATABASE}.{table}")


def bids_load(spark: SparkSession, data_dir: str, overwrite: bool = True) -> DataFrame:
    """Bids into the ``bids`` table; the raw scan is also queryable from SQL as ``bids_raw``."""
    return _load_and_register(spark, data_dir, "bids", "bids", overwrite)


def incidents_load(spark: SparkSession, data_dir: str, overwrite: bool = True) -> DataFrame:
    """Incidents into the ``incidents`` table; the raw scan is queryable as ``incidents_raw``."""
    return _load_and_register(spark, data_dir, "incidents", "incidents", overwrite)


def shop_orders_load(spark: SparkSession, data_dir: str, overwrite: bool = True) -> DataFrame:
    """The retail order export into the ``shop_orders`` table, overwrite or append."""
    use_database(spark, ANALYTICS_DATABASE)
    save_table(read_table(spark, data_dir, "shop_orders"), "shop_orders", _mode(overwrite))
    return spark.table(f"{ANALYTICS_DATABASE}.shop_orders")


def split_checkins(checkins: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Labelled rows (place_id present) and unlabelled rows (without the place_id column)."""
    labelled = checkins.where(F.col("place_id").isNotNull())
    unlabelled = checkins.where(F.col("place_id").isNull()).drop("place_id")
    return labelled, unlabelled


def checkins_load(spark: SparkSession, data_dir: str, labelled_table: str = "checkins_labelled",
                  unlabelled_table: str = "checkins_unlabelled") -> DataFrame:
    """Write labelled and unlabelled check-ins to two tables; return the labelled table."""
    use_database(spark, ANALYTICS_DATABASE)
    labelled, unlabelled = split_checkins(read_table(spark, data_dir, "checkins"))
    save_table(labelled, labelled_table)
    save_table(unlabelled, unlabelled_table)
    return spark.table(labelled_table)


def load_passengers(spark: SparkSession, data_dir: str, table: str = "passengers",
                    rejected: str = "passengers_rejected", strict: bool = False) -> DataFrame:
    """Parsed passengers into a table; in lenient mode malformed lines go to ``rejected``."""
    use_database(spark, ANALYTICS_DATABASE)
    lines = read_table(spark, data_dir, "passengers")
    if strict:
        save_table(parse_passengers(lines, strict=True), table)
    else:
        good, bad = split_passengers(lines)
        save_table(good, table)
        save_table(bad, rejected)
    return spark.table(table)


# Reference SQL (DuckDB) over the raw tables for what each load leaves in its table.
RATINGS_LOAD_SQL = "select * from ratings where rating is not null and rating between 0.5 and 5.0"
TAGS_LOAD_SQL = "select * from tags"
MOVIE_USERS_LOAD_SQL = "select * from movie_users"
VIEWERS_EXTERNAL_TABLE_SQL = "select * from movie_users"
CURRENT_RATINGS_SQL = """
select user_id, movie_id, rating, rated_at from (
  select *, row_number() over (partition by user_id, movie_id order by rated_at desc nulls last, rating desc) as nth
  from ratings where rating between 0.5 and 5.0) where nth = 1
"""
FILMS_LOAD_SQL = "select * from films"
BIDS_LOAD_SQL = "select * from bids"
INCIDENTS_LOAD_SQL = "select * from incidents"
SHOP_ORDERS_LOAD_SQL = "select * from shop_orders"
CHECKINS_LOAD_SQL = "select * from checkins where place_id is not null"
CATALOG_TABLES_SQL = """
select table_name, column_name, cast(ordinal_position as integer) as position,
       case lower(data_type) when 'varchar' then 'string' else lower(data_type) end as data_type
from information_schema.columns
where table_name in ('movie_users', 'films', 'ratings', 'tags')
"""
