"""Catalog helpers: databases, declared tables, loads and listings.

Tables are Spark data-source tables (``USING parquet`` or ``USING csv``); the session
catalog may be in-memory or a metastore, the calls are the same.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkwright.session import run_path, work_path
from sparkwright.sources.tables import read_delimited


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _columns_ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def use_database(spark: SparkSession, name: str, location: str | None = None) -> str:
    """Create database ``name`` if absent and make it current.

    A new database is placed under ``location`` or, when none is given, in a fresh folder
    under the shared work folder, so its tables live on storage every executor reaches.
    """
    if not spark.catalog.databaseExists(name):
        where = location or work_path(spark, "warehouse", f"{name}-{uuid.uuid4().hex[:8]}.db")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION {_quote(where)}")
    spark.catalog.setCurrentDatabase(name)
    return name


def create_table(spark: SparkSession, name: str, schema: T.StructType, comment: str | None = None,
                 fmt: str = "parquet", bucket_by: list[str] | None = None, buckets: int = 0,
                 renew: bool = False) -> None:
    """Declare a table if it does not exist yet, with an optional table comment.

    With ``renew`` an existing one is declared anew over a fresh folder; results that still read the old
    folder stay valid.

    With ``bucket_by`` the table is hash-bucketed on those columns into ``buckets`` files
    per write; two tables bucketed alike on a join key are joined without a shuffle.
    """
    comment_sql = f" COMMENT {_quote(comment)}" if comment else ""
    bucket_sql = ""
    if bucket_by:
        cols = ", ".join(f"`{c}`" for c in bucket_by)
        bucket_sql = f" CLUSTERED BY ({cols}) INTO {buckets} BUCKETS"
    where = ""
    if renew:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        where = f" LOCATION {_quote(run_path(spark, name))}"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({_columns_ddl(schema)}) USING {fmt}"
              f"{bucket_sql}{where}{comment_sql}")


def create_external_table(spark: SparkSession, name: str, schema: T.StructType, path: str,
                          sep: str = ",", comment: str | None = None, hive_text: bool = False,
                          more_options: dict[str, str] | None = None) -> None:
    """Declare a table over delimited text files at ``path`` if it does not exist yet."""
    options = {"sep": sep, **(more_options or {})}
    if hive_text:
        options.update({"quote": "\u0000", "nullValue": "\\N"})
    opts = ", ".join(f"{_quote(k)} {_quote(v)}" for k, v in options.items())
    comment_sql = f" COMMENT {_quote(comment)}" if comment else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({_columns_ddl(schema)}) USING csv "
              f"OPTIONS ({opts}) LOCATION {_quote(path)}{comment_sql}")


def load_into(df: DataFrame, table: str, overwrite: bool = False) -> None:
    """Write rows into an existing table by column name order, replacing or appending.

    Rows are copied; the source is left in place.
    """
    target = df.sparkSession.table(table)
    df.select(*target.columns).write.insertInto(table, overwrite=overwrite)


def replace_partitions(df: DataFrame, table: str) -> None:
    """Write rows into a partitioned table in place of the partitions they belong to; others are not touched."""
    spark, setting = df.sparkSession, "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "dynamic")
    try:
        load_into(df, table, overwrite=True)
    finally:
        spark.conf.set(setting, before)


def load_file(spark: SparkSession, table: str, path: str, sep: str = ",", overwrite: bool = False,
              header: bool = False, hive_text: bool = False) -> None:
    """Read delimited text at ``path`` with the table's own schema and load it into the table.

    The files are copied into the table; the source files stay where they are.
    """
    schema = spark.table(table).schema
    rows = read_delimited(spark, path, schema, sep=sep, header=header, hive_text=hive_text)
    load_into(rows, table, overwrite=overwrite)


def save_table(df: DataFrame, table: str, mode: str = "overwrite",
               bucket_by: list[str] | None = None, buckets: int = 0) -> None:
    """Write rows to a named table, creating it on first use (optionally bucketed).

    Overwriting puts the rows into a fresh folder, so results read from the table before stay valid.
    Rows are dealt out by bucket first, which gives one file per bucket whatever the number of tasks.
    """
    if bucket_by:
        df = df.repartition(buckets, *bucket_by)
    writer = df.write.mode(mode).format("parquet")
    if mode == "overwrite":
        writer = writer.option("path", run_path(df.sparkSession, table))
    if bucket_by:
        writer = writer.bucketBy(buckets, *bucket_by)
    writer.saveAsTable(table)


def list_tables(spark: SparkSession, database: str | None = None) -> list[str]:
    """Names of the tables of a database (catalog metadata only)."""
    return sorted(t.name for t in spark.catalog.listTables(database) if not t.isTemporary)


def table_schema(spark: SparkSession, table: str) -> T.StructType:
    return spark.table(table).schema


def table_comment(spark: SparkSession, table: str) -> str | None:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where(F.col("col_name") == "Comment").collect()
    return rows[0]["data_type"] if rows else None


def describe_tables(spark: SparkSession, database: str, tables: list[str] | None = None) -> DataFrame:
    """One row per (table, column): name, 1-based position and lower-case Spark SQL type.

    Built from catalog metadata, which is small and held by the driver by nature.
    """
    names = tables if tables is not None else list_tables(spark, database)
    listed = set(list_tables(spark, database))
    rows = []
    for table in names:
        if table not in listed:
            continue
        for pos, field in enumerate(spark.table(f"`{database}`.`{table}`").schema.fields, start=1):
            rows.append((table.lower(), field.name.lower(), pos, field.dataType.simpleString().lower()))
    schema = "table_name string, column_name string, position int, data_type string"
    return spark.createDataFrame(rows, schema)


def sql(spark: SparkSession, text: str, **views: DataFrame) -> DataFrame:
    """Run ``text`` with each keyword argument standing for its ``{name}``; no lasting view is made."""
    return spark.sql(text, **views)
