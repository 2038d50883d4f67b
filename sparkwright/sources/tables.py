"""Typed scans: Parquet tables, text lines and delimited text, always with an explicit schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkwright.sources.schemas import SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one raw table of ``data_dir`` with its declared schema.

    The scan is lazy; later projections and filters reach the Parquet reader as
    ``ReadSchema`` and ``PushedFilters``.
    """
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text lines of a file or folder as a ``value`` column."""
    return spark.read.text(path)


def parse_delimited(lines: DataFrame, schema: T.StructType, sep: str = ",",
                    header: str | None = None, mode: str = "PERMISSIVE",
                    hive_text: bool = False, line_col: str = "value",
                    corrupt_col: str | None = None) -> DataFrame:
    """Parse a column of delimited lines into typed columns.

    ``header`` is a line to drop wherever it occurs (a header repeated mid-file, as
    concatenated exports have). Blank lines are dropped. ``mode`` is ``PERMISSIVE``
    (bad fields become null; with ``corrupt_col`` the raw line of a malformed row is
    kept there) or ``FAILFAST`` (the job fails on the first malformed line).
    ``hive_text`` reads Hive-style text: no quoting and ``\\N`` for null.
    """
    line = F.col(line_col)
    keep = line.isNotNull() & (F.length(line) > 0)
    if header is not None:
        keep = keep & (line != F.lit(header))
    options = {"sep": sep, "mode": mode}
    if hive_text:
        options.update({"quote": "\u0000", "nullValue": "\\N"})
    else:
        options.update({"quote": '"', "escape": '"'})
    parse_schema = schema
    if corrupt_col is not None and mode.upper() != "FAILFAST":
        options["columnNameOfCorruptRecord"] = corrupt_col
        parse_schema = T.StructType(schema.fields + [T.StructField(corrupt_col, T.StringType())])
    parsed = F.from_csv(line, parse_schema.simpleString(), options)
    return lines.where(keep).select(parsed.alias("_row")).select("_row.*")


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",",
                   header: bool = False, mode: str = "PERMISSIVE",
                   hive_text: bool = False, corrupt_col: str | None = None) -> DataFrame:
    """Read delimited text files into typed rows (CSV or Hive-style text).

    With ``header=True`` the first line of the input is taken as the header and every
    line equal to it is dropped, not only the first one.
    """
    lines = read_lines(spark, path)
    header_line = None
    if header:
        first = lines.where(F.length("value") > 0).first()
        header_line = first["value"] if first is not None else None
    return parse_delimited(lines, schema, sep=sep, header=header_line, mode=mode,
                           hive_text=hive_text, corrupt_col=corrupt_col)


def from_rows(spark: SparkSession, rows: list, schema: T.StructType | str) -> DataFrame:
    """A table from a literal collection, for small inline inputs."""
    return spark.createDataFrame(rows, schema)


def none_if_blank(c: Column) -> Column:
    return F.when(F.length(c) > 0, c)
