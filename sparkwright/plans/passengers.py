"""Passenger lists: parse raw CSV lines and derive each passenger's title from the name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.functions.text import register_name_title
from sparkwright.sources.schemas import PASSENGER_FIELDS, PASSENGER_HEADER
from sparkwright.session import run_path
from sparkwright.sources.tables import parse_delimited, read_table

PASSENGER_COLUMNS = ["passenger_id", "survived", "pclass", "name", "sex", "age", "fare", "embarked"]


def parse_passengers(lines: DataFrame, strict: bool = False, line_col: str = "line",
                     with_rejects: bool = False) -> DataFrame:
    """Typed passenger rows from raw CSV lines.

    Every line equal to the header and every empty line is dropped. Quoted fields may
    hold commas; a doubled quote stands for one quote; an empty field is null. In strict
    mode a malformed line fails the job; in lenient mode it is set aside: with
    ``with_rejects`` a ``rejected_line`` column holds the raw line of malformed rows
    (all other fields null), otherwise malformed rows are dropped.
    """
    if strict:
        rows = parse_delimited(lines, PASSENGER_FIELDS, header=PASSENGER_HEADER, mode="FAILFAST",
                               line_col=line_col)
        return rows.select(*PASSENGER_COLUMNS)
    rows = parse_delimited(lines, PASSENGER_FIELDS, header=PASSENGER_HEADER, mode="PERMISSIVE",
                           line_col=line_col, corrupt_col="rejected_line")
    if with_rejects:
        return rows.select(*PASSENGER_COLUMNS, "rejected_line")
    return rows.where(F.col("rejected_line").isNull()).select(*PASSENGER_COLUMNS)


def split_passengers(lines: DataFrame, line_col: str = "line") -> tuple[DataFrame, DataFrame]:
    """(parsed passengers, malformed lines with a reason) from one lenient parse."""
    rows = parse_passengers(lines, line_col=line_col, with_rejects=True)
    good = rows.where(F.col("rejected_line").isNull()).select(*PASSENGER_COLUMNS)
    bad = (rows.where(F.col("rejected_line").isNotNull())
           .select(F.col("rejected_line").alias("line"),
                   F.lit("does not parse as a passenger record").alias("reason")))
    return good, bad


def passengers_parse(spark: SparkSession, data_dir: str, rejected_path: str | None = None,
                     strict: bool = False) -> DataFrame:
    """Parsed passengers of the raw line table.

    Strict: a malformed line fails the job. Lenient (default): malformed lines are set
    aside as JSON lines under ``rejected_path`` (by default a fresh folder under the shared
    work folder) and the parsed rows are returned.
    """
    lines = read_table(spark, data_dir, "passengers")
    if strict:
        return parse_passengers(lines, strict=True)
    good, bad = split_passengers(lines)
    bad.write.mode("errorifexists").json(rejected_path or run_path(spark, "passengers_rejected"))
    return good


def passenger_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each passenger with the title taken from the name, via the SQL ``name_title`` function."""
    register_name_title(spark)
    parsed = parse_passengers(read_table(spark, data_dir, "passengers"))
    return parsed.select("passenger_id", "name", F.expr("name_title(name)").alias("title"))


def title_count(spark: SparkSession, data_dir: str, title: str = "Mr") -> DataFrame:
    """Passengers whose title equals ``title`` exactly: a true count, not a stateful tally."""
    titles = passenger_titles(spark, data_dir)
    return titles.agg(F.count_if(F.coalesce(F.col("title") == F.lit(title), F.lit(False)))
                      .alias("passengers"))


def title_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passengers per title (null titles as one group)."""
    return (passenger_titles(spark, data_dir).groupBy("title")
            .agg(F.count(F.lit(1)).alias("passengers")))


# Reference SQL (DuckDB): a line is a record when it matches the field pattern, with Name
# quoted (a doubled quote inside standing for one); empty fields are null.
_PASSENGER_FIELDS_SQL = r"""
with lines as (
  select line from passengers
  where line <> 'PassengerId,Survived,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked'
    and line <> ''
),
parts as (
  select regexp_extract(line,
    '^([^,"]*),([^,"]*),([^,"]*),"((?:[^"]|"")*)",([^,"]*),([^,"]*),([^,"]*),([^,"]*),([^,"]*),([^,"]*),([^,"]*),([^,"]*)$',
    ['id', 'survived', 'pclass', 'name', 'sex', 'age', 'sibsp', 'parch', 'ticket', 'fare', 'cabin', 'embarked']) as f
  from lines
),
passengers_parsed as (
  select try_cast(nullif(f.id, '') as bigint) as passenger_id,
         try_cast(nullif(f.survived, '') as integer) as survived,
         try_cast(nullif(f.pclass, '') as integer) as pclass, nullif(replace(f.name, '""', '"'), '') as name,
         nullif(f.sex, '') as sex, try_cast(nullif(f.age, '') as double) as age,
         try_cast(nullif(f.fare, '') as double) as fare, nullif(f.embarked, '') as embarked
  from parts where f.id <> ''
)
"""
PASSENGERS_PARSE_SQL = _PASSENGER_FIELDS_SQL + "select * from passengers_parsed"
_TITLES_SQL = _PASSENGER_FIELDS_SQL + r""",
titles as (
  select passenger_id, name,
         case when instr(name, ',') > 0
              then nullif(regexp_extract(substr(name, instr(name, ',') + 1), '([\pL\p{Nd}_]+)', 1), '') end as title
  from passengers_parsed
)
"""
PASSENGER_TITLES_SQL = _TITLES_SQL + "select passenger_id, name, title from titles"
TITLE_COUNT_SQL = _TITLES_SQL + "select cast(count(*) filter (where title = 'Mr') as bigint) as passengers from titles"
TITLE_COUNTS_SQL = _TITLES_SQL + "select title, cast(count(*) as bigint) as passengers from titles group by title"
