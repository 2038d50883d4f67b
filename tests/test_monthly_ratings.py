"""Loading single months of ratings, on rows made up for the test."""

import datetime as dt

import pytest

from sparkwright.plans.monthly_ratings import load_months


def at(year, month, day=1):
    return int(dt.datetime(year, month, day, tzinfo=dt.timezone.utc).timestamp())


def rows(spark, *values):
    return spark.createDataFrame([(1, i, rating, when) for i, (rating, when) in enumerate(values)], "user_id bigint, movie_id bigint, rating double, rated_at bigint")


def stored(spark, table):
    return sorted((str((r.year, r.month)), r.rating) for r in spark.table(table).collect())


@pytest.fixture()
def table(spark):
    name = "monthly_ratings_test"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    return name


def test_only_given_months_are_replaced(spark, table):
    first = rows(spark, (4.0, at(2015, 1)), (4.0, at(2015, 1)), (3.0, at(2015, 2)), (2.0, None), (9.0, at(2015, 2)), (None, at(2015, 3)), (1.0, at(1969, 12, 31)))
    load_months(first, table)
    assert stored(spark, table) == [("(1969, 12)", 1.0), ("(2015, 1)", 4.0), ("(2015, 1)", 4.0), ("(2015, 2)", 3.0), ("(None, None)", 2.0)]
    files = {f for f in spark.table(table).inputFiles() if "month=2" not in f}
    corrected = rows(spark, (5.0, at(2015, 1)), (3.5, at(2015, 2)), (0.5, at(2016, 1)), (1.5, None))
    load_months(corrected, table, [(2015, 2)])
    assert stored(spark, table) == [("(1969, 12)", 1.0), ("(2015, 1)", 4.0), ("(2015, 1)", 4.0), ("(2015, 2)", 3.5), ("(None, None)", 2.0)]
    assert files == {f for f in spark.table(table).inputFiles() if "month=2" not in f}
    load_months(corrected, table, [(1969, 12), (None, None), (2016, 1), (2030, 5)])
    assert stored(spark, table) == [("(2015, 1)", 4.0), ("(2015, 1)", 4.0), ("(2015, 2)", 3.5), ("(2016, 1)", 0.5), ("(None, None)", 1.5)]
    load_months(rows(spark, (5.0, at(2015, 1))), table, [(None, None)])
    assert ("(None, None)", 1.5) not in stored(spark, table) and len(stored(spark, table)) == 4


def test_month_by_month_equals_one_load_and_reads_are_pruned(spark, table):
    values = [(4.0, at(2015, m)) for m in (1, 2, 3, 3)] + [(1.0, None)]
    for month in [(2015, 3), (2015, 1), (None, None), (2015, 2)]:
        load_months(rows(spark, *values), table, [month])
    one_by_one = stored(spark, table)
    load_months(rows(spark, *values), table)
    assert stored(spark, table) == one_by_one
    plan = spark.table(table).where("year = 2015 and month = 3")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan and "PushedFilters: []" in plan
