"""Likeliest places: against the nearest labelled check-in, and with very many places."""

import numpy as np
from pyspark.sql import functions as F

from sparkwright.ml.place_cells import fit_spreads, place_candidates, rank_places
from sparkwright.sources.tables import read_table


def test_every_unlabelled_row_gets_three_places(spark, odd, scratch_dir):
    checkins = read_table(spark, odd, "checkins")
    got = place_candidates(spark, odd, f"{scratch_dir}/model").toPandas()
    wanted = {r[0] for r in checkins.where("place_id is null").select("row_id").distinct().collect()}
    known = {r[0] for r in checkins.where("place_id is not null").select("place_id").distinct().collect()}
    assert set(got.row_id) == wanted and set(got.place_id) <= known
    assert not got.duplicated(["row_id", "place_id"]).any() and (got.groupby("row_id")["rank"].agg(sorted).map(tuple) == (1, 2, 3)).all()
    again = rank_places(checkins.where("place_id is null"), spark.read.parquet(f"{scratch_dir}/model")).toPandas()
    assert set(map(tuple, again.to_numpy())) == set(map(tuple, got.to_numpy()))


def test_many_places(spark):
    """100,000 places, some with one row, on a fine grid of places made up for the test."""
    n, r = 100_000, np.random.default_rng(1)
    rows = spark.range(3 * n).select(F.col("id").alias("row_id"), (F.pmod("id", F.lit(n))).alias("p")).where(f"row_id < {2 * n} or p % 2 = 0")
    def spot(name, along):
        return (along + 0.5) / 32 + F.randn(int(r.integers(99))) * 0.002
    checkins = rows.select("row_id", spot("x", F.expr("p % 316")).alias("x"), spot("y", F.expr("p div 316")).alias("y"), F.col("p").cast("string").alias("place_id"))
    model = fit_spreads(checkins)
    assert model.count() == n
    asked = rows.where("p % 97 = 0 and row_id = p").select("row_id", F.expr("(p % 316 + 0.5) / 32").cast("double").alias("x"),
                                                         F.expr("(p div 316 + 0.5) / 32").cast("double").alias("y"), F.col("p").cast("string").alias("place_id"))
    found = rank_places(asked, model, 1).select("row_id", F.col("place_id").alias("found"))
    assert asked.join(found, "row_id").agg(F.avg((F.col("found") == F.col("place_id")).cast("int"))).first()[0] > 0.98


def test_few_places_and_missing_coordinates(spark):
    schema = "row_id bigint, x double, y double, place_id string"
    model = fit_spreads(spark.createDataFrame([(1, 1.0, 1.0, "a"), (2, 9.0, 9.0, "b"), (3, None, 9.0, "b"), (4, None, None, "b")], schema))
    asked = spark.createDataFrame([(5, None, 1.0, None), (5, None, 1.0, None), (6, 10.5, None, None), (7, 1.0, None, None), (8, float("nan"), 1.0, None)], schema)
    got = {(r.row_id, r["rank"]): r.place_id for r in rank_places(asked, model).collect()}
    assert got == {(5, 1): "a", (5, 2): "b", (6, 1): "b", (6, 2): "a", (7, 1): "a", (7, 2): "b", (8, 1): "a", (8, 2): "b"}
    assert rank_places(asked, model.where("false")).collect() == []
