"""Price forecast: accuracy on held-out auctions, and no look at later bids."""

import os
import random

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from sparkwright.ml import auction_prices
from sparkwright.sources import schemas
from sparkwright.sources.tables import read_table


def made_up_bids(late_factor=1.0):
    """Auctions whose price ends near one and a half times the highest early bid; each bid row comes twice."""
    r, rows = random.Random(5), []
    for i in range(400):
        top = r.uniform(5, 500)
        price = top * r.uniform(1.4, 1.6)
        for bid, time in ((top / 2, 0.5), (top, 2.0), (price * late_factor, 6.5)):
            values = {"auction_id": f"a{i}", "bid": bid, "bid_time": time, "bidder": None, "bidder_rate": None, "open_bid": 1.0,
                      "final_price": price, "item_type": "watch" if i % 2 else "lamp", "days_to_live": 7}
            rows += [tuple(values[c] for c in schemas.BIDS.names)] * 2
    return rows


def test_forecast_beats_the_median_and_ignores_later_bids(spark, scratch_dir):
    found = []
    for n, factor in enumerate((1.0, 3.0)):
        path = os.path.join(scratch_dir, f"model-{n}")
        bids = spark.createDataFrame(made_up_bids(factor), schemas.BIDS)
        found.append({r.auction_id: r for r in auction_prices.forecast(bids, path).collect()})
        assert PipelineModel.load(path).stages
    first, second = found
    assert 80 <= len(first) <= 160 and first.keys() == second.keys()
    assert all(abs(first[a].predicted_price - second[a].predicted_price) < 1e-6 for a in first)
    errors = [abs(r.predicted_price - r.final_price) / r.final_price for r in first.values()]
    assert sum(errors) / len(errors) < 0.1


def test_forecast_of_the_bids_table(spark, sf001):
    got = auction_prices.auction_price_forecast(spark, sf001)
    prices = read_table(spark, sf001, "bids").groupBy("auction_id").agg(F.min("final_price").alias("p"))
    median = prices.agg(F.median("p")).first()[0]
    row = got.agg(F.avg(F.abs(F.col("predicted_price") - F.col("final_price"))), F.avg(F.abs(F.col("final_price") - median)),
                  F.count_if(F.col("predicted_price").isNull())).first()
    assert row[0] < row[1] and row[2] == 0


def test_forecast_without_auctions_to_learn_from(spark, scratch_dir):
    none = spark.createDataFrame([], schemas.BIDS)
    assert auction_prices.forecast(none, os.path.join(scratch_dir, "none")).count() == 0
