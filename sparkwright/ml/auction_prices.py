"""Forecast of an auction's final price from the bids of its first half.

Prices are modelled by their logarithm, in which a linear model expresses growth by a factor. Auctions are
held out by a hash of their id, so reruns and repeated bids agree on the sides.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.ml.places import holdout_side
from sparkwright.session import run_path
from sparkwright.sources.tables import read_table

NUMBERS = ["log_top_bid", "log_open_bid", "last_bid_share", "days_to_live"]


def early_auctions(bids: DataFrame) -> DataFrame:
    """One row per auction with a bid in its first half: its final price and what was known by then.

    Later bids only tell the final price, of which the smallest counts if rows disagree.
    """
    early = F.col("bid_time") <= F.col("days_to_live") / 2
    auctions = bids.groupBy("auction_id").agg(
        F.min("final_price").alias("final_price"), F.max(F.when(early, F.col("bid"))).alias("top_bid"),
        F.max(F.when(early, F.col("bid_time"))).alias("last_bid_time"),
        *(F.min(F.when(early, F.col(c))).alias(c) for c in ("item_type", "open_bid", "days_to_live")))
    logs = [F.log1p(F.greatest(F.col(c), F.lit(0.0))).alias(f"log_{c}") for c in ("top_bid", "open_bid", "final_price")]
    share = F.coalesce(F.try_divide("last_bid_time", "days_to_live"), F.lit(0.0)).alias("last_bid_share")
    return auctions.where("top_bid is not null").select(
        "auction_id", "final_price", "top_bid", "item_type", F.col("days_to_live").cast("double").alias("days_to_live"), share, *logs)


def fit(auctions: DataFrame) -> PipelineModel:
    """Linear model of the log price; item types not met in training share one weight."""
    return Pipeline(stages=[
        StringIndexer(inputCol="item_type", outputCol="type_index", handleInvalid="keep"),
        OneHotEncoder(inputCol="type_index", outputCol="type_flags", dropLast=False),
        VectorAssembler(inputCols=[*NUMBERS, "type_flags"], outputCol="features"),
        LinearRegression(labelCol="log_final_price", predictionCol="log_predicted", regParam=0.001)]).fit(auctions)


def forecast(bids: DataFrame, model_path: str) -> DataFrame:
    """(auction_id, final_price, predicted_price) of the held-out auctions; the model is saved to ``model_path``.

    Without any auction to learn from, the highest early bid is the forecast and no model is saved.
    """
    auctions = early_auctions(bids).withColumn("side", holdout_side(F.col("auction_id"))).persist()
    known, held_out = auctions.where("side = 'train'"), auctions.where("side = 'test'")
    try:
        if known.isEmpty():
            return held_out.select("auction_id", "final_price", F.col("top_bid").alias("predicted_price"))
        fit(known).save(model_path)
    finally:
        auctions.unpersist()
    predicted = PipelineModel.load(model_path).transform(held_out)
    return predicted.select("auction_id", "final_price", F.expm1("log_predicted").alias("predicted_price"))


def auction_price_forecast(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Forecasts for the held-out auctions of the bids table, beside their real final prices."""
    return forecast(read_table(spark, data_dir, "bids"), model_path or run_path(spark, "auction-price-model"))
