"""Film recommendations from all viewers' ratings, by matrix factorization.

Ratings are learned as differences from their mean, so that a film or viewer about which little is known is
predicted near the mean and not near zero.
"""

from __future__ import annotations

import logging
import sys
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.operators.ranking import with_global_rank
from sparkwright.session import run_path
from sparkwright.sources.tables import read_table

log = logging.getLogger(__name__)
cloudpickle.register_pickle_by_value(sys.modules[__name__])  # executors need no installed copy of the package

SCALE = (0.5, 5.0)
#: Viewers that meet the films in one task, and films whose ratings are predicted at once.
GROUP, WIDEST = 50_000, 16_384
RESULT = "user_id bigint, rank int, movie_id bigint, predicted_rating double"


def fit(known: DataFrame) -> ALSModel:
    """Factors of viewers (``user``) and films (``item``) from ``difference``.

    In every iteration each viewer's factors go to all blocks that hold one of their films, so these are few.
    """
    return ALS(userCol="user", itemCol="item", ratingCol="difference", rank=10, maxIter=10, regParam=0.1, seed=7,
               numItemBlocks=4).fit(known)


def holdout_error(known: DataFrame) -> float | None:
    """Root mean square error on a tenth of the ratings, chosen by hash, of a model that learned from the others.

    Ratings whose viewer or film occurs only among them are predicted at the mean; None where a side is empty.
    """
    held = F.pmod(F.xxhash64("user", "item"), F.lit(10)) == 0
    rest, test = known.where(~held), known.where(held)
    if rest.isEmpty() or test.isEmpty():
        return None
    miss = F.col("difference") - F.coalesce(F.nanvl("prediction", F.lit(0.0)), F.lit(0.0))
    return fit(rest).transform(test).agg(F.sqrt(F.avg(miss * miss))).first()[0]


def highest(viewers: np.ndarray, films: np.ndarray, rated: tuple[np.ndarray, np.ndarray], k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(viewer, film, score) of each viewer's ``k`` highest products of factors, best first, without the ``rated`` pairs.

    All are positions. Films are taken in ranges that double in size, and only scores above a viewer's k-th
    best so far are looked at, which are few in every range.
    """
    order = np.argsort(rated[1], kind="stable")
    row, column = rated[0][order], rated[1][order]
    found = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.float32))
    least, start = np.full(len(viewers), -np.inf, np.float32), 0
    while start < len(films):
        end = min(len(films), start + min(max(start, 8 * k), WIDEST))
        scores = viewers @ films[start:end].T
        a, b = np.searchsorted(column, [start, end])
        scores[row[a:b], column[a:b] - start] = -np.inf
        who, what = np.nonzero(scores > least[:, None])
        who, what, score = (np.concatenate(c) for c in zip(found, (who, what + start, scores[who, what]), strict=True))
        order = np.lexsort((what, -score, who))
        who, what, score = who[order], what[order], score[order]
        place = np.arange(len(who)) - np.searchsorted(who, who)
        least[who[place == k - 1]] = score[place == k - 1]
        found = tuple(c[place < k] for c in (who, what, score))
        start = end
    return found


def best_unrated(model: ALSModel, rated: DataFrame, k: int) -> DataFrame:
    """(user, item, rank, rating): the ``k`` items of highest predicted rating that are not in ``rated``, for every user.

    Each group of users meets all items at once, so no candidates but the result leave a task.
    """
    users = model.userFactors.join(rated.groupBy(F.col("user").alias("id")).agg(F.collect_list("item").alias("items")), "id")
    groups = max(3 * rated.sparkSession.sparkContext.defaultParallelism, -(-model.userFactors.count() // GROUP))
    users = users.withColumn("part", F.col("id") % groups).repartition(groups, "part")
    items = model.itemFactors.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))).repartition(groups, "part")

    def factors(column: pa.ChunkedArray) -> np.ndarray:
        return column.combine_chunks().flatten().to_numpy().reshape(len(column), -1)

    def run(some: pa.Table, films: pa.Table) -> pa.Table:
        films, out = films.sort_by("id"), []
        numbers, known = films["id"].to_numpy(), factors(films["features"])
        for at in range(0, some.num_rows if len(numbers) else 0, 256):
            part = some.slice(at, 256).combine_chunks()
            lists = part["items"].combine_chunks()
            seen = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy()), np.searchsorted(numbers, lists.flatten().to_numpy())
            who, what, score = highest(factors(part["features"]), known, seen, k)
            rank = np.arange(len(who)) - np.searchsorted(who, who) + 1
            out.append(pa.table([part["id"].to_numpy()[who], numbers[what], rank.astype(np.int32), score], ["user", "item", "rank", "rating"]))
        return pa.concat_tables(out) if out else pa.table([pa.array([], t) for t in (pa.int32(), pa.int32(), pa.int32(), pa.float32())],
                                                          ["user", "item", "rank", "rating"])
    return users.groupBy("part").cogroup(items.groupBy("part")).applyInArrow(run, "user int, item int, rank int, rating float")


def recommend(ratings: DataFrame, work_dir: str, k: int = 10, report: Callable[[float | None], None] | None = None) -> DataFrame:
    """The ``k`` films with the highest predicted rating among those that a viewer has not rated, for every viewer.

    Ratings outside the scale are not learned from, but their films count as rated. Several ratings of a film by
    one viewer count as their mean. ``report`` gets the error on held-out ratings; by default it is logged.
    ``work_dir`` takes the numbered ratings and must be shared by all executors.
    """
    spark = ratings.sparkSession
    pairs = ratings.where("user_id is not null and movie_id is not null").groupBy("user_id", "movie_id").agg(
        F.avg(F.when(F.col("rating").between(*SCALE), F.col("rating"))).alias("rating"))
    pairs.write.parquet(f"{work_dir}/pairs")
    pairs = spark.read.parquet(f"{work_dir}/pairs")
    learned = pairs.where("rating is not null")
    mean = learned.agg(F.avg("rating")).first()[0]
    if mean is None:
        return spark.createDataFrame([], RESULT)
    # The factorization wants ids that fit 32 bits.
    for key, number in (("user_id", "user"), ("movie_id", "item")):
        with_global_rank(learned.select(key).distinct(), [F.asc(key)], number).write.parquet(f"{work_dir}/{number}")
    users, items = (spark.read.parquet(f"{work_dir}/{number}") for number in ("user", "item"))
    pairs.join(users, "user_id").join(items, "movie_id").select(
        "user", "item", (F.col("rating") - mean).cast("float").alias("difference")).write.parquet(f"{work_dir}/numbered")
    rated = spark.read.parquet(f"{work_dir}/numbered")
    known = rated.where("difference is not null")
    error = holdout_error(known)
    if report:
        report(error)
    else:
        log.warning("error on held-out ratings: %s", error)

    best = best_unrated(fit(known), rated, k)
    return best.join(users, "user").join(items, "item").select(
        "user_id", F.col("rank").cast("int").alias("rank"), "movie_id", (F.col("rating").cast("double") + mean).alias("predicted_rating"))


def film_recommendations(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Ten films for every viewer in the ratings table."""
    return recommend(read_table(spark, data_dir, "ratings"), run_path(spark, "film-recommendations"), k)
