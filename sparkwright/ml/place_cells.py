"""The likeliest places of a check-in, for any number of places.

A place is described by the spread of its own check-ins, so the model has one row per place and is fitted by a
single aggregate; no task holds statistics of all places. To score a check-in, only places near it are looked
at: the map is divided into cells, and each place is listed in the few cells that its check-ins reach.
Places spread over small and large areas use small and large cells, so none is listed in more than two a side.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.ml.places import FEATURES, LABEL, has_features, holdout, labelled
from sparkwright.operators.joins import join_lookup
from sparkwright.operators.ranking import top_k_per_group
from sparkwright.session import run_path
from sparkwright.sources.tables import read_table

log = logging.getLogger(__name__)

#: The map's extent in kilometres; a coordinate outside counts as unknown.
EXTENT = (0.0, 10.0)
COORDINATES = ("x", "y")
#: A place reaches this many standard deviations around its middle.
REACH = 4.0
#: So many check-ins of typical spread are added to a place's own, which steadies places with few.
PRIOR_ROWS = 2.0
#: Smallest spread in kilometres.
LEAST_SPREAD = 0.001


def known(coordinate: str) -> Column:
    """The coordinate, or null where it is missing or off the map."""
    return F.when(F.col(coordinate).between(*EXTENT), F.col(coordinate))


def located(checkins: DataFrame) -> DataFrame:
    """Each check-in once: row_id, the known coordinates and the label."""
    return checkins.select("row_id", *[known(c).alias(c) for c in COORDINATES], LABEL).dropDuplicates(["row_id"])


def fit_spreads(checkins: DataFrame) -> DataFrame:
    """One row per place of the labelled check-ins: rows, and for each coordinate its middle and spread.

    A place without a known coordinate has a null middle there.
    """
    stats = [f(c).alias(f"{name}_{c}") for c in COORDINATES for name, f in (("mid", F.avg), ("var", F.var_pop), ("n", F.count))]
    places = located(labelled(checkins)).groupBy(LABEL).agg(F.count("*").alias("rows"), *stats)
    typical = places.agg(*[(F.sum(F.col(f"var_{c}") * F.col(f"n_{c}")) / F.sum(F.when(F.col(f"n_{c}") > 1, F.col(f"n_{c}")))).alias(c)
                           for c in COORDINATES]).first()
    def spread(c: str) -> Column:
        usual = typical[c] or LEAST_SPREAD ** 2
        own = F.coalesce(F.col(f"var_{c}") * F.col(f"n_{c}"), F.lit(0.0))
        return F.greatest(F.sqrt((own + usual * PRIOR_ROWS) / (F.col(f"n_{c}") + PRIOR_ROWS)), F.lit(LEAST_SPREAD))
    return places.select(LABEL, "rows", *[f"mid_{c}" for c in COORDINATES], *[spread(c).alias(f"spread_{c}") for c in COORDINATES])


def cell(value: Column, size: Column) -> Column:
    """Number of the cell, 2^size kilometres wide, that a coordinate falls into."""
    return F.floor(value / F.pow(F.lit(2.0), size)).cast("int")


def place_cells(model: DataFrame, coordinates: tuple[str, ...]) -> DataFrame:
    """The model's rows, once for each cell that they reach, with size_* and cell_* for each coordinate."""
    listed = model.where(reduce(Column.__and__, [F.col(f"mid_{c}").isNotNull() for c in coordinates]))
    for c in coordinates:
        reach = REACH * F.col(f"spread_{c}")
        listed = listed.withColumn(f"size_{c}", F.ceil(F.log2(2 * reach)).cast("int"))
        first, last = (cell(F.col(f"mid_{c}") + side * reach, F.col(f"size_{c}")) for side in (-1, 1))
        listed = listed.withColumn(f"cell_{c}", F.explode(F.sequence(first, last)))
    return listed


def likeliest(rows: DataFrame, model: DataFrame, coordinates: tuple[str, ...], k: int) -> DataFrame:
    """(row_id, rank, place_id): up to ``k`` places that reach each check-in, by their rows and distance in spreads."""
    cells, sizes = place_cells(model, coordinates), [f"size_{c}" for c in coordinates]
    # Spreads lie between LEAST_SPREAD and the map's extent, so there are a few sizes only.
    occurring = [tuple(r) for r in cells.select(*sizes).distinct().collect()]
    if not occurring:
        return rows.select("row_id", F.lit(0).alias("rank"), F.lit(None).cast("string").alias(LABEL)).limit(0)
    choices = F.explode(F.array(*[F.struct(*[F.lit(v).alias(s) for v, s in zip(t, sizes, strict=True)]) for t in occurring]))
    placed = rows.select("row_id", *coordinates, choices.alias("s")).select(
        "row_id", *coordinates, "s.*", *[cell(F.col(c), F.col(f"s.size_{c}")).alias(f"cell_{c}") for c in coordinates])
    met = join_lookup(placed, cells, [*sizes, *[f"cell_{c}" for c in coordinates]])
    score = F.log(F.col("rows"))
    for c in coordinates:
        spread = F.col(f"spread_{c}")
        score = score - F.log(spread) - F.pow((F.col(c) - F.col(f"mid_{c}")) / spread, F.lit(2)) / 2
    ranked = top_k_per_group(met.select("row_id", LABEL, score.alias("score")), ["row_id"], [F.desc("score"), F.asc(LABEL)], k)
    return ranked.select("row_id", "rank", LABEL)


def rank_places(checkins: DataFrame, model: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` likeliest places of every check-in: row_id, rank from 1, place_id; fewer only if there are fewer places.

    Without a known x, y alone decides, and the other way round. Where fewer than ``k`` places reach a check-in,
    those with most check-ins follow.
    """
    rows = located(checkins).drop(LABEL)
    x, y = (F.col(c).isNotNull() for c in COORDINATES)
    found = [likeliest(rows.where(where), model, coordinates, k)
             for where, coordinates in ((x & y, COORDINATES), (~x & y, ("y",)), (x & ~y, ("x",)))]
    near = reduce(DataFrame.union, found).groupBy("row_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", LABEL))), lambda p: p[LABEL]).alias("near"))
    common = [r[0] for r in model.orderBy(F.desc("rows"), LABEL).select(LABEL).limit(k).collect()]
    none = F.array().cast("array<string>")
    every = F.array_distinct(F.concat(F.coalesce("near", none), F.array(*map(F.lit, common)).cast("array<string>")))
    ranked = rows.select("row_id").join(near, "row_id", "left").select("row_id", F.posexplode(F.slice(every, 1, k)).alias("rank", LABEL))
    return ranked.select("row_id", (F.col("rank") + 1).alias("rank"), LABEL)


def held_out_accuracy(checkins: DataFrame) -> float | None:
    """Share of held-out rows whose likeliest place, by a model of the other rows, is their own."""
    sides = holdout(checkins)
    test = sides.where((F.col("side") == "test") & has_features(FEATURES))
    first = rank_places(test, fit_spreads(sides.where("side = 'train'")), 1).select("row_id", F.col(LABEL).alias("found"))
    right = F.avg((F.col("found") == F.col(LABEL)).cast("double"))
    return test.dropDuplicates(["row_id"]).join(first, "row_id").agg(right).first()[0]


def place_candidates(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """The three likeliest places of every unlabelled check-in.

    The accuracy on held-out rows is logged. The model of all labelled rows is saved to ``model_path``, a new folder
    by default, as a table that ``rank_places`` takes when it is read again.
    """
    checkins = read_table(spark, data_dir, "checkins")
    log.info("place candidates: share of held-out rows predicted right: %s", held_out_accuracy(checkins))
    path = model_path or run_path(spark, "place-spreads")
    fit_spreads(checkins).write.parquet(path)
    return rank_places(checkins.where(F.col(LABEL).isNull()), spark.read.parquet(path))
