"""Films that share their audience."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.operators.joins import join_lookup
from sparkwright.operators.ranking import top_k_per_group
from sparkwright.sources.tables import read_table


def shared_audiences(ratings: DataFrame, k: int = 10, liked: float = 4.0) -> DataFrame:
    """For every film the ``k`` films liked by the most similar set of viewers.

    A viewer likes a film that they rated ``liked`` or more at least once. Similarity is the share of viewers
    who like both among those who like either. Pairs of films are counted in the tasks that join them, so the
    shuffle carries counts and not each viewer's pairs; a viewer has at most one like per film of the catalogue.
    Likes are gathered per viewer, so the shuffle that drops repeated ones also serves the join.
    """
    liking = ratings.where((F.col("rating") >= liked) & F.col("user_id").isNotNull() & F.col("movie_id").isNotNull())
    likes = liking.groupBy("user_id").agg(F.collect_set("movie_id").alias("films")).select(
        "user_id", F.explode("films").alias("movie_id"))
    met = likes.alias("l").join(likes.alias("r"), F.expr("l.user_id = r.user_id and l.movie_id < r.movie_id"))
    shared = met.groupBy(F.col("l.movie_id").alias("a"), F.col("r.movie_id").alias("b")).agg(F.count("*").alias("shared_viewers"))
    sizes = likes.groupBy("movie_id").agg(F.count("*").alias("viewers"))
    for film in ("a", "b"):
        shared = join_lookup(shared, sizes.toDF(film, f"viewers_{film}"), film)
    similarity = F.col("shared_viewers") / (F.col("viewers_a") + F.col("viewers_b") - F.col("shared_viewers"))
    directions = F.array(F.struct(F.col("a").alias("movie_id"), F.col("b").alias("similar_movie_id")),
                         F.struct(F.col("b").alias("movie_id"), F.col("a").alias("similar_movie_id")))
    both = shared.select(F.inline(directions), "shared_viewers", similarity.alias("similarity"))
    best = top_k_per_group(both, ["movie_id"], [F.desc("similarity"), F.desc("shared_viewers"), F.asc("similar_movie_id")], k)
    return best.select("movie_id", F.col("rank").cast("int").alias("rank"), "similar_movie_id", "shared_viewers", "similarity")


def similar_films(spark: SparkSession, data_dir: str, k: int = 10, liked: float = 4.0) -> DataFrame:
    """The films that most share the audience of each film in the ratings table."""
    return shared_audiences(read_table(spark, data_dir, "ratings"), k, liked)


# Reference SQL (DuckDB).
SIMILAR_FILMS_SQL = """
with likes as (select distinct user_id, movie_id from ratings where rating >= 4),
sizes as (select movie_id, count(*) as n from likes group by movie_id),
shared as (
  select l.movie_id, r.movie_id as similar_movie_id, count(*) as shared_viewers
  from likes l join likes r on l.user_id = r.user_id and l.movie_id <> r.movie_id group by 1, 2),
scored as (
  select s.*, s.shared_viewers / (a.n + b.n - s.shared_viewers) as similarity
  from shared s join sizes a on a.movie_id = s.movie_id join sizes b on b.movie_id = s.similar_movie_id)
select movie_id, cast(rank as integer) as rank, similar_movie_id, shared_viewers, similarity
from (select *, row_number() over (partition by movie_id order by similarity desc, shared_viewers desc, similar_movie_id) as rank
      from scored) where rank <= 10
"""
