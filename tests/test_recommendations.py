"""Recommended and similar films on made-up viewers with known tastes."""

import os
import random
import re

import numpy as np

from sparkwright.ml import recommendations
from sparkwright.plans import film_audiences

RATINGS = "user_id bigint, movie_id bigint, rating double, rated_at bigint"


def test_viewers_get_unrated_films_of_their_taste(spark, scratch_dir):
    # Even viewers like even films and odd viewers odd ones; ids pass 32 bits.
    r, big, rows = random.Random(3), 2 ** 40, []
    for user in range(120):
        rows += [(big + user, big + film, 5.0 if film % 2 == user % 2 else 1.0, 0) for film in r.sample(range(80), 30)]
    rows += [(None, 1, 5.0, 0), (1, None, 5.0, 0), (7, big, None, 0), (big, big + 500, 9.0, 0), rows[0]]
    errors = []
    got = recommendations.recommend(spark.createDataFrame(rows, RATINGS), os.path.join(scratch_dir, "work"), report=errors.append).collect()
    assert len(got) == 1200 and errors[0] < 1
    assert sum(row.user_id % 2 == row.movie_id % 2 for row in got) >= 0.9 * len(got)
    seen = {row[:2] for row in rows}
    assert not any((row.user_id, row.movie_id) in seen for row in got)
    assert len({(row.user_id, row.movie_id) for row in got}) == len(got)
    by_place = {(row.user_id, row.rank): row.predicted_rating for row in got}
    assert all(by_place[user, rank] >= by_place[user, rank + 1] for user, rank in by_place if rank < 10)


def test_best_of_many_films_leave_out_the_rated_ones():
    r = np.random.default_rng(5)
    viewers, films = r.normal(size=(40, 4)).astype(np.float32), r.normal(size=(3000, 4)).astype(np.float32)
    films[1500:] = films[:1500]  # equal scores go to the film that comes first
    scores = viewers @ films.T
    rated = np.repeat(np.arange(40), 30), np.argsort(-scores, axis=1)[:, :60:2].ravel()
    who, what, score = recommendations.highest(viewers, films, rated, 10)
    scores[rated] = -np.inf
    order = np.argsort(-scores, axis=1, kind="stable")[:, :10]
    assert (who == np.repeat(np.arange(40), 10)).all() and (np.abs(score - scores[who, order.ravel()]) < 1e-5).all()
    assert (what == order.ravel()).mean() > 0.95 and not set(zip(who, what)) & set(zip(*rated))


def test_candidates_do_not_leave_their_task(spark):
    # One row for each recommended film, and no product of the viewers' and the films' parts in the plan.
    known = spark.range(400).selectExpr("cast(id % 20 as int) user", "cast(id * 7 % 50 as int) item", "cast(id % 3 as float) difference")
    best = recommendations.best_unrated(recommendations.fit(known), known, 3)
    assert best.count() == 60
    assert "CartesianProduct" not in best._jdf.queryExecution().toString()


def test_no_ratings_no_recommendations(spark, scratch_dir):
    assert recommendations.recommend(spark.createDataFrame([], RATINGS), os.path.join(scratch_dir, "none")).count() == 0


def test_similar_films_share_viewers(spark):
    # Films 1 and 2 share viewers 1 and 2 of three; film 3 has viewer 3 alone, who also likes film 1.
    likes = [(1, 1), (2, 1), (3, 1), (1, 2), (2, 2), (3, 3)]
    rows = [(user, film, 4.0, 0) for user, film in likes] + [(1, 1, 5.0, 1), (1, 3, 3.5, 0), (2, 3, None, 0), (None, 2, 5.0, 0)]
    got = film_audiences.shared_audiences(spark.createDataFrame(rows, RATINGS))
    assert sorted(tuple(row) for row in got.collect()) == [
        (1, 1, 2, 2, 2 / 3), (1, 2, 3, 1, 1 / 3), (2, 1, 1, 2, 2 / 3), (3, 1, 1, 1, 1 / 3)]


def test_likes_are_shuffled_by_viewer_alone(spark):
    ratings = spark.range(60).selectExpr("id % 7 user_id", "id % 11 movie_id", "4.0D rating", "id rated_at")
    plan = film_audiences.shared_audiences(ratings)._jdf.queryExecution().executedPlan().toString()
    dealt = re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan)
    assert {re.sub(r"#\d+L?", "", keys) for keys in dealt if "user_id" in keys} == {"user_id"}
