"""Stored summaries and sketches keep to their allowed errors."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sparkwright.functions.text import explode_ngrams
from sparkwright.plans.phrase_history import monthly_phrases, monthly_tag_phrases, store_days
from sparkwright.sources.tables import read_table


@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_monthly_phrases_are_within_two_percent(spark, request, where):
    data = request.getfixturevalue(where)
    tags = read_table(spark, data, "tags").where("tagged_at is not null")
    month = F.date_format(F.timestamp_seconds("tagged_at"), "yyyy-M")
    grams = explode_ngrams(tags.withColumn("m", month), "tag", [2, 3, 4], F.col("m")).groupBy("weight", "n", "ngram").count()
    exact = {}
    for r in grams.collect():
        exact.setdefault((r.weight, r.n), {})[r.ngram] = r["count"]
    got = {}
    for r in monthly_tag_phrases(spark, data).collect():
        got.setdefault((f"{r.year}-{r.month}", r.n), {})[r.ngram] = r.frequency
    assert set(got) == set(exact)
    for key, top in got.items():
        counts = exact[key]
        fifth = sorted(counts.values(), reverse=True)[:5][-1]
        assert len(top) == min(5, len(counts))
        assert all(abs(f - counts[g]) <= 0.02 * counts[g] and counts[g] >= 0.98 * fifth for g, f in top.items())


def test_a_day_is_replaced_alone(spark):
    def tags(*values):  # made-up tags
        rows = [(1, 1, text, int(dt.datetime(2015, m, d, tzinfo=dt.timezone.utc).timestamp())) for m, d, text in values]
        return spark.createDataFrame(rows, "user_id bigint, movie_id bigint, tag string, tagged_at bigint")

    def found():
        return {(r.month, r.ngram): r.frequency for r in monthly_phrases(spark.table("phrase_days_test")).collect()}

    store_days(tags((1, 1, "so good"), (1, 2, "so good"), (2, 1, "too long")), "phrase_days_test", renew=True)
    store_days(tags((1, 2, "not bad"), (1, 3, "So good")), "phrase_days_test")
    assert found() == {(1, "so good"): 2, (1, "not bad"): 1, (2, "too long"): 1}
