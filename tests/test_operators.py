"""Operators on small hand-made rows with known answers."""

from pyspark.sql import functions as F
from sparkwright.operators import aggregates as agg
from sparkwright.operators.ranking import rank_by_count, top_k, with_global_rank


def test_mean_by(spark):
    df = spark.createDataFrame([("north", 3.0), ("north", 8.5), ("south", 7.0), ("south", None), (None, 1.0)],
                               "wing string, wait double")
    got = {r["wing"]: r["mean"] for r in agg.mean_by(df, "wing", "wait").collect()}
    assert got == {"north": 5.75, "south": 7.0, None: 1.0}


def test_sum_count_by(spark):
    df = spark.createDataFrame([("kiosk", 0.5), ("web", 12.25), ("kiosk", 0.25), ("kiosk", 9.0)], "k string, v double")
    got = {r["k"]: (r["total"], r["rows"]) for r in agg.sum_count_by(df, "k", "v").collect()}
    assert got == {"kiosk": (9.75, 3), "web": (12.25, 1)}


def test_count_by_composite(spark):
    df = spark.createDataFrame([(7, "x"), (9, "x"), (7, "z"), (7, "z"), (7, "z")], "r int, c string")
    got = {(r["r"], r["c"]): r["count"] for r in agg.count_by(df, ["r", "c"]).collect()}
    assert got == {(7, "x"): 1, (9, "x"): 1, (7, "z"): 3}


def test_sum_by(spark):
    rows = [("pier", "rope", 11.5, 4), ("pier", "rope", 0.5, 1), ("mill", "flour", 7.25, 3), ("pier", "tar", 2.0, 8)]
    df = spark.createDataFrame(rows, "store string, product string, amount double, units int")
    got = {(r["store"], r["product"]): (r["amount"], r["units"])
           for r in agg.sum_by(df, ["store", "product"], {"amount": F.col("amount"), "units": F.col("units")}).collect()}
    assert got == {("pier", "rope"): (12.0, 5), ("mill", "flour"): (7.25, 3), ("pier", "tar"): (2.0, 8)}


def test_class_sizes_histogram(spark):
    labels = ["oak"] * 9 + ["elm"] * 3 + ["fir"] * 3 + ["yew"] * 12
    df = spark.createDataFrame([(x,) for x in labels], "label string")
    sizes = agg.count_by(df, "label", name="size")
    assert agg.distinct_count(df, "label").first()[0] == 4
    assert agg.max_group_size(df, "label").first()[0] == 12
    hist = {r["bucket"]: r["count"] for r in agg.histogram(sizes, "size", 5, 0, 10).collect()}
    assert hist == {0: 0, 1: 0, 2: 2, 3: 0, 4: 0, 5: 1, 6: 1}


def test_histogram_bounds_and_overflow(spark):
    df = spark.createDataFrame([(-1.0,), (0.0,), (9.99,), (10.0,), (25.0,), (None,)], "v double")
    rows = {r["bucket"]: r for r in agg.histogram(df, "v", 5, 0, 10).collect()}
    assert rows[0]["count"] == 1 and rows[0]["lower"] is None and rows[0]["upper"] == 0.0
    assert rows[1]["count"] == 1 and rows[5]["count"] == 1
    assert rows[6]["count"] == 2 and rows[6]["lower"] == 10.0 and rows[6]["upper"] is None


def test_distinct_count_counts_null_once(spark):
    df = spark.createDataFrame([("a",), (None,), (None,), ("b",)], "v string")
    assert agg.distinct_count(df, "v").first()[0] == 3


def test_flag_counts_zero_rows_included(spark):
    df = spark.createDataFrame([(1, 0, None), (1, 1, None), (0, None, None)], "a tinyint, b tinyint, c tinyint")
    got = {r["flag"]: r["count"] for r in agg.flag_counts(df, ["a", "b", "c"]).collect()}
    assert got == {"a": 2, "b": 1, "c": 0}


def test_global_rank_across_partitions(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k")).repartition(7)
    ranked = with_global_rank(df, [F.col("k").desc()]).collect()
    assert sorted((r["rank"], r["k"]) for r in ranked) == [(i + 1, 4999 - i) for i in range(5000)]


def test_rank_by_count_ties_and_nulls(spark):
    df = spark.createDataFrame([("b",), ("a",), (None,), (None,), ("c",), ("c",)], "k string").repartition(3)
    got = [(r["rank"], r["k"], r["count"]) for r in rank_by_count(df, "k").orderBy("rank").collect()]
    assert got == [(1, "c", 2), (2, None, 2), (3, "a", 1), (4, "b", 1)]


def test_top_k_orders_before_limit(spark):
    df = spark.createDataFrame([(i, i % 3) for i in range(30)], "id int, g int")
    got = [r["id"] for r in top_k(df, [F.col("g").desc(), F.col("id").asc()], 3).orderBy("rank").collect()]
    assert got == [2, 5, 8]


def test_tagged_rating_pairs_weights(spark):
    from sparkwright.operators.joins import tagged_rating_pairs
    ratings = spark.createDataFrame([(1, 10, 4.5, 0), (1, 10, 4.5, 0), (1, 10, None, 0), (1, 11, 2.0, 0),
                                     (2, 10, 1.0, 0)],
                                    "user_id long, movie_id long, rating double, rated_at long")
    tags = spark.createDataFrame([(1, 10, "a", 0), (1, 10, "b", 0), (1, 10, "b", 0), (3, 10, "x", 0)],
                                 "user_id long, movie_id long, tag string, tagged_at long")
    got = {r["tag"]: (r["pairs"], r["rated_pairs"])
           for r in tagged_rating_pairs(ratings, tags, [], ["tag"]).collect()}
    assert got == {"a": (3, 2), "b": (6, 4)}


def test_join_lookup_repeats_drops_and_checks_size(spark):
    from sparkwright.operators.joins import join_lookup
    facts = spark.createDataFrame([(1, "p"), (2, "q"), (3, "r")], "id long, spot string")
    lookup = spark.sql("select * from values ('N', 'p'), ('S', 'p'), ('E', 'q') as t(side, spot)")
    for limit, planned in ((1 << 20, True), (0, False)):
        joined = join_lookup(facts, lookup, "spot", max_bytes=limit)
        assert sorted((r["id"], r["side"]) for r in joined.collect()) == [(1, "N"), (1, "S"), (2, "E")]
        assert ("strategy=broadcast" in joined._jdf.queryExecution().optimizedPlan().toString()) == planned


def test_count_by_date_among_and_stack(spark):
    df = spark.createDataFrame([("d1",), ("d1",), ("d2",), ("d3",)], "day string")
    among = spark.createDataFrame([("d1",), ("d3",), ("d3",)], "day string")
    got = {r["day"]: r["count"] for r in agg.count_by_date(df, "day", among).collect()}
    assert got == {"d1": 2, "d3": 1}
    assert agg.stack(df, df, among).count() == 11


def test_register_function_vectorized(spark):
    from sparkwright.functions.udfs import register_function
    register_function(spark, "shout", lambda s: s.str.upper() + "!", "string")
    assert spark.sql("select shout('hi') as v").first()["v"] == "HI!"


def test_monthly_sentiment_hot_pair_and_repeats(spark):
    from sparkwright.plans.movies import monthly_sentiment
    # made-up ratings and tags for the test: one (user, film) pair holds most rows
    hot = [(1, 17, 5.0, 1_262_304_000 + i) for i in range(300)]
    ratings = spark.createDataFrame(hot + [(2, 5, 4.5, 1_262_304_000), (3, 5, 4.5, None), (4, 6, 1.0, 0)],
                                    "user_id long, movie_id long, rating double, rated_at long")
    tags = spark.createDataFrame([(1, 17, "Funny", 0)] * 3 + [(1, 17, "dark", 0), (2, 5, None, 0),
                                                             (2, 5, "dark", 0)],
                                 "user_id long, movie_id long, tag string, tagged_at long")
    rows = monthly_sentiment(ratings, tags, F.col("rating") >= 4.5).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r["year"], r["month"]) == (2010, 1)
    assert r["number_of_ratings"] == 300 * 4 + 2
    assert r["max_rating"] == 5.0 and r["min_rating"] == 4.5
    assert r["avg_rating"] == round((300 * 4 * 5.0 + 2 * 4.5) / 1202, 1)
    assert r["max_tag"] == "dark" and r["top_tag"] == "Funny"


def test_monthly_trend_changes_only_over_adjacent_months(spark):
    from sparkwright.plans.movies import monthly_trend
    # made-up ratings for the test: December, January and March
    dec, jan, mar = 1_260_000_000, 1_263_000_000, 1_268_000_000
    rows = [(4, 2.0, dec), (4, 4.0, dec), (4, 5.0, jan), (4, None, jan), (4, 1.0, mar), (8, 3.0, jan), (8, 3.0, None)]
    got = sorted(tuple(r) for r in monthly_trend(spark.createDataFrame(
        rows, "movie_id long, rating double, rated_at long")).collect())
    assert got == [(4, 2009, 12, 2, 3.0, None, None), (4, 2010, 1, 1, 5.0, -1, 2.0),
                   (4, 2010, 3, 1, 1.0, None, None), (8, 2010, 1, 1, 3.0, None, None)]


def test_predicate_helpers(spark):
    from sparkwright.operators import filters
    df = spark.createDataFrame([("M", "student", "The Kid", 1921), ("m", "student ", "tin", 1990),
                                ("F", None, "Top", 1920), ("M", "student", None, None)],
                               "gender string, occupation string, title string, year int")
    assert filters.where_equal(df, gender="M", occupation="student").count() == 2
    assert filters.where_in(df, "gender", ["m", "F"]).count() == 2
    assert df.where(filters.starts_with(F.col("title"), "T")).count() == 2
    assert df.where(filters.contains(F.col("occupation"), "stud")).count() == 3
    assert df.where(filters.released_between(F.col("year"), 1920, 1990)).count() == 2
    years = [r[0] for r in spark.createDataFrame([("01-Jan-1971",), ("4-Feb-1971",), ("",), (None,)], "d string")
             .select(filters.year_from_date_text(F.col("d"))).collect()]
    assert years == [1971, 971, None, None]


def test_preview_fetches_at_most_n(spark):
    from sparkwright.sources.sinks import preview
    assert len(preview(spark.range(100), 7)) == 7
