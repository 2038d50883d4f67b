"""Physical plan properties that matter at scale."""

from sparkwright.plans import auctions, incidents, movies


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_columns_reach_the_scan(spark, sf001):
    plan = plan_of(movies.monthly_sentiment_high(spark, sf001))
    assert "GreaterThanOrEqual(rating,4.5)" in plan
    assert "ReadSchema: struct<user_id:bigint,movie_id:bigint,rating:double,rated_at:bigint>" in plan
    assert "ReadSchema: struct<user_id:bigint,movie_id:bigint,tag:string>" in plan


def test_group_top_k_limits_before_the_shuffle(spark, sf001):
    plan = plan_of(movies.tag_ngrams_all(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_global_top_k_is_take_ordered(spark, sf001):
    assert "TakeOrderedAndProject" in plan_of(incidents.top_addresses(spark, sf001))


def test_lookup_join_broadcast_after_count(spark, sf001):
    assert "BroadcastHashJoin" in plan_of(incidents.incident_districts(spark, sf001))


def test_ratings_reduced_per_film_before_genre_join(spark, sf001):
    plan = plan_of(movies.ratings_by_genre(spark, sf001))
    join_at = plan.index("BroadcastHashJoin")
    assert "HashAggregate(keys=[movie_id" in plan[join_at:]


def test_single_column_scan_for_bidder_ranking(spark, sf001):
    plan = plan_of(auctions.bids_per_bidder(spark, sf001))
    assert "ReadSchema: struct<bidder:string>" in plan


def explained(df) -> str:
    import contextlib
    import io as text_io
    buffer = text_io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain()
    return buffer.getvalue()
