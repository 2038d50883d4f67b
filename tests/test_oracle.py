"""Every job with reference SQL matches DuckDB on the sf0.01 tables and on the odd tables."""

import pytest
from tests.oracle import duckdb_over


def _within(estimate, exact, share=0.05):
    return abs(estimate - exact) <= share * exact


@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_approx_bidders_within_five_percent(spark, request, where):
    from sparkwright.plans.auctions import approx_bidders_per_item_type
    data = request.getfixturevalue(where)
    exact = dict(duckdb_over(data).execute(
        "select item_type, count(distinct bidder) from bids group by item_type").fetchall())
    got = {r["item_type"]: r["bidders"] for r in approx_bidders_per_item_type(spark, data).collect()}
    assert set(got) == set(exact)
    assert all(_within(got[k], exact[k]) for k in exact)


def test_distinct_hashtags_estimate_within_five_percent(spark, sf001):
    from sparkwright.streaming.posts import STREAM_HASHTAG_COUNTS_SQL, stream_distinct_hashtags_estimate
    exact = dict(duckdb_over(sf001).execute(
        f"select epoch_us(window_start), count(*) from ({STREAM_HASHTAG_COUNTS_SQL}) group by 1").fetchall())
    got = {int(r["window_start"].timestamp() * 1_000_000) if r["window_start"].tzinfo else
           int(r["window_start"].replace(tzinfo=__import__("datetime").timezone.utc).timestamp() * 1_000_000):
           r["distinct_tags"] for r in stream_distinct_hashtags_estimate(spark, sf001).collect()}
    assert set(got) == set(exact)
    assert all(_within(got[k], exact[k]) for k in exact)
