"""Jobs run on small made-up tables holding the edge rows each rule must handle."""

import os

import pandas as pd
import pytest

from sparkwright.sources.schemas import GENRES


def write_table(folder, name, rows, columns, dtypes=None):
    pdf = pd.DataFrame(rows, columns=columns)
    for col, dtype in (dtypes or {}).items():
        pdf[col] = pdf[col].astype(dtype)
    pdf.to_parquet(os.path.join(folder, f"{name}.parquet"), index=False)


@pytest.fixture()
def films_dir(scratch_dir):
    # made-up films for the test
    rows = []
    specs = [(1, "The Kid (1921)", "01-Jan-1921", ["action", "drama"]),
             (2, "Tin Drum (1920)", "01-Jan-1920", ["action"]),
             (3, "tiny (1990)", "31-Dec-1990", ["drama"]),
             (4, "Top (1991)", "01-Jan-1991", ["action"]),
             (5, "Twins (1971)", "4-Feb-1971", ["action", "drama"]),
             (6, "Zed (1950)", "", ["comedy"]),
             (7, "Alpha (1950)", None, [])]
    for film_id, title, date, genres in specs:
        flags = [1 if g in genres else 0 for g in GENRES]
        rows.append([film_id, title, date, "", "http://example.test/x?y=1"] + flags)
    rows.append([8, "Short (1950)", "01-Jan-1950", "", "http://example.test/s"] + [None] * len(GENRES))
    columns = ["film_id", "title", "release_date", "video_release_date", "imdb_link"] + GENRES
    write_table(scratch_dir, "films", rows, columns, {g: "Int8" for g in GENRES})
    return scratch_dir


def test_film_rules(spark, films_dir):
    from sparkwright.plans import movies
    years = sorted(r["film_id"] for r in movies.films_in_year_range(spark, films_dir).collect())
    assert years == [1, 3, 8]
    prefix = sorted(r["film_id"] for r in movies.films_by_prefix(spark, films_dir).collect())
    assert prefix == [1, 2, 4, 5]
    both = sorted(r["film_id"] for r in movies.films_in_genres(spark, films_dir).collect())
    assert both == [1, 5]
    counts = {r["genre"]: r["films"] for r in movies.genre_counts(spark, films_dir).collect()}
    assert len(counts) == 19 and counts["action"] == 4 and counts["drama"] == 3 and counts["war"] == 0
    first = [(r["rank"], r["film_id"]) for r in movies.first_films(spark, films_dir, n=3).orderBy("rank").collect()]
    assert first == [(1, 1), (2, 2), (3, 4)]


def test_month_edges_and_pairs(spark, scratch_dir):
    from sparkwright.plans import movies
    jan_last = 1_264_982_399  # 2010-01-31 23:59:59 UTC
    # made-up ratings and tags for the test
    write_table(scratch_dir, "ratings",
                [(1, 1, 4.5, jan_last), (1, 1, 4.5, jan_last + 1), (2, 2, 4.0, jan_last),
                 (3, 3, 5.0, None), (4, 4, 10.0, jan_last), (5, 5, 4.5, jan_last)],
                ["user_id", "movie_id", "rating", "rated_at"], {"rated_at": "Int64"})
    write_table(scratch_dir, "tags",
                [(1, 1, "zeta", 0), (1, 1, "alpha", 0), (1, 1, "alpha", 0), (2, 2, "x", 0),
                 (3, 3, "y", 0), (4, 4, "zeta", 0), (9, 9, "unrated", 0)],
                ["user_id", "movie_id", "tag", "tagged_at"])
    rows = {(r["year"], r["month"]): r for r in movies.monthly_sentiment_high(spark, scratch_dir).collect()}
    jan, feb = rows[(2010, 1)], rows[(2010, 2)]
    assert jan["number_of_ratings"] == 3 + 1
    assert jan["max_rating"] == 10.0 and jan["min_rating"] == 4.5
    assert jan["max_tag"] == "zeta" and jan["top_tag"] == "alpha"
    assert feb["number_of_ratings"] == 3 and feb["top_tag"] == "alpha"
    per_user = {r["user_id"]: r["pairs"] for r in movies.tagged_ratings_per_user(spark, scratch_dir).collect()}
    assert per_user == {1: 6, 2: 1, 3: 1, 4: 1}


def test_auction_edges(spark, scratch_dir):
    from sparkwright.plans import auctions
    # made-up bids for the test
    rows = [("a1", 10.0, 0.5, "coinfox7", 3, 1.0, 30.0, "game console", 3),
            ("a1", 12.0, 1.5, "bob", 1, 1.0, 30.0, "game console", 3),
            ("a2", 5.0, 0.1, None, None, 2.0, 29.99, "estate lot", 7),
            ("a2", 6.0, 0.2, None, None, 2.0, 29.99, "estate lot", 7),
            ("a3", 7.0, 2.0, "solo", -1, 7.0, 40.0, "wristwatch", 1)]
    cols = ["auction_id", "bid", "bid_time", "bidder", "bidder_rate", "open_bid", "final_price",
            "item_type", "days_to_live"]
    write_table(scratch_dir, "bids", rows, cols, {"bidder_rate": "Int32", "days_to_live": "int32"})
    counts = auctions.bid_counts(spark, scratch_dir).first()
    assert (counts["bids"], counts["item_types"], counts["item_type_bids"], counts["bids_under_limit"]) == (5, 3, 2, 2)
    ratio = {r["item_type"]: (r["bids"], r["bidders"], r["bids_per_bidder"])
             for r in auctions.bids_per_distinct_bidder(spark, scratch_dir).collect()}
    assert ratio == {"game console": (2, 2, 1.0), "estate lot": (2, 0, None), "wristwatch": (1, 1, 1.0)}
    stats = {r["item_type"]: r for r in auctions.price_summary(spark, scratch_dir).collect()}
    assert stats["wristwatch"]["stddev"] is None and stats["game console"]["stddev"] == 0.0
    ranked = [(r["rank"], r["bidder"], r["bids"]) for r in auctions.bids_per_bidder(spark, scratch_dir).orderBy("rank").collect()]
    assert ranked == [(1, None, 2), (2, "bob", 1), (3, "coinfox7", 1), (4, "solo", 1)]
    approx = {r["item_type"]: r["bidders"] for r in auctions.approx_bidders_per_item_type(spark, scratch_dir).collect()}
    assert approx["estate lot"] == 0


def test_adjacent_incident_numbers_stay_apart(spark, scratch_dir):
    from sparkwright.plans import incidents
    # made-up incidents for the test: two adjacent 9-digit numbers that collide as floats
    base = ["THEFT", "d", "Mon", "01/02/2014", "10:00", "N", "NONE", "1 Main St", 1.0, 2.0]
    rows = [[1, 150599321] + base, [2, 150599321] + base, [3, 150599322] + base]
    cols = ["pd_id", "incident_num", "category", "description", "day_of_week", "incident_date",
            "incident_time", "district", "resolution", "address", "x", "y"]
    write_table(scratch_dir, "incidents", rows, cols)
    top = [(r["incident_num"], r["rows"]) for r in incidents.top_incident_numbers(spark, scratch_dir).orderBy("rank").collect()]
    assert top == [(150599321, 2), (150599322, 1)]
    dates = [(str(r["date"]), r["incidents"]) for r in incidents.incidents_by_date(spark, scratch_dir).collect()]
    assert dates == [("2014-01-02", 3)]


def test_unknown_genre_is_rejected(spark, films_dir):
    from sparkwright.plans import movies
    with pytest.raises(ValueError):
        movies.first_films(spark, films_dir, genre="space opera")
    with pytest.raises(ValueError):
        movies.films_in_genres(spark, films_dir, genres=("action", "Drama"))
