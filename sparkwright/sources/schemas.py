"""Explicit schemas of the raw datasets. Nothing is ever inferred from data."""

from __future__ import annotations

from pyspark.sql import types as T

# The nineteen 0/1 genre flag columns of the film catalogue, in file order.
GENRES = [
    "unknown", "action", "adventure", "animation", "childrens", "comedy", "crime",
    "documentary", "drama", "fantasy", "film_noir", "horror", "musical", "mystery",
    "romance", "sci_fi", "thriller", "war", "western",
]


def _struct(spec: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in spec])


S, L, D, I, B = T.StringType(), T.LongType(), T.DoubleType(), T.IntegerType(), T.ByteType()

FILMS = _struct([("film_id", L), ("title", S), ("release_date", S), ("video_release_date", S),
                 ("imdb_link", S)] + [(g, B) for g in GENRES])
MOVIE_USERS = _struct([("id", L), ("age", L), ("gender", S), ("occupation", S), ("zip_code", S)])
RATINGS = _struct([("user_id", L), ("movie_id", L), ("rating", D), ("rated_at", L)])
TAGS = _struct([("user_id", L), ("movie_id", L), ("tag", S), ("tagged_at", L)])
BIDS = _struct([("auction_id", S), ("bid", D), ("bid_time", D), ("bidder", S), ("bidder_rate", I),
                ("open_bid", D), ("final_price", D), ("item_type", S), ("days_to_live", I)])
INCIDENTS = _struct([("pd_id", L), ("incident_num", L), ("category", S), ("description", S),
                     ("day_of_week", S), ("incident_date", S), ("incident_time", S),
                     ("district", S), ("resolution", S), ("address", S), ("x", D), ("y", D)])
ADDRESS_DISTRICTS = _struct([("district", S), ("address", S)])
PASSENGER_LINES = _struct([("line", S)])
SHOP_ORDERS = _struct([("order_id", L), ("order_date", S), ("customer_id", L), ("status", S),
                       ("store", S), ("product", S), ("units", I), ("amount", D)])
CHECKINS = _struct([("row_id", L), ("x", D), ("y", D), ("accuracy", D), ("checkin_time", D),
                    ("place_id", S)])
LOG_LINES = _struct([("seq", L), ("ts", T.TimestampType()), ("line", S)])
POSTS = _struct([("post_id", L), ("ts", T.TimestampType()), ("author", S), ("text", S)])

# Fields of one passenger CSV line, in order; the header line names them.
PASSENGER_FIELDS = _struct([
    ("passenger_id", L), ("survived", I), ("pclass", I), ("name", S), ("sex", S), ("age", D),
    ("sib_sp", I), ("parch", I), ("ticket", S), ("fare", D), ("cabin", S), ("embarked", S)])
PASSENGER_HEADER = "PassengerId,Survived,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked"

SCHEMAS: dict[str, T.StructType] = {
    "films": FILMS, "movie_users": MOVIE_USERS, "ratings": RATINGS, "tags": TAGS, "bids": BIDS,
    "incidents": INCIDENTS, "address_districts": ADDRESS_DISTRICTS, "passengers": PASSENGER_LINES,
    "shop_orders": SHOP_ORDERS, "checkins": CHECKINS, "log_lines": LOG_LINES, "posts": POSTS,
}
