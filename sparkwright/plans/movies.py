"""Movie review analytics: monthly sentiment of tagged ratings, frequent tag phrases,
viewer and film summaries.

Ratings and tags pair up on (user_id, movie_id) with full fan-out: a rating with three
tags counts three times. Rather than materialising every pair, both sides are first
reduced per (user_id, movie_id, ...) and the join multiplies the counts
(``operators.joins.tagged_rating_pairs``), so a pair key with many repeated rows costs a
few rows on each side of the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkwright.functions.text import explode_ngrams
from sparkwright.operators.filters import flags_all_set, released_between, year_from_date_text
from sparkwright.operators.joins import join_lookup, tagged_rating_pairs
from sparkwright.operators.ranking import top_k, top_k_per_group
from sparkwright.sources.schemas import GENRES
from sparkwright.sources.tables import read_table

#: Tasks that merge the phrase sketches of all others.
SKETCH_MERGERS = 64


def utc_date_of_epoch(seconds: Column) -> Column:
    """Calendar date of epoch seconds in UTC, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(seconds / F.lit(86400)).try_cast("int"))


# ---------------------------------------------------------------- monthly sentiment

def monthly_sentiment(ratings: DataFrame, tags: DataFrame, keep: Column) -> DataFrame:
    """Monthly summary of rating-tag pairs whose rating satisfies ``keep``.

    Per calendar (year, month) of ``rated_at`` (UTC): mean rating rounded half up to one
    decimal, max and min rating, number of pairs, the greatest tag (``max_tag``) and the
    tag in most pairs (``top_tag``, ties to the smallest). Ordered by year, month.

    The pairs come in weighted form (``tagged_rating_pairs``): one row per (user, film,
    month, rating value, tag) with its pair count, so no pair is materialised.
    """
    day = utc_date_of_epoch(F.col("rated_at"))
    rated = ratings.where(F.col("rated_at").isNotNull() & keep)
    pairs = tagged_rating_pairs(rated, tags, [F.year(day).alias("year"), F.month(day).alias("month"),
                                              "rating"], ["tag"])
    by_tag = (pairs.groupBy("year", "month", "tag")
              .agg(F.sum("pairs").alias("pairs"), F.sum("rated_pairs").alias("rated"),
                   F.sum(F.col("rating") * F.col("rated_pairs")).alias("rating_sum"),
                   F.max("rating").alias("max_rating"), F.min("rating").alias("min_rating")))
    tag_rank = F.when(F.col("tag").isNotNull(),
                      F.struct((-F.col("pairs")).alias("neg_pairs"), F.col("tag").alias("tag")))
    monthly = (by_tag.groupBy("year", "month")
               .agg(F.round(F.try_divide(F.sum("rating_sum"), F.sum("rated")), 1).alias("avg_rating"),
                    F.max("max_rating").alias("max_rating"),
                    F.min("min_rating").alias("min_rating"),
                    F.sum("pairs").cast("bigint").alias("number_of_ratings"),
                    F.max("tag").alias("max_tag"),
                    F.min(tag_rank).getField("tag").alias("top_tag")))
    return monthly.orderBy("year", "month")


def monthly_sentiment_high(spark: SparkSession, data_dir: str, threshold: float = 4.5) -> DataFrame:
    """Monthly summary of tagged ratings of at least ``threshold``."""
    return monthly_sentiment(read_table(spark, data_dir, "ratings"),
                             read_table(spark, data_dir, "tags"),
                             F.col("rating") >= F.lit(threshold))


def monthly_sentiment_low(spark: SparkSession, data_dir: str, threshold: float = 1.0) -> DataFrame:
    """Monthly summary of tagged ratings of at most ``threshold`` (out-of-scale lows included)."""
    return monthly_sentiment(read_table(spark, data_dir, "ratings"),
                             read_table(spark, data_dir, "tags"),
                             F.col("rating") <= F.lit(threshold))


MONTHLY_SENTIMENT_SQL = """
with pairs as (
  select r.rating, t.tag,
         year(to_timestamp(r.rated_at) at time zone 'UTC') as year,
         month(to_timestamp(r.rated_at) at time zone 'UTC') as month
  from ratings r join tags t on r.user_id = t.user_id and r.movie_id = t.movie_id
  where r.rated_at is not null and {cond}
),
tag_counts as (
  select year, month, tag, count(*) as c from pairs where tag is not null group by 1, 2, 3
),
top as (
  select year, month, tag from (
    select *, row_number() over (partition by year, month order by c desc, tag) as rn
    from tag_counts) where rn = 1
)
select cast(p.year as int) as year, cast(p.month as int) as month,
       round(avg(p.rating), 1) as avg_rating, max(p.rating) as max_rating,
       min(p.rating) as min_rating, cast(count(*) as bigint) as number_of_ratings,
       max(p.tag) as max_tag, any_value(top.tag) as top_tag
from pairs p left join top on p.year = top.year and p.month = top.month
group by p.year, p.month order by 1, 2
"""
# Reference SQL (DuckDB) for the two monthly summaries.
MONTHLY_SENTIMENT_HIGH_SQL = MONTHLY_SENTIMENT_SQL.format(cond="r.rating >= 4.5")
MONTHLY_SENTIMENT_LOW_SQL = MONTHLY_SENTIMENT_SQL.format(cond="r.rating <= 1")


# ---------------------------------------------------------------- tag phrases

def top_ngrams(weighted_texts: DataFrame, text_col: str, weight_col: str,
               ns: tuple[int, ...] = (2, 3, 4), k: int = 5) -> DataFrame:
    """The ``k`` most frequent n-grams for each n: rows (n, rank, ngram, frequency).

    Each text row counts ``weight`` times. N-grams are exploded where the rows are and
    partially counted per (n, ngram) before the only shuffle, so texts themselves are never
    shuffled. Ties go to the smaller n-gram in code-point order.
    """
    grams = explode_ngrams(weighted_texts, text_col, list(ns), F.col(weight_col))
    freq = grams.groupBy("n", "ngram").agg(F.sum("weight").cast("bigint").alias("frequency"))
    ranked = top_k_per_group(freq, ["n"], [F.col("frequency").desc(), F.col("ngram").asc()], k)
    return ranked.select(F.col("n").cast("int").alias("n"), F.col("rank").cast("int").alias("rank"),
                         "ngram", "frequency")


def rated_tag_weights(ratings: DataFrame, tags: DataFrame, keep: Column) -> DataFrame:
    """Tag texts with the number of rating-tag pairs (rating kept by ``keep``) carrying them,
    one row per (user, film, tag)."""
    pairs = tagged_rating_pairs(ratings.where(keep), tags.where(F.col("tag").isNotNull()), [], ["tag"])
    return pairs.select("tag", F.col("pairs").alias("weight"))


def tag_ngrams_good(spark: SparkSession, data_dir: str, threshold: float = 4.0) -> DataFrame:
    """Top five 2-, 3- and 4-word phrases in tags of ratings of at least ``threshold``."""
    weights = rated_tag_weights(read_table(spark, data_dir, "ratings"),
                                read_table(spark, data_dir, "tags"),
                                F.col("rating") >= F.lit(threshold))
    return top_ngrams(weights, "tag", "weight")


def tag_ngrams_bad(spark: SparkSession, data_dir: str, threshold: float = 1.0) -> DataFrame:
    """Top five 2-, 3- and 4-word phrases in tags of ratings of at most ``threshold``."""
    weights = rated_tag_weights(read_table(spark, data_dir, "ratings"),
                                read_table(spark, data_dir, "tags"),
                                F.col("rating") <= F.lit(threshold))
    return top_ngrams(weights, "tag", "weight")


def tag_ngrams_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five 2-, 3- and 4-word phrases over all tags, each tag row counting once."""
    tags = read_table(spark, data_dir, "tags").where(F.col("tag").isNotNull())
    return top_ngrams(tags.withColumn("weight", F.lit(1).cast("bigint")), "tag", "weight")


# ---------------------------------------------------------------- pairs per user

def tagged_ratings_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating-tag pairs per user (pairs whose rating is not null; users with any pair)."""
    pairs = tagged_rating_pairs(read_table(spark, data_dir, "ratings"), read_table(spark, data_dir, "tags"))
    return pairs.groupBy("user_id").agg(F.sum("rated_pairs").cast("bigint").alias("pairs"))


TAGGED_RATINGS_PER_USER_SQL = """
select r.user_id, cast(count(r.rating) as bigint) as pairs
from ratings r join tags t on r.user_id = t.user_id and r.movie_id = t.movie_id
group by r.user_id
"""


# ---------------------------------------------------------------- viewers

def user_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total number of viewers."""
    return read_table(spark, data_dir, "movie_users").agg(F.count(F.lit(1)).alias("users"))


USER_COUNT_SQL = "select cast(count(*) as bigint) as users from movie_users"


def user_segment_count(spark: SparkSession, data_dir: str, gender: str = "M",
                       occupation: str = "student") -> DataFrame:
    """Viewers of one gender and occupation, matched exactly."""
    users = read_table(spark, data_dir, "movie_users")
    cond = (F.col("gender") == F.lit(gender)) & (F.col("occupation") == F.lit(occupation))
    return users.agg(F.count_if(F.coalesce(cond, F.lit(False))).alias("users"))


USER_SEGMENT_COUNT_SQL = """
select cast(count(*) as bigint) as users from movie_users
where gender = 'M' and occupation = 'student'
"""


def age_by_occupation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean age per exact occupation value (outliers kept; null when no age)."""
    return (read_table(spark, data_dir, "movie_users").groupBy("occupation")
            .agg(F.avg("age").alias("avg_age")))


AGE_BY_OCCUPATION_SQL = "select occupation, avg(age) as avg_age from movie_users group by occupation"


def users_by_occupation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Viewers per exact occupation value."""
    return (read_table(spark, data_dir, "movie_users").groupBy("occupation")
            .agg(F.count(F.lit(1)).alias("users")))


USERS_BY_OCCUPATION_SQL = """
select occupation, cast(count(*) as bigint) as users from movie_users group by occupation
"""


# ---------------------------------------------------------------- films

def genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Films per genre flag (19 rows, zeros included; a film in two genres counts twice)."""
    films = read_table(spark, data_dir, "films")
    counts = films.agg(*[F.count_if(F.col(g) == 1).alias(g) for g in GENRES])
    return counts.unpivot([], GENRES, "genre", "films").select(
        "genre", F.col("films").cast("bigint").alias("films"))


GENRE_COUNTS_SQL = "\nunion all\n".join(
    f"select '{g}' as genre, cast(count(*) filter (where {g} = 1) as bigint) as films from films"
    for g in GENRES)


def films_in_year_range(spark: SparkSession, data_dir: str, after: int = 1920,
                        through: int = 1990) -> DataFrame:
    """Films whose release-date year text (from character 8 on) is in ``(after, through]``."""
    films = read_table(spark, data_dir, "films")
    year = year_from_date_text(F.col("release_date"))
    return films.where(released_between(year, after, through)).select("film_id", "title")


FILMS_IN_YEAR_RANGE_SQL = """
select film_id, title from films
where try_cast(substr(release_date, 8) as integer) > 1920
  and try_cast(substr(release_date, 8) as integer) <= 1990
"""


def films_by_prefix(spark: SparkSession, data_dir: str, prefix: str = "T") -> DataFrame:
    """Films whose title starts with ``prefix`` (case-sensitive)."""
    return (read_table(spark, data_dir, "films").where(F.col("title").startswith(prefix))
            .select("film_id", "title"))


FILMS_BY_PREFIX_SQL = "select film_id, title from films where starts_with(title, 'T')"


def _check_genres(genres) -> list[str]:
    unknown = [g for g in genres if g not in GENRES]
    if unknown:
        raise ValueError(f"unknown genre(s) {unknown}; genres are {GENRES}")
    return list(genres)


def films_in_genres(spark: SparkSession, data_dir: str,
                    genres: tuple[str, ...] = ("action", "drama")) -> DataFrame:
    """Films whose flag is 1 in every listed genre."""
    return (read_table(spark, data_dir, "films").where(flags_all_set(_check_genres(genres)))
            .select("film_id", "title"))


FILMS_IN_GENRES_SQL = "select film_id, title from films where action = 1 and drama = 1"


def first_films(spark: SparkSession, data_dir: str, genre: str = "action", n: int = 10) -> DataFrame:
    """The first ``n`` titles of one genre in title order (ties by film_id), ranked 1..n."""
    films = read_table(spark, data_dir, "films").where(F.col(_check_genres([genre])[0]) == 1)
    ranked = top_k(films, [F.col("title").asc(), F.col("film_id").asc()], n)
    return ranked.select(F.col("rank").cast("int").alias("rank"), "film_id", "title")


FIRST_FILMS_SQL = """
select * from (
  select cast(row_number() over (order by title, film_id) as integer) as rank, film_id, title
  from films where action = 1) where rank <= 10
"""


# ---------------------------------------------------------------- ratings summaries

def _film_totals(ratings: DataFrame) -> DataFrame:
    """Per film: number and sum of non-null ratings (partial aggregation absorbs the hot film)."""
    return (ratings.where(F.col("rating").isNotNull()).groupBy("movie_id")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s")))


def ratings_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings count and mean per genre, a rating counting in every genre of its film."""
    totals = _film_totals(read_table(spark, data_dir, "ratings"))
    films = read_table(spark, data_dir, "films").select(F.col("film_id").alias("movie_id"), *GENRES)
    joined = join_lookup(totals, films, "movie_id")
    per_genre = joined.select("n", "s", F.explode(F.array(*[
        F.when(F.col(g) == 1, F.lit(g)) for g in GENRES])).alias("genre")).where(F.col("genre").isNotNull())
    return (per_genre.groupBy("genre")
            .agg(F.sum("n").cast("bigint").alias("ratings"), (F.sum("s") / F.sum("n")).alias("avg_rating")))


RATINGS_BY_GENRE_SQL = "\nunion all\n".join(
    f"select '{g}' as genre, cast(count(*) as bigint) as ratings, avg(r.rating) as avg_rating "
    f"from ratings r join films f on r.movie_id = f.film_id "
    f"where r.rating is not null and f.{g} = 1 having count(*) > 0"
    for g in GENRES)


def ratings_by_occupation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings count and mean per viewer occupation (ratings without a viewer drop out)."""
    ratings = read_table(spark, data_dir, "ratings").where(F.col("rating").isNotNull())
    per_user = (ratings.groupBy("user_id")
                .agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s")))
    users = read_table(spark, data_dir, "movie_users").select(F.col("id").alias("user_id"), "occupation")
    return (per_user.join(users, "user_id").groupBy("occupation")
            .agg(F.sum("n").cast("bigint").alias("ratings"), (F.sum("s") / F.sum("n")).alias("avg_rating")))


RATINGS_BY_OCCUPATION_SQL = """
select u.occupation, cast(count(*) as bigint) as ratings, avg(r.rating) as avg_rating
from ratings r join movie_users u on r.user_id = u.id
where r.rating is not null group by u.occupation
"""


def top_rated_films(spark: SparkSession, data_dir: str, k: int = 10, m: int = 50) -> DataFrame:
    """The ``k`` films with the highest mean rating among films with at least ``m`` ratings."""
    per_film = (read_table(spark, data_dir, "ratings").where(F.col("rating").isNotNull())
                .groupBy("movie_id")
                .agg(F.count(F.lit(1)).alias("ratings"), F.avg("rating").alias("avg_rating"))
                .where(F.col("ratings") >= m))
    best = top_k(per_film, [F.col("avg_rating").desc(), F.col("ratings").desc(),
                            F.col("movie_id").asc()], k)
    films = read_table(spark, data_dir, "films").select(F.col("film_id").alias("movie_id"), "title")
    return (join_lookup(best, films, "movie_id", "left")
            .select(F.col("rank").cast("int").alias("rank"), F.col("movie_id").alias("film_id"),
                    "title", "ratings", "avg_rating"))


TOP_RATED_FILMS_SQL = """
with per_film as (
  select movie_id, count(*) as ratings, avg(rating) as avg_rating
  from ratings where rating is not null group by movie_id having count(*) >= 50
), ranked as (
  select *, row_number() over (order by avg_rating desc, ratings desc, movie_id) as rank from per_film
)
select cast(r.rank as integer) as rank, r.movie_id as film_id, f.title,
       cast(r.ratings as bigint) as ratings, r.avg_rating
from ranked r left join films f on r.movie_id = f.film_id where r.rank <= 10
"""


def film_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per film: non-null ratings, distinct raters over all its rows, mean rating."""
    return (read_table(spark, data_dir, "ratings").groupBy("movie_id")
            .agg(F.count("rating").alias("ratings"), F.count_distinct("user_id").alias("raters"),
                 F.avg("rating").alias("avg_rating")))


FILM_RATING_COUNTS_SQL = """
select movie_id, cast(count(rating) as bigint) as ratings,
       cast(count(distinct user_id) as bigint) as raters, avg(rating) as avg_rating
from ratings group by movie_id
"""


# Reference SQL (DuckDB) for the phrase counts. DuckDB's regex engine has no look-around,
# so apostrophes not standing between two letters are first turned into spaces.
_NGRAMS_SQL = r"""
with weights as ({weights}),
sent as (select w, unnest(regexp_split_to_array(lower(tag), '[!?]')) as s from weights),
cleaned as (
  select w, regexp_replace(regexp_replace(regexp_replace(regexp_replace(s,
      '(^|\PL)[''’]', '\1 ', 'g'), '(^|\PL)[''’]', '\1 ', 'g'),
      '[''’](\PL|$)', ' \1', 'g'), '[''’](\PL|$)', ' \1', 'g') as s
  from sent),
words as (select w, regexp_extract_all(s, '[\pL\pN''’]+') as ws from cleaned),
grams as (
  select v.n, w, unnest([array_to_string(ws[i:i + v.n - 1], ' ') for i in range(1, len(ws) - v.n + 2)]) as ngram
  from words, (values (2), (3), (4)) v(n) where len(ws) >= v.n),
freq as (select n, ngram, sum(w) as f from grams group by n, ngram)
select cast(n as integer) as n, cast(rank as integer) as rank, ngram, cast(f as bigint) as frequency
from (select *, row_number() over (partition by n order by f desc, ngram) as rank from freq)
where rank <= 5
"""
_RATED_WEIGHTS = """
  select t.tag, count(*) as w from ratings r join tags t
    on r.user_id = t.user_id and r.movie_id = t.movie_id
  where t.tag is not null and {cond} group by t.tag"""
TAG_NGRAMS_ALL_SQL = _NGRAMS_SQL.format(
    weights="select tag, count(*) as w from tags where tag is not null group by tag")
TAG_NGRAMS_GOOD_SQL = _NGRAMS_SQL.format(weights=_RATED_WEIGHTS.format(cond="r.rating >= 4"))
TAG_NGRAMS_BAD_SQL = _NGRAMS_SQL.format(weights=_RATED_WEIGHTS.format(cond="r.rating <= 1"))


def frequent_phrases(grams: DataFrame, capacity: int) -> DataFrame:
    """The most frequent phrases per n, at most ``capacity``; none is missed that makes up more than 1 / ``capacity`` of
    its n's occurrences.

    Each task sums up its rows in sketches of fixed size, which follow ten times as many phrases as are returned. They
    merge in two steps, so that no task gets those of all.
    """
    size = 10 * capacity
    parts = (grams.groupBy("n", F.pmod(F.spark_partition_id(), F.lit(SKETCH_MERGERS)).alias("part"))
             .agg(F.expr(f"approx_top_k_accumulate(ngram, {size})").alias("sketch")))
    whole = parts.groupBy("n").agg(F.expr(f"approx_top_k_combine(sketch, {size})").alias("sketch"))
    return whole.select("n", F.explode(F.expr(f"approx_top_k_estimate(sketch, {capacity})")).alias("top")).select("n", F.col("top.item").alias("ngram"))


def tag_ngrams_estimated(spark: SparkSession, data_dir: str, k: int = 5, capacity: int = 10_000
                         ) -> DataFrame:
    """Top ``k`` 2-, 3- and 4-word tag phrases with memory bounded by ``capacity`` per n.

    A first pass finds candidates (:func:`frequent_phrases`). A second one counts these exactly over all tag
    rows, through a broadcast semi-join of at most ``3 * capacity`` phrases. The result is therefore exact
    whenever the ``k``-th phrase is frequent enough to be a candidate.
    """
    tags = read_table(spark, data_dir, "tags").where(F.col("tag").isNotNull())
    grams = explode_ngrams(tags, "tag", [2, 3, 4])
    exact = (grams.join(F.broadcast(frequent_phrases(grams, capacity)), ["n", "ngram"], "left_semi")
             .groupBy("n", "ngram").agg(F.count(F.lit(1)).alias("frequency")))
    ranked = top_k_per_group(exact, ["n"], [F.col("frequency").desc(), F.col("ngram").asc()], k)
    return ranked.select(F.col("n").cast("int").alias("n"), "ngram",
                         F.col("frequency").cast("double").alias("frequency"))

# The bounded-memory job recounts its candidates exactly, so its reference is the exact top five.
TAG_NGRAMS_ESTIMATED_SQL = f"""
select n, ngram, cast(frequency as double) as frequency from ({TAG_NGRAMS_ALL_SQL})
"""


def monthly_trend(ratings: DataFrame) -> DataFrame:
    """Ratings and mean rating per film and calendar month (UTC), with the change from the month before.

    Rows without a rating or a time do not count. Changes are null where the film has no rating in the
    month just before.
    """
    day = utc_date_of_epoch(F.col("rated_at"))
    monthly = (ratings.where("rating is not null and rated_at is not null")
               .groupBy("movie_id", F.year(day).alias("year"), F.month(day).alias("month"))
               .agg(F.count(F.lit(1)).alias("ratings"), F.avg("rating").alias("avg_rating")))
    number = F.col("year") * 12 + F.col("month")
    before = Window.partitionBy("movie_id").orderBy(number).rangeBetween(-1, -1)
    return monthly.select(
        "movie_id", "year", "month", "ratings", "avg_rating",
        (F.col("ratings") - F.first("ratings").over(before)).alias("ratings_change"),
        (F.col("avg_rating") - F.first("avg_rating").over(before)).alias("avg_change"))


def monthly_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly rating trend of every film in the ratings table."""
    return monthly_trend(read_table(spark, data_dir, "ratings"))
