"""Loads, catalog and round trips through files and tables."""

import os

from pyspark.sql import functions as F

from sparkwright.plans import loads
from sparkwright.sources import schemas
from sparkwright.sources.catalog import (create_external_table, describe_tables, list_tables,
                                         load_into, table_comment, use_database)
from sparkwright.sources.sinks import write_json
from sparkwright.sources.tables import read_delimited, read_table


def test_ratings_load_laws(spark, sf0001):
    use_database(spark, "load_laws")
    raw = read_table(spark, sf0001, "ratings")
    first = loads.load_ratings(spark, sf0001, table="r1", quarantine="r1_q")
    assert first.accepted + first.rejected == raw.count()
    assert spark.table("r1_q").where(F.col("reason").isNull()).count() == 0
    again = loads.load_ratings(spark, sf0001, table="r1", quarantine="r1_q", overwrite=True)
    assert again.accepted == first.accepted
    doubled = loads.load_ratings(spark, sf0001, table="r1", quarantine="r1_q", overwrite=False)
    assert doubled.accepted == 2 * first.accepted and doubled.rejected == 2 * first.rejected
    accepted = spark.table("r1")
    assert accepted.where(~F.col("rating").between(0.5, 5.0) | F.col("rating").isNull()).count() == 0


def test_movie_users_and_tags_keep_values(spark, sf0001):
    use_database(spark, "load_values")
    loads.load_movie_users(spark, sf0001)
    loads.load_tags(spark, sf0001)
    raw_users = read_table(spark, sf0001, "movie_users")
    assert spark.table("movie_users").exceptAll(raw_users).count() == 0
    assert raw_users.exceptAll(spark.table("movie_users")).count() == 0
    assert spark.table("tags").count() == read_table(spark, sf0001, "tags").count()
    assert table_comment(spark, "tags")
    assert table_comment(spark, "movie_users")


def test_catalog_tables_stable_across_reloads(spark, sf0001):
    first = loads.catalog_tables(spark, sf0001).collect()
    second = loads.catalog_tables(spark, sf0001).collect()
    assert sorted(first) == sorted(second)
    assert len(first) == 5 + 24 + 4 + 4
    assert {r["data_type"] for r in first} == {"bigint", "double", "string", "tinyint"}


def test_checkins_load_partition_law(spark, sf0001):
    labelled = loads.checkins_load(spark, sf0001)
    unlabelled = spark.table("checkins_unlabelled")
    assert "place_id" not in unlabelled.columns
    assert labelled.count() + unlabelled.count() == read_table(spark, sf0001, "checkins").count()


def test_external_table_hive_text_round_trip(spark, scratch_dir):
    use_database(spark, "external_rt")
    path = os.path.join(scratch_dir, "users")
    os.makedirs(path)
    # made-up viewer rows for the test: leading-zero zip, letters, a null and a quote
    with open(os.path.join(path, "part-0.txt"), "w") as f:
        f.write('1|24|M|technician|01234\n2|53|F|other|K1A0B\n3|\\N|M|writer|\\N\n4|30|F|"artist|55555\n')
    create_external_table(spark, "users_text", schemas.MOVIE_USERS, path, sep="|",
                          comment="viewers as pipe-delimited text", hive_text=True)
    create_external_table(spark, "users_text", schemas.MOVIE_USERS, path, sep="|", hive_text=True)
    rows = {r["id"]: r for r in spark.table("users_text").collect()}
    assert rows[1]["zip_code"] == "01234" and rows[2]["zip_code"] == "K1A0B"
    assert rows[3]["age"] is None and rows[3]["zip_code"] is None
    assert rows[4]["occupation"] == '"artist'
    assert "users_text" in list_tables(spark, "external_rt")
    types = {r["column_name"]: r["data_type"] for r in describe_tables(spark, "external_rt", ["users_text"]).collect()}
    assert types["zip_code"] == "string"


def test_load_into_copies_and_appends(spark, sf0001):
    use_database(spark, "load_into_db")
    spark.sql("CREATE TABLE IF NOT EXISTS t_orders (order_id bigint, status string) USING parquet")
    src = read_table(spark, sf0001, "shop_orders").select("status", "order_id")
    load_into(src, "t_orders", overwrite=True)
    load_into(src, "t_orders", overwrite=False)
    assert spark.table("t_orders").count() == 2 * src.count()
    load_into(src, "t_orders", overwrite=True)
    assert spark.table("t_orders").count() == src.count()


def test_read_delimited_drops_repeated_header(spark, scratch_dir):
    path = os.path.join(scratch_dir, "checkins.csv")
    with open(path, "w") as f:
        f.write("row_id,x,y,accuracy,checkin_time,place_id\n1,0.5,1.5,10,100,1000000007\n"
                "row_id,x,y,accuracy,checkin_time,place_id\n2,1.0,2.0,20,200,2000000011\n\n")
    rows = read_delimited(spark, path, schemas.CHECKINS, header=True).collect()
    assert [(r["row_id"], r["place_id"]) for r in rows] == [(1, "1000000007"), (2, "2000000011")]


def test_json_round_trip(spark, sf0001, scratch_dir):
    from sparkwright.plans.incidents import top_resolutions
    path = os.path.join(scratch_dir, "json")
    first = top_resolutions(spark, sf0001, json_path=path).collect()
    second = top_resolutions(spark, sf0001, json_path=path).collect()
    assert sorted(first) == sorted(second)
    assert [r["rank"] for r in sorted(first, key=lambda r: r["rank"])] == list(range(1, len(first) + 1))
    write_json(spark.createDataFrame([(1,)], "a int"), os.path.join(scratch_dir, "one"))
    assert spark.read.json(os.path.join(scratch_dir, "one")).first()["a"] == 1


def test_load_file_overwrite_and_append(spark, scratch_dir):
    from sparkwright.sources.catalog import create_table, load_file
    use_database(spark, "load_file_db")
    create_table(spark, "ratings_text", schemas.RATINGS, comment="ratings loaded from text")
    path = os.path.join(scratch_dir, "ratings.csv")
    # made-up ratings for the test, one with an empty time
    with open(path, "w") as f:
        f.write("1,10,4.5,1200000000\n2,10,1.0,\n3,11,5.0,1300000000\n")
    load_file(spark, "ratings_text", path, overwrite=True)
    load_file(spark, "ratings_text", path)
    assert spark.table("ratings_text").count() == 6
    load_file(spark, "ratings_text", path, overwrite=True)
    rows = sorted(tuple(r) for r in spark.table("ratings_text").collect())
    assert rows == [(1, 10, 4.5, 1200000000), (2, 10, 1.0, None), (3, 11, 5.0, 1300000000)]
    assert os.path.exists(path)


def test_loaded_pair_tables_join_without_shuffle(spark, sf0001):
    from sparkwright.plans.movies import monthly_sentiment
    from tests.oracle import assert_same, duckdb_over
    from sparkwright.plans.movies import MONTHLY_SENTIMENT_HIGH_SQL
    use_database(spark, "bucketed_pairs")
    loads.load_ratings(spark, sf0001)
    loads.load_tags(spark, sf0001)
    result = monthly_sentiment(spark.table("ratings"), spark.table("tags"), F.col("rating") >= 4.5)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = result._jdf.queryExecution().executedPlan().toString()
        join_part = plan[plan.index("SortMergeJoin"):]
        assert "Exchange hashpartitioning(user_id" not in join_part
        ratings_all = read_table(spark, sf0001, "ratings")
        assert spark.table("ratings").count() == ratings_all.where(F.col("rating").between(0.5, 5.0)).count()
        con = duckdb_over(sf0001)
        con.execute("create or replace view ratings as select * from read_parquet("
                    f"'{sf0001}/ratings.parquet') where rating between 0.5 and 5.0")
        assert_same(result, con, MONTHLY_SENTIMENT_HIGH_SQL)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_command_line_runner_writes_result(spark, sf0001, scratch_dir):
    from sparkwright.__main__ import main, resolve
    from sparkwright.plans.incidents import top_categories
    assert resolve("plans.incidents.top_categories") is top_categories
    out = os.path.join(scratch_dir, "cli")
    main(["plans.incidents.top_categories", sf0001, "--out", out, "--format", "json"])
    written = sorted((r["rank"], r["category"], r["incidents"]) for r in spark.read.json(out).collect())
    expected = sorted(tuple(r) for r in top_categories(spark, sf0001).collect())
    assert written == expected


def test_views_do_not_hide_loaded_tables_and_old_results_stay_readable(spark, sf0001, sf001):
    from sparkwright.plans.incidents import incident_districts
    incident_districts(spark, sf0001).count()
    small = loads.incidents_load(spark, sf0001)
    n = small.count()
    assert loads.incidents_load(spark, sf001).count() == read_table(spark, sf001, "incidents").count() > n
    assert small.count() == n
    tags = loads.tags_load(spark, sf0001)
    n = tags.count()
    assert loads.tags_load(spark, sf001).count() > n == tags.count()


def test_bucket_files_do_not_follow_the_number_of_tasks(spark, sf0001):
    use_database(spark, "bucket_files")
    loads.load_ratings(spark, sf0001, buckets=5)
    loads.load_tags(spark, sf0001, buckets=5)
    assert len(spark.table("ratings").inputFiles()) <= 5 and len(spark.table("tags").inputFiles()) <= 5


def test_viewers_text_keeps_odd_values(spark, scratch_dir):
    # made-up viewers whose texts hold separators, quotes, line breaks, edge spaces and escapes
    odd = [None, "", " edge ", "a|b", 'say "hi"', '"', "two\nlines", "cr\r\nlf", "back\\slash", "\\N", "null", "É漢"]
    rows = [(i, None if i % 2 else i, v, v or "x", v) for i, v in enumerate(odd)]
    spark.createDataFrame(rows, schemas.MOVIE_USERS).write.parquet(os.path.join(scratch_dir, "movie_users.parquet"))
    folder = os.path.join(scratch_dir, "published")
    for _ in range(2):
        assert sorted(map(tuple, loads.viewers_external_table(spark, scratch_dir, folder).collect())) == rows
    spark.sql(f"DROP TABLE {loads.MOVIE_DATABASE}.viewers")
    assert os.path.exists(os.path.join(folder, "_SUCCESS"))
    changed = os.path.join(scratch_dir, "changed")
    spark.createDataFrame(rows[1:], schemas.MOVIE_USERS).write.parquet(os.path.join(changed, "movie_users.parquet"))
    for _ in range(2):
        assert sorted(map(tuple, loads.viewers_external_table(spark, changed, folder).collect())) == sorted(rows[1:])
    assert sorted(map(tuple, loads.viewers_external_table(spark, scratch_dir, folder).collect())) == rows


def test_ratings_merged_in_any_order_equal_one_run(spark):
    # made-up ratings: re-ratings, equal times, missing times, one off the scale
    rows = [(1, 1, 3.0, 10), (1, 1, 4.0, 20), (1, 1, 2.0, 20), (1, 2, 5.0, None), (1, 2, 1.0, None), (2, 1, 9.0, 5), (2, 2, 2.5, None),
            (2, 2, 1.5, 1), (3, 1, None, 7)]
    expected = [(1, 1, 4.0, 20), (1, 2, 5.0, None), (2, 2, 1.5, 1)]
    use_database(spark, "merged_ratings")
    for order in (rows, rows[::-1], rows[4:] + rows[:4]):
        for i, part in enumerate((order[:5], order[5:], order[:5])):
            loads.merge_ratings(spark.createDataFrame(part, schemas.RATINGS), "merged_ratings.latest", 2, renew=i == 0)
        assert sorted(map(tuple, spark.table("merged_ratings.latest").collect())) == expected


def test_merge_stopped_before_the_rename_loses_nothing(spark):
    use_database(spark, "merged_ratings")
    table, ratings = "merged_ratings.stopped", [(1, 1, 3.0, 10), (1, 2, 4.0, 10), (2, 1, 5.0, 10)]  # made up
    loads.merge_ratings(spark.createDataFrame(ratings[:2], schemas.RATINGS), table, 2, renew=True)
    spark.sql(f"ALTER TABLE {table} RENAME TO {table}_merged")  # as a merge leaves it that ends after dropping the old table
    loads.merge_ratings(spark.createDataFrame(ratings[2:], schemas.RATINGS), table, 2)
    assert sorted(map(tuple, spark.table(table).collect())) == ratings
