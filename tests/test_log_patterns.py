"""Message patterns: field rules on made-up messages, and repeated lines."""

import datetime as dt

from pyspark.sql import functions as F

from sparkwright.plans.log_patterns import message_pattern, pattern_summary

# Made-up messages for the test, with their patterns.
MESSAGES = {
    "job 17 done": "job * done",
    "  job\t18   done ": "job * done",
    "failed | at a.b:3 | at c": "failed",
    "| at a.b:3": "",
    "a|b stays": "a|b stays",
    "Line\nbreak x9": "Line\nbreak *",
    "٣ only 0 to 9 are digits": "٣ only * to * are digits",
}


def test_patterns_of_odd_messages(spark):
    rows = spark.createDataFrame(list(MESSAGES.items()), "message string, want string")
    assert [r.want for r in rows.where(message_pattern(F.col("message")) != F.col("want")).collect()] == []


def test_summary_counts_records_and_components(spark):
    at = dt.datetime(2026, 3, 2)
    rows = [(i, at + dt.timedelta(seconds=i), "ab"[i % 2], f"job {i} done") for i in range(5, 9)] + [(1, at, "c", None)]
    got = pattern_summary(spark.createDataFrame(rows, "seq bigint, ts timestamp, component string, message string")).collect()
    assert [tuple(r) for r in got] == [("job * done", 4, 2, rows[0][1], rows[3][1], 5, "job 5 done")]
