"""Outages while the log stream runs: timers, state that expires, late lines and a restart. Lines are made up for the test."""

import datetime as dt
import time

from sparkwright.streaming import io
from sparkwright.streaming.outages import ERRORS, error_lines, outages, report_outages

START = dt.datetime(2026, 3, 2)


def add(spark, folder, *lines):
    rows = [(seq, START + dt.timedelta(seconds=s), f"2026-03-02 00:00:00,000 ERROR [{c}] line {seq}") for seq, s, c in lines]
    spark.createDataFrame(rows, "seq bigint, ts timestamp, line string").coalesce(1).write.mode("append").parquet(folder)


def wait_for(found, seconds=90):
    end = time.time() + seconds
    while time.time() < end:
        if found():
            return True
        time.sleep(0.5)
    return False


def test_outages_are_reported_when_over_and_again_when_changed(spark, scratch_dir):
    source, archive, reports, checkpoint = (f"{scratch_dir}/{p}" for p in ("in", "archive", "reports", "checkpoint"))

    def take_in():
        io.run(io.archive(error_lines(io.folder_stream(spark, source, "log_lines")), archive, f"{checkpoint}-archive", trigger=None))

    def reported():
        try:
            return sorted((r.batch_id, r.component, r.first_seq, r.error_lines) for r in spark.read.parquet(reports).collect())
        except Exception:  # the first report has not been written
            return []

    def following():
        return report_outages(spark, archive, reports, checkpoint, "2 seconds", "1 second")

    add(spark, source, (1, 0, "db"), (2, 1, "db"), (2, 1, "db"), (3, 10, "db"), (4, 0, "web"))
    take_in()
    query = following()
    try:
        # The last outage of each component has no line after it: a timer reports it, and the state is empty.
        assert wait_for(lambda: {r[1:] for r in reported()} == {("db", 1, 2), ("db", 3, 1), ("web", 4, 1)})
        assert wait_for(lambda: query.lastProgress and query.lastProgress["stateOperators"][0]["numRowsTotal"] == 0)
    finally:
        query.stop()
    before = reported()
    add(spark, source, (5, 3, "db"), (6, 5, "db"), (7, 7, "db"), (8, 8.5, "db"))  # late lines that join two outages
    take_in()
    query = following()
    try:
        assert wait_for(lambda: len(reported()) > len(before))
    finally:
        query.stop()
    new = [r for r in reported() if r not in before]
    assert {r[1:] for r in new} == {("db", 1, 7)} and all(r[0] > before[-1][0] for r in new)
    final = {(r.component, r.first_seq, r.error_lines) for r in outages(spark.read.schema(ERRORS).parquet(archive), "2 seconds").collect()}
    assert final == {("db", 1, 7), ("web", 4, 1)}
