"""Log records: parsing rules, repeated deliveries over several micro-batches, and restart."""

import datetime as dt
import os

from sparkwright.streaming import records

TS = dt.datetime(2026, 3, 2)
# Made-up log lines for the test: seq, line, and the record's fields or the reason why there is none.
LINES = [
    (1, "2026-03-02 01:02:03,004 INFO [db] up  again \t", ("INFO", "db", "up  again \t")),
    (2, " 2026-03-02\t01:02:03,004  [ERROR] [a]", ("[ERROR]", "a", None)),
    (3, "2026-03-02 01:02:03,004 WARN [web] trace\n  at x", ("WARN", "web", "trace\n  at x")),
    (4, "2026-02-30 01:02:03,004 INFO [db] no such day", "no valid date and time"),
    (5, "2026-03-02 25:02:03,004 INFO [db] no such hour", "no valid date and time"),
    (6, "2026-03-02 01:02:03,004 INFO [] empty", "no component"),
    (7, "2026-03-02 01:02:03,004 INFO", "no component"),
    (8, "", "no valid date and time"),
    (9, None, "no valid date and time"),
]


def write_lines(spark, folder, lines):
    rows = spark.createDataFrame([(seq, TS, line) for seq, line, _ in lines], "seq bigint, ts timestamp, line string")
    rows.repartition(1).write.mode("append").parquet(folder)


def test_records_over_a_restart(spark, scratch_dir):
    data, out, checkpoint = (os.path.join(scratch_dir, name) for name in ("data", "out", "checkpoint"))
    write_lines(spark, f"{data}/log_lines.parquet", LINES[:5] + LINES[:1])
    records.log_records(spark, data, out, checkpoint, trigger=None)
    write_lines(spark, f"{data}/log_lines.parquet", LINES[3:] + LINES[:2])
    got = records.log_records(spark, data, out, checkpoint, trigger=None).collect()
    assert sorted((r.seq, (r.level, r.component, r.message)) for r in got) == [(seq, want) for seq, _, want in LINES[:3]]
    assert {(r.ts, r.logged_at) for r in got} == {(TS, dt.datetime(2026, 3, 2, 1, 2, 3, 4000))}
    aside = records.quarantine(spark, out).collect()
    assert sorted((r.seq, r.reason) for r in aside) == [(seq, reason) for seq, _, reason in LINES[3:]]
