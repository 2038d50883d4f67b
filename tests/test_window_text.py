"""Window texts cut into pieces, on log lines made up for the test."""

import datetime as dt
import random

import pytest

from sparkwright.streaming.window_text import window_texts

START = dt.datetime(2026, 3, 2)


@pytest.mark.parametrize("piece_length", [1, 7, 10_000])
def test_pieces_make_up_the_windows(spark, piece_length):
    r = random.Random(piece_length)
    lines = [(i, START + dt.timedelta(seconds=r.choice([0, 1, 1, 5, 9]), microseconds=i % 3), r.choice(["", "漢🙂", "a line", "x" * 40])) for i in range(60)]
    lines += [lines[5], lines[5], (99, START + dt.timedelta(seconds=100), "")]
    windows = {}
    for seq, ts, line in sorted(lines, key=lambda x: (x[1], x[0])):
        pane = int((ts - START).total_seconds()) // 2 * 2
        for start in range(pane - 8, pane + 2, 2):
            windows[start] = windows.get(start, "") + line
    expected = {(s, i // piece_length + 1): t[i:i + piece_length] for s, t in windows.items() for i in range(0, max(len(t), 1), piece_length)}
    rows = spark.createDataFrame(lines, "seq bigint, ts timestamp, line string").repartition(5)
    first = rows.selectExpr("unix_seconds(min(ts))").first()[0]
    got = window_texts(rows, piece_length).selectExpr(f"unix_seconds(window_start) - {first} as s", "piece", "text").collect()
    assert {(g.s, g.piece): g.text for g in got} == expected and len(got) == len(expected)
