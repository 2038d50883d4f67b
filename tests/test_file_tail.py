"""Following files while they grow; their lines are made up for the test."""

import os
import random

import pytest

from sparkwright.streaming import io
from sparkwright.streaming.file_tail import SCHEMA, tail_files, tail_stream


def lines_of(files):
    found = set()
    for name, data in files.items():
        position = 0
        for line in data.split(b"\n")[:-1]:
            found.add((name, position, line.decode()))
            position += len(line) + 1
    return found


@pytest.mark.parametrize("block", [7, 64 << 20])
def test_every_finished_line_is_loaded_once(spark, scratch_dir, block):
    r, files = random.Random(block), {"a.log": b"", "b.log": b"", "other.txt": b"not a log\n"}
    folder, path, checkpoint = (f"{scratch_dir}/{p}" for p in ("in", "out", "checkpoint"))
    os.makedirs(folder)
    for step in range(4):
        for name in ("a.log", "b.log")[:step + 1]:
            text = "".join(r.choice(["", " tab\t", "é漢🙂", "carriage\r", "x" * 30]) + r.choice(["\n", "\n", "\n\n", ""]) for _ in range(12))
            files[name] += text.encode() + b"unfinished "
        for name, data in files.items():
            with open(f"{folder}/{name}", "wb") as f:
                f.write(data)
        io.finish(io.archive(tail_stream(spark, folder, block=block), path, checkpoint, trigger="100 milliseconds"), "100 milliseconds")
        got = [tuple(g) for g in spark.read.schema(SCHEMA).parquet(path).collect()]
        whole = {n: d[:d.rfind(b"\n") + 1] for n, d in files.items() if n != "other.txt"}
        assert len(got) == len(set(got)) and set(got) == lines_of(whole)


def test_empty_folder(spark, scratch_dir):
    assert tail_files(spark, scratch_dir + "/none-yet", trigger="100 milliseconds").collect() == []
