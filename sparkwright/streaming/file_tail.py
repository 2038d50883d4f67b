"""Lines of log files that are still being written, as a stream that reads only what is new.

Spark's own file sources take each file once and whole. This source remembers how far every file has been read, up to
its last finished line, and hands what was added to the tasks in blocks. The positions are kept in the stream's
checkpoint, so a restart goes on where it stopped.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from sparkwright.streaming import io

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # executors need no installed copy of the package

SCHEMA = "file string, position bigint, line string"
#: Bytes read by one task, and at once.
BLOCK, CHUNK = 64 << 20, 4 << 20


def file_system(folder: str) -> tuple[fs.FileSystem, str]:
    """The folder's file system and its path there; executors must be able to reach it."""
    return fs.FileSystem.from_uri(folder) if ":" in folder.split("/")[0] else (fs.LocalFileSystem(), folder)


def finished(source: pa.NativeFile, start: int, size: int) -> int:
    """Where the last finished line between two positions ends; ``start`` if there is none."""
    end = size
    while end > start:
        begin = max(start, end - CHUNK)
        source.seek(begin)
        found = source.read(end - begin).rfind(b"\n")
        if found >= 0:
            return begin + found + 1
        end = begin
    return start


@dataclass
class Block(InputPartition):
    """The lines of a file that begin from ``start`` on and before ``stop``; ``first`` if a line begins at ``start``."""

    file: str
    start: int
    stop: int
    first: bool


class FileTailReader(DataSourceStreamReader):
    def __init__(self, folder: str, suffix: str, block: int) -> None:
        self.folder, self.suffix, self.block = folder, suffix, block
        self.known: dict[str, int] = {}

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        system, path = file_system(self.folder)
        for info in system.get_file_info(fs.FileSelector(path, allow_not_found=True)):
            known = self.known.get(info.base_name, 0)
            if info.is_file and info.base_name.endswith(self.suffix) and info.size > known:
                with system.open_input_file(info.path) as source:
                    self.known[info.base_name] = finished(source, known, info.size)
        return {name: end for name, end in sorted(self.known.items()) if end}

    def partitions(self, start: dict, end: dict) -> list[Block]:
        return [Block(name, at, min(at + self.block, stop), at == start.get(name, 0))
                for name, stop in end.items() for at in range(start.get(name, 0), stop, self.block)]

    def read(self, block: Block) -> Iterator[pa.RecordBatch]:
        system, path = file_system(self.folder)
        with system.open_input_file(f"{path}/{block.file}") as source:
            position, rest = block.start, b""
            if not block.first:  # the line that reaches into the block belongs to the one before
                position -= 1
                source.seek(position)
                while (found := (part := source.read(CHUNK)).find(b"\n")) < 0 and part:
                    position += len(part)
                position += found + 1
            source.seek(position)
            while position < block.stop:
                part = source.read(CHUNK)
                *lines, rest = (rest + part).split(b"\n")
                places = []
                for line in lines:
                    if position >= block.stop:
                        break
                    places.append(position)
                    position += len(line) + 1
                texts = [line.decode("utf-8", "replace") for line in lines[:len(places)]]
                yield pa.RecordBatch.from_arrays([pa.array([block.file] * len(places)), pa.array(places, pa.int64()), pa.array(texts, pa.string())],
                                                 ["file", "position", "line"])
                if not part:
                    break


class FileTail(DataSource):
    """Options: ``path``, the folder; ``suffix`` of the files to follow; ``block``, the most bytes for a task."""

    @classmethod
    def name(cls) -> str:
        return "file_tail"

    def schema(self) -> str:
        return SCHEMA

    def streamReader(self, schema: StructType) -> FileTailReader:
        return FileTailReader(self.options["path"].rstrip("/"), self.options.get("suffix", ""), int(self.options.get("block", BLOCK)))


def tail_stream(spark: SparkSession, folder: str, suffix: str = ".log", block: int = BLOCK) -> DataFrame:
    """Finished lines of the files in ``folder`` as a stream: file, position (bytes before the line), line.

    Files must only grow. Only a line feed ends a line; bytes that are not UTF-8 are replaced.
    """
    spark.dataSource.register(FileTail)
    return spark.readStream.format("file_tail").option("suffix", suffix).option("block", block).load(folder)


def tail_files(spark: SparkSession, folder: str, path: str | None = None, checkpoint: str | None = None,
               trigger: str | None = io.BATCH_INTERVAL, keep_running: bool = False) -> DataFrame:
    """Load every finished line of the folder's log files once, and return all lines loaded so far.

    Give the folders of an earlier run to resume it; with ``keep_running`` it follows the files until it is stopped.
    """
    path, checkpoint = io.places(spark, "file_tail", path, checkpoint)
    io.finish(io.archive(tail_stream(spark, folder), path, checkpoint, trigger=trigger), trigger, keep_running)
    return spark.read.schema(SCHEMA).parquet(path)
