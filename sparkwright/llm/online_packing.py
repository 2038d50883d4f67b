"""Packing of tokenized documents into sequences while they stream by, with bounded memory.

Each task keeps a fixed number of sequences open. A document goes where it fits best, that is where it leaves the
least room. If it fits nowhere, the fullest sequence is closed: it takes as much of the document as it has room
for, and the rest of the document is placed anew. What is open when a task ends is merged, group after group of
tasks, so sequences have no padding and few documents are cut. The very last tokens are split at powers
of two, which need no padding either.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.llm.common import kept_by_worker, saved, ship, table

ship(__name__)

SIZE, END_ID = 4096, 2
#: Sequences that a task keeps open, and tasks whose open sequences are merged together.
OPEN, MERGED = 32, 64
COLUMNS = {"doc_id": pa.int64(), "start": pa.int64(), "length": pa.int64(), "ids_crc32": pa.int64(), "doc_tokens": pa.int64(),
           "sequence_id": pa.int64(), "offset": pa.int64(), "part": pa.int64(), "ids": pa.binary()}
SCHEMA = ", ".join(f"{n} {'binary' if n == 'ids' else 'bigint'}" for n in COLUMNS)


class WordIds:
    """Token ids of texts as little-endian 32-bit bytes; the ids of words met before are remembered.

    For tokenizers that drop white space: there, a text's ids are those of its words one after the other. Only
    spaces and line feeds are taken to part words; other white space is left to the tokenizer.
    """

    def __init__(self, path: str, most_bytes: int = 64 << 20) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer, self.known, self.held, self.most = Tokenizer.from_file(path), {}, 0, most_bytes

    def __call__(self, texts: list[str]) -> list[bytes]:
        words = [t.replace("\n", " ").split(" ") for t in texts]
        if self.held > self.most:
            self.known, self.held = {}, 0
        new = [w for w in set().union(*words) if w not in self.known]
        for word, found in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False), strict=True):
            self.known[word] = ids = np.array(found.ids, dtype="<u4").tobytes()
            self.held += len(word) + len(ids)
        return [b"".join(map(self.known.__getitem__, w)) for w in words]


class OpenSequences:
    """At most ``most`` open sequences of ``size`` tokens; ``closed`` has the rows of those that are full."""

    def __init__(self, size: int, most: int, first_id: int) -> None:
        self.size, self.most, self.next_id = size, most, first_id
        self.room, self.pieces, self.closed = [], [], []

    def close(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, start, ids, doc_tokens in pieces:
            self.closed.append((doc_id, start, len(ids) // 4, zlib.crc32(ids), doc_tokens, self.next_id, offset, None, None))
            offset += len(ids) // 4
        self.next_id += 1

    def add(self, doc_id: int | None, start: int, ids: bytes, doc_tokens: int) -> None:
        while ids:
            n = len(ids) // 4
            best = min((r, i) for i, r in enumerate([*self.room, self.size]) if r >= min(n, self.size))[1]
            if best == len(self.room):
                if n < self.size and best == self.most:  # it fits nowhere: fill the fullest
                    best = self.room.index(min(self.room))
                else:
                    self.room.append(self.size)
                    self.pieces.append([])
            taken = min(n, self.room[best])
            self.pieces[best].append((doc_id, start, ids[:4 * taken], doc_tokens))
            self.room[best] -= taken
            ids, start = ids[4 * taken:], start + taken
            if not self.room[best]:
                self.close(self.pieces.pop(best))
                self.room.pop(best)

    def left(self, part: int) -> list[tuple]:
        """Rows of what is still open, with the ids."""
        return [(doc_id, start, len(ids) // 4, 0, n, None, None, part, ids) for pieces in self.pieces for doc_id, start, ids, n in pieces]

    def finish(self) -> None:
        """Close everything: full sequences first, the last tokens in sequences of falling powers of two."""
        rest = [piece for pieces in self.pieces for piece in pieces]
        tokens = sum(len(ids) // 4 for _, _, ids, _ in rest)
        sizes = [self.size] * (tokens // self.size) + [1 << b for b in reversed(range(self.size.bit_length())) if tokens % self.size >> b & 1]
        self.room, self.pieces = [], []
        for size in sizes:
            pieces = []
            while size:
                doc_id, start, ids, n = rest.pop(0)
                taken = min(size, len(ids) // 4)
                pieces.append((doc_id, start, ids[:4 * taken], n))
                if len(ids) > 4 * taken:
                    rest.insert(0, (doc_id, start + taken, ids[4 * taken:], n))
                size -= taken
            self.close(pieces)


def batch_of(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[]] * len(COLUMNS)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, COLUMNS.values(), strict=True)], list(COLUMNS))


def pack_online(docs: DataFrame, tokenizer_path: str, size: int = SIZE, end_id: int = END_ID, most_open: int = OPEN) -> DataFrame:
    """Place every document: doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset, one row for each piece.

    A document is its text's ids and ``end_id``; a null text counts as empty. Repeated rows are packed each, null
    ids stay null. No sequence has padding: all have ``size`` tokens, but for the last ones, which have powers of two.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = kept_by_worker(("word ids", tokenizer_path), lambda: WordIds(tokenizer_path))
        part = TaskContext.get().partitionId()
        windows = OpenSequences(size, most_open, part << 32)
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                ids, texts = (c.to_pylist() for c in whole.slice(at, 500).columns)
                for doc_id, tokens in zip(ids, encode([t or "" for t in texts]), strict=True):
                    windows.add(doc_id, 0, tokens + end, len(tokens) // 4 + 1)
                yield batch_of(windows.closed)
                windows.closed.clear()
        yield batch_of(windows.left(part))

    def merge(level: int, last: bool):
        def run(key: tuple, rows: pa.Table) -> pa.Table:
            part = key[0].as_py()
            windows = OpenSequences(size, most_open, level << 56 | part << 24)
            for r in sorted(rows.to_pylist(), key=lambda r: -r["length"]):
                windows.add(r["doc_id"], r["start"], r["ids"], r["doc_tokens"])
            if last:
                windows.finish()
            return pa.Table.from_batches([batch_of(windows.closed + windows.left(part))])
        return run

    rows = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    pieces = saved(rows.mapInArrow(stream, SCHEMA), "online-pieces")
    done, level, last_part = [pieces], 0, pieces.agg(F.max("part")).first()[0]
    while last_part is not None:
        last_part, level = last_part // MERGED, level + 1
        groups = done[-1].where("ids is not null").groupBy(F.floor(F.col("part") / MERGED).alias("merged_part"))
        done.append(saved(groups.applyInArrow(merge(level, last_part == 0), SCHEMA), "merged-pieces"))
        last_part = last_part or None
    names = [c for c in COLUMNS if c not in ("part", "ids")]
    placed = done[0]
    for more in done[1:]:
        placed = placed.unionByName(more)
    return placed.where("sequence_id is not null").select(*names)


def streamed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents into sequences of 4096 tokens; the tokenizer's folder defaults to TOKENIZER_DIR."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_online(table(spark, data_dir, "documents"), path)
