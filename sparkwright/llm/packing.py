"""Best-fit packing of tokenized documents into sequences of fixed size.

How documents can share sequences depends on their lengths alone, so the packing is planned on the length
histogram, which has at most ``size`` entries however many documents there are. The plan is a configuration
linear program: a configuration is a set of lengths that fits a sequence, and the program uses as few
sequences as cover all lengths. Multiplicative weights solve it: lengths not yet covered weigh more, and a
knapsack dynamic program finds the configuration of greatest weight. Whole uses of configurations are
kept, and what rounding leaves over is packed by best fit. Pieces of equal length are interchangeable; each
finds its place from its number among them.
"""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import filterfalse

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkwright.llm.common import kept_by_worker, saved, ship, table

ship(__name__)

SIZE = 1024
END_ID = 2
#: Words whose ids each Python worker remembers; a million of them take about 200 MB.
KNOWN_WORDS = 1_500_000
#: Steps of the linear program; more bring it closer to its optimum.
ROUNDS = 300
ODD_SPACES = re.compile(r" (?=\s|$)")


class WordEncoder:
    """Token ids of texts as little-endian 32-bit bytes, remembering the ids of words met before.

    Byte-level splitting never joins a word to the one before a space, so ids of " word" are the same in
    any text. Texts with unusual white space or with special tokens are encoded whole.
    """

    def __init__(self, path: str, most: int = KNOWN_WORDS) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer, self.known, self.most = Tokenizer.from_file(path), {}, most
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self.tokenizer.get_vocab()
        self.n_bytes = np.zeros(max(vocabulary.values()) + 1, dtype=np.int64)
        self.n_bytes[list(vocabulary.values())] = list(map(len, vocabulary))  # one character stands for one byte

    def raw(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, dtype="<u4").tobytes() for e in found]

    def look_up(self, words: list[str]) -> Iterator[bytes]:
        """Ids of each word with a space before it; many words are encoded as one text and told apart by their bytes."""
        groups = [[" " + w for w in words[i:i + 1_000]] for i in range(0, len(words), 1_000)]
        for group, ids in zip(groups, self.raw(["".join(g) for g in groups]), strict=True):
            reached = np.cumsum(self.n_bytes[np.frombuffer(ids, dtype="<u4")])
            ends = 4 * (np.searchsorted(reached, np.cumsum([len(w.encode()) for w in group])) + 1)
            yield from (ids[a:b] for a, b in zip([0, *ends.tolist()], ends.tolist(), strict=False))

    def __call__(self, texts: list[str]) -> list[bytes]:
        parts = [(t, "", "") if ODD_SPACES.search(t) or any(s in t for s in self.special) else t.partition(" ") for t in texts]
        firsts, words = self.raw([p[0] for p in parts]), [p[2].split(" ") if p[1] else [] for p in parts]
        if len(self.known) > self.most:
            self.known.clear()
        new = list(filterfalse(self.known.__contains__, set().union(*words)))
        self.known.update(zip(new, self.look_up(new), strict=True))
        return [first + b"".join(map(self.known.__getitem__, w)) for w, first in zip(words, firsts, strict=True)]


def tokenized_pieces(docs: DataFrame, tokenizer_path: str, size: int = SIZE, end_id: int = END_ID,
                     known_words: int = KNOWN_WORDS) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32, part, nth): documents cut to at most ``size`` ids.

    Every document ends with ``end_id``. Longer ones are cut into pieces of ``size`` ids, the first being the
    shorter one. ``nth`` numbers the pieces of equal length within the task that made them, ``part``.
    """
    end = np.array([end_id], dtype="<u4").tobytes()
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "nth"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = kept_by_worker(("words", tokenizer_path, known_words), lambda: WordEncoder(tokenizer_path, known_words))
        met, part = Counter(), TaskContext.get().partitionId()
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch, out = whole.slice(at, 500), []
                texts = [t or "" for t in batch.column(1).to_pylist()]
                for doc_id, ids in zip(batch.column(0).to_pylist(), encode(texts), strict=True):
                    ids += end
                    n = len(ids) // 4
                    cuts = [0, *range(n % size or size, n + 1, size)] if n > size else [0, n]
                    for piece, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
                        out.append((doc_id, piece, a, b - a, zlib.crc32(ids[4 * a:4 * b]), met[b - a]))
                        met[b - a] += 1
                cols = [pa.array(c, pa.int64()) for c in zip(*out, strict=True)]
                yield pa.RecordBatch.from_arrays([*cols, pa.array([part] * len(out), pa.int64())], [*names, "part"])

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, ", ".join(f"{n} bigint" for n in [*names, "part"]))


def heaviest_configuration(lengths: np.ndarray, values: np.ndarray, size: int) -> Counter:
    """Lengths, repeats allowed, of greatest total value that fit ``size`` together."""
    best, choice = np.zeros(size + 1), np.full(size + 1, -1)
    order = np.argsort(lengths)
    sizes, worth = lengths[order], values[order]
    fits = np.searchsorted(sizes, np.arange(size + 1), side="right")
    for room in range(1, size + 1):
        best[room] = best[room - 1]
        if n := fits[room]:
            gain = best[room - sizes[:n]] + worth[:n]
            if gain[k := int(gain.argmax())] > best[room] + 1e-15:
                best[room], choice[room] = gain[k], k
    out, room = Counter(), size
    while room > 0:
        if choice[room] < 0:
            room -= 1
        else:
            out[int(sizes[choice[room]])] += 1
            room -= int(sizes[choice[room]])
    return out


def fractional_plan(need: dict[int, int], size: int, rounds: int = ROUNDS) -> list[tuple[Counter, float]]:
    """Configurations with how often to use each, near the optimum of the linear program."""
    lengths = np.array(sorted(need))
    amount = np.array([need[n] for n in lengths.tolist()], dtype=float)
    place = {n: i for i, n in enumerate(lengths.tolist())}
    covered, uses = np.zeros(len(lengths)), {}
    for _ in range(rounds):
        weight = np.exp(-8 * (covered - covered.min()))
        # Worth per token follows the length, raised where a length lags behind the others.
        config = heaviest_configuration(lengths, lengths * (1 + weight), size)
        at = [place[n] for n in config]
        times = np.array([config[n] for n in config], dtype=float)
        step = (amount[at] / times).min() / 8
        covered[at] += step * times / amount[at]
        key = tuple(sorted(config.items()))
        uses[key] = uses.get(key, 0.0) + step
    return [(Counter(dict(key)), x / max(1.0, covered.max())) for key, x in uses.items()]


def packing_plan(need: dict[int, int], size: int = SIZE) -> list[tuple[Counter, int]]:
    """Configurations and how many sequences use each; together they hold exactly the lengths in ``need``."""
    left = Counter({n: c for n, c in need.items() if c})
    plan = [(Counter({size: 1}), left.pop(size))] if size in left else []

    def take(config: Counter, most: float) -> None:
        times = int(min(most, *(left[n] // k for n, k in config.items())))
        if times > 0:
            plan.append((config, times))
            for n, k in config.items():
                left[n] -= k * times
                if not left[n]:
                    del left[n]

    if left:
        for config, times in sorted(fractional_plan(dict(left), size), key=lambda c: -c[1]):
            take(config, times)
    while left:  # best fit: the longest piece, then again and again the longest that still fits
        config, room = Counter(), size
        for n in sorted(left, reverse=True):
            while n <= room and config[n] < left[n]:
                config[n] += 1
                room -= n
        take(+config, float("inf"))
    return plan


def places(plan: list[tuple[Counter, int]]) -> np.ndarray:
    """Plan by length: rows (length, first number, first sequence, per sequence, offset), sorted."""
    rows, met, first = [], Counter(), 0
    for config, times in plan:
        offset = 0
        for n in sorted(config, reverse=True):
            rows.append((n, met[n], first, config[n], offset))
            met[n] += config[n] * times
            offset += n * config[n]
        first += times
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)


def pack(docs: DataFrame, tokenizer_path: str, size: int = SIZE, end_id: int = END_ID, known_words: int = KNOWN_WORDS) -> DataFrame:
    """Place every document: (doc_id, piece, start, length, ids_crc32, sequence_id, offset), one row per piece.

    A null text counts as empty, and an empty one still has its end id. Repeated rows are packed each.
    Fewer ``known_words`` save memory and take more time.
    """
    pieces = saved(tokenized_pieces(docs, tokenizer_path, size, end_id, known_words), "token-pieces")
    counts = saved(pieces.groupBy("part", "length").count(), "length-counts")
    plan = places(packing_plan({r[0]: r[1] for r in counts.groupBy("length").agg(F.sum("count")).collect()}, size))
    before = F.sum("count").over(Window.partitionBy("length").orderBy("part")) - F.col("count")
    numbered = pieces.join(counts.select("part", "length", before.alias("before")), ["part", "length"])
    names = ["doc_id", "piece", "start", "length", "ids_crc32"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = plan[:, 0] << 48 | plan[:, 1]
        for batch in batches:
            length, number = batch.column(3).to_numpy(), batch.column(5).to_numpy()
            row = plan[np.searchsorted(keys, length << 48 | number, side="right") - 1]
            sequence, nth = np.divmod(number - row[:, 1], np.maximum(row[:, 3], 1))
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(row[:, 2] + sequence), pa.array(row[:, 4] + nth * length)],
                                             [*names, "sequence_id", "offset"])

    return numbered.select(*names, (F.col("before") + F.col("nth")).alias("number")).mapInArrow(
        run, ", ".join(f"{n} bigint" for n in [*names, "sequence_id", "offset"]))


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents into sequences of 1024 tokens; the tokenizer's folder defaults to TOKENIZER_DIR."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack(table(spark, data_dir, "documents"), path)
