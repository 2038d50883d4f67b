"""SentencePiece encoding and decoding by a streaming Viterbi search.

The search goes through a text once and keeps, for every place in a window as long as the longest piece, the
last piece of the best path to it. When all paths that are still alive pass through one boundary, the ids
before it are final and are given out, so memory does not grow with the text.

For vocabularies built by pair merging, the best path is the one that merging would have left: a piece may
follow another only if merging their joined text gives just these two. One path then reaches each place.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.llm.common import kept_by_worker, ship, table

ship(__name__)

SPACE = "▁"


class PieceCodec:
    """Ids of texts and texts of ids for a merged-pairs SentencePiece model with byte fallback."""

    def __init__(self, model_path: str, most: int = 1_500_000) -> None:
        import sentencepiece
        model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        size = range(model.get_piece_size())
        self.bytes_ = {int(model.id_to_piece(i)[1:-1], 16): i for i in size if model.is_byte(i)}
        plain = [i for i in size if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        self.ids = {model.id_to_piece(i): i for i in plain}
        self.score = {model.id_to_piece(i): model.get_score(i) for i in plain}
        self.longest = max(map(len, self.ids))
        self.raw = [b""] * len(size)
        for value, i in self.bytes_.items():
            self.raw[i] = bytes([value])
        for piece, i in self.ids.items():
            self.raw[i] = piece.replace(SPACE, " ").encode()
        self.pairs: dict[tuple[str, str], bool] = {}
        self.built: dict[str, tuple[list, list]] = {}
        self.words: dict[str, bytes] = {}
        self.most = most

    def edges(self, piece: str) -> tuple[list, list]:
        """How merging builds a piece, seen from its ends: (part, score it forms at, score it is used up at).

        The first list follows the part at the piece's start, the second the one at its end.
        """
        if (known := self.built.get(piece)) is None:
            parts, since = list(piece), [[piece[0], 0.0], [piece[-1], 0.0]]
            known = ([], [])
            while len(parts) > 1:
                score, i = min((-self.score.get(parts[i] + parts[i + 1], -np.inf), i) for i in range(len(parts) - 1))
                for side, touched in enumerate((i == 0, i == len(parts) - 2)):
                    if touched:
                        known[side].append((*since[side], score))
                        since[side] = [parts[i] + parts[i + 1], score]
                parts[i:i + 2] = [parts[i] + parts[i + 1]]
            for side in (0, 1):
                known[side].append((*since[side], np.inf))
            self.built[piece] = known
        return known

    def follows(self, before: str, piece: str) -> bool:
        """Whether merging keeps the two apart: no part at their border joins over it before it is used up.

        Of merges with equal scores, as all those of spaces have, the one further left comes first.
        """
        key = (before, piece)
        if (known := self.pairs.get(key)) is None:
            if len(self.pairs) > self.most:
                self.pairs.clear()
            known = self.pairs[key] = not any(
                made_a <= used_b and made_b < used_a and (joint := self.score.get(a + b)) is not None
                and -joint < used_a and -joint <= used_b
                for a, made_a, used_a in self.edges(before)[1] for b, made_b, used_b in self.edges(piece)[0])
        return known

    def pieces(self, text: str) -> Iterator[str]:
        """Pieces of a text in order, given out as soon as no later character can change them.

        Where the best paths have not met, they are compared again when twice as many characters wait, so that
        a text of one repeated character takes no more time than others.
        """
        ids, pairs, longest = self.ids, self.pairs, self.longest
        waiting = 4 * longest
        last, done = [""], 0  # for each place from ``done`` on: the piece that ends there on the best path

        def path(end: int) -> list[int]:
            places = [end]
            while places[-1] > done:
                places.append(places[-1] - len(last[places[-1] - done]))
            return places

        for end in range(1, len(text) + 1):
            piece = ""
            for start in range(max(done, end - longest), end):
                piece = text[start:end]
                if piece in ids:
                    before = last[start - done]
                    if not before or (fit := pairs.get((before, piece))) or fit is None and self.follows(before, piece):
                        break
            last.append(piece)
            if end - done >= waiting:
                meet = max(set.intersection(*(set(path(p)) for p in range(end - longest + 1, end + 1))))
                if meet > done:
                    yield from [last[p - done] for p in path(meet)[-2::-1]]
                    last, done = last[meet - done:], meet
                waiting = max(4 * longest, 2 * (end - done))
        yield from [last[p - done] for p in path(len(text))[-2::-1]]

    def word(self, text: str) -> bytes:
        found = array("i")
        for piece in self.pieces(text):
            if (i := self.ids.get(piece)) is not None:
                found.append(i)
            else:
                found.extend(self.bytes_[b] for b in piece.encode())
        return found.tobytes()

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of a text; no piece reaches over the start of a word, so words met before are looked up."""
        if not text:
            return np.zeros(0, dtype=np.int32)
        words, known, joined = (SPACE + text.replace(" ", SPACE)).split(SPACE)[1:], self.words, []
        if "" in words:  # spaces in a row belong to the word after them
            gathered, spaces = [], 0
            for w in words[:-1]:
                spaces += 1
                if w:
                    gathered.append(SPACE * (spaces - 1) + w)
                    spaces = 0
            words = [*gathered, SPACE * spaces + words[-1]]
        for w in words:
            if (ids := known.get(w)) is None:
                if len(known) > self.most:
                    known.clear()
                ids = self.word(SPACE + w)
                if len(w) < 64:
                    known[w] = ids
            joined.append(ids)
        return np.frombuffer(b"".join(joined), dtype="<i4")

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids, without the space put before it; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.raw.__getitem__, ids.tolist())).decode("utf-8", "replace").removeprefix(" ")


def encode(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, ids, round_trip) of every row; ``round_trip`` says whether decoding gives the text back.

    It does unless the text itself has the mark U+2581 that stands for a space. Null and empty texts have no ids.
    """
    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = kept_by_worker(("pieces", model_path), lambda: PieceCodec(model_path))
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                texts = batch.column(1).to_pylist()
                found = [codec.encode(t) for t in texts]
                ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
                ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found)))
                same = [codec.decode(i) == (t or "") for i, t in zip(found, texts, strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0), ids, pa.array(same)], ["doc_id", "ids", "round_trip"])
    return rows.mapInArrow(run, "doc_id bigint, ids array<int>, round_trip boolean")


def decode(encoded: DataFrame, model_path: str) -> DataFrame:
    """(doc_id, text) from (doc_id, ids); null ids give an empty text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(model_path)
        for batch in batches:
            texts = [codec.decode(np.array(ids or [], dtype=np.int32)) for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["doc_id", "text"])
    return encoded.select(F.col("doc_id").cast("bigint").alias("doc_id"), "ids").mapInArrow(run, "doc_id bigint, text string")


def document_pieces(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Piece ids of all documents; the model's folder defaults to TOKENIZER_DIR."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode(table(spark, data_dir, "documents"), path)
