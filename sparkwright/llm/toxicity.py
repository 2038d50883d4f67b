"""Toxicity scores from a subsequence string-kernel support vector machine.

The kernel compares two words by the letter triples they share in order, gaps allowed and each
further letter a triple spans costing a factor ``DECAY``; so "idxiot" and "i.d.i.o.t" still resemble
"idiot". Nyström landmarks, a bounded set of training words, turn the kernel into a few hundred
features, on which a linear machine with squared hinge loss is trained. Its weights fold back into one
table over triples, so that scoring a word costs the same whatever the number of landmarks.

Only documents carry labels, so each of their sentences inherits the label, and the words that mark
toxic sentences are found by how much more often than expected they occur there; the machine then
learns from those and from clean words, taking up in every round the clean words it rates worst.
A document scores as its worst word, put on a 0 to 1 scale by logistic calibration.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations, islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.llm.common import saved, ship, table

ship(__name__)

DECAY = 0.6
#: A word is its letters and a mark for its end; it counts by each of its stretches of so many characters.
SHORTEST, LONGEST, END = 4, 9, "$"
TABLE_BITS = 22
#: Bounds on what is fitted on the driver: labelled documents of each class, landmarks, clean words to
#: start from, and words of each kind, the commonest, among which it looks for more.
TOXIC_DOCS, CLEAN_DOCS, LANDMARKS, CLEAN_WORDS, WORD_POOL = 1_500, 6_000, 600, 3_000, 40_000
#: How many stretches are scored at once.
STRETCHES = 20_000
#: Score from which a document counts as toxic.
THRESHOLD = 0.3

SPELLED_OUT = re.compile(r"(?<!\S)\w(?:\s\w){3,}(?!\w)")
NOT_LETTERS = re.compile(r"[\W\d_]+")
TRIPLES = [sorted(t) for t in combinations(range(LONGEST + 1), 3)]


def tokens(text: str) -> set[str]:
    """Distinct lower-case tokens of a text, with runs of single letters ("i d i o t") also put together."""
    low = text.lower()
    found = set(low.split())
    found.update("".join(m.split()) for m in SPELLED_OUT.findall(low))
    return found


def plain(token: str) -> str:
    """The word in a token: only its letters, and the end mark."""
    return NOT_LETTERS.sub("", token) + END


def stretches(word: str) -> list[str]:
    """A word's beginning after a start mark and, of a longer word, every further stretch after the letter before it."""
    return ["^" + word[:LONGEST], *(word[i:i + LONGEST + 1] for i in range(len(word) - LONGEST))]


def letters(parts: list[str]) -> np.ndarray:
    """Code points of stretches: what stands before them, then their characters, zero where they end."""
    row = "".join(p.ljust(LONGEST + 1, "\0") for p in parts)
    return np.frombuffer(row.encode("utf-32-le", "surrogatepass"), "<u4").reshape(-1, LONGEST + 1).astype(np.int64)


def triples(chars: np.ndarray) -> Iterator[tuple[int, np.ndarray, float]]:
    """For every triple of places: its last place, the table slot of its letters, its weight."""
    for i, j, k in TRIPLES:
        slot = (chars[:, i] * 1_000_003 + chars[:, j]) * 998_244_353 + chars[:, k]
        yield k, (slot ^ slot >> 29) & ((1 << TABLE_BITS) - 1), DECAY ** (k - i - 2)


def norms() -> np.ndarray:
    """Kernel norm of a word's first n letters, by n."""
    return np.array([max(1e-9, sum(DECAY ** (2 * (k - i - 2)) for i, _, k in TRIPLES if k <= n)) ** 0.5
                     for n in range(LONGEST + 1)])


def stretch_margins(parts: list[str], weights: np.ndarray, bias: float, whole: bool = False) -> np.ndarray:
    """Decision value of each stretch: the highest of its beginnings, or that of the stretch as a whole."""
    chars = letters(parts)
    sizes = (chars[:, 1:] != 0).sum(axis=1)
    sums = np.zeros((len(parts), LONGEST + 1))
    for k, slots, weight in triples(chars):
        sums[:, k] += weight * weights[slots]
    values = np.cumsum(sums, axis=1) / norms() + bias
    if whole:
        return values[np.arange(len(parts)), sizes]
    length = np.arange(LONGEST + 1)
    usable = (length <= sizes[:, None]) & (length >= np.minimum(SHORTEST, sizes)[:, None])
    return np.where(usable, values, -np.inf).max(axis=1)


def word_margins(words: Iterable[str], weights: np.ndarray, bias: float) -> Iterator[float]:
    """Decision value of each word: the highest of its stretches. Memory is bounded, however long a word is."""
    parts = ((n, part) for n, word in enumerate(words) for part in stretches(word))
    at, best = 0, -np.inf
    while some := list(islice(parts, STRETCHES)):
        for (n, _), value in zip(some, stretch_margins([p for _, p in some], weights, bias).tolist(), strict=True):
            if n != at:
                yield best
                at, best = n, value
            elif value > best:
                best = value
    if best > -np.inf:
        yield best


def features(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Slots and weights of each whole word's triples; words x triples, weight zero past the word's end."""
    chars = letters(["^" + w for w in words])
    sizes = (chars[:, 1:] != 0).sum(axis=1)
    parts = [(slots, np.where(k <= sizes, weight, 0.0) / norms()[sizes]) for k, slots, weight in triples(chars)]
    return np.stack([p[0] for p in parts], axis=1), np.stack([p[1] for p in parts], axis=1)


def kernel(words: list[str], landmarks: list[str]) -> np.ndarray:
    slots, weights = features(words)
    out = np.empty((len(words), len(landmarks)))
    row = np.zeros(1 << TABLE_BITS)
    for j, (s, w) in enumerate(zip(*features(landmarks), strict=True)):
        np.add.at(row, s, w)
        out[:, j] = (row[slots] * weights).sum(axis=1)
        row[s] = 0
    return out


def train_machine(toxic: list[str], clean: list[str], strength: float = 3.0) -> tuple[np.ndarray, float]:
    """Table of triple weights and bias of a machine that tells the two lists of words apart.

    Both lists start with the words that matter most; the landmarks are taken from there.
    """
    landmarks = toxic[:LANDMARKS // 3] + clean[:LANDMARKS - LANDMARKS // 3]
    values, vectors = np.linalg.eigh(kernel(landmarks, landmarks))
    good = values > 1e-3 * values.max()
    nystroem = vectors[:, good] / np.sqrt(values[good])
    x = np.hstack([kernel(toxic + clean, landmarks) @ nystroem, np.ones((len(toxic) + len(clean), 1))])
    y = np.r_[np.ones(len(toxic)), -np.ones(len(clean))]
    cost = strength * np.where(y > 0, len(clean) / max(1, len(toxic)), 1.0).clip(1, 5)
    w, ridge = np.zeros(x.shape[1]), np.eye(x.shape[1])
    ridge[-1, -1] = 1e-3

    def loss(w: np.ndarray) -> float:
        return float(w @ ridge @ w + (cost * np.maximum(0, 1 - y * (x @ w)) ** 2).sum())

    for _ in range(25):  # Newton steps on the squared hinge loss, shortened where they would overshoot
        near = y * (x @ w) < 1
        a = x[near] * cost[near, None]
        move = np.linalg.solve(ridge + a.T @ x[near], a.T @ y[near]) - w
        before, size = loss(w), 1.0
        while size > 1e-3 and loss(w + size * move) > before:
            size /= 2
        w = w + size * move
        if before - loss(w) < 1e-5 * before:
            break
    table_ = np.zeros(1 << TABLE_BITS)
    slots, weights = features(landmarks)
    np.add.at(table_, slots, weights * (nystroem @ w[:-1])[:, None])
    return table_.astype(np.float32), float(w[-1])


@dataclass
class ToxicityModel:
    """Weights over letter triples with the calibration of a document's highest margin."""

    weights: np.ndarray
    bias: float
    slope: float
    offset: float

    def scorer(self) -> Callable[[list[str | None]], np.ndarray]:
        """A function from texts to scores; it remembers the words that it has met."""
        weights, bias, slope, offset = self.weights, self.bias, self.slope, self.offset
        known: dict[str, float] = {}

        def score(texts: list[str | None]) -> np.ndarray:
            sets = [tokens(t or "") for t in texts]
            new = list(set().union(*sets) - known.keys())
            if len(known) > 400_000:
                known.clear()
                new = list(set().union(*sets))
            known.update(zip(new, word_margins(map(plain, new), weights, bias), strict=True))
            worst = np.array([max(map(known.__getitem__, s), default=bias) for s in sets])
            return 1 / (1 + np.exp(-np.clip(slope * worst + offset, -50, 50)))
        return score


def labelled_sentences(docs: DataFrame) -> DataFrame:
    """Distinct sentences of labelled documents; one that occurs in a clean document is clean.

    Copies of a document thus count once, and do not make all its words look toxic.
    """
    sentence = F.explode(F.split(F.lower("text"), r"(?<=[.!?\n])\s|\n"))
    return docs.select("toxic", sentence.alias("sentence")).groupBy("sentence").agg(F.min("toxic").alias("toxic"))


def labelled_words(sentences: DataFrame) -> tuple[pd.DataFrame, int]:
    """Beginnings of words: word, toxic, clean (numbers of sentences of each kind that have it); and how many there are.

    Returned are the ``WORD_POOL`` commonest of those mostly in toxic sentences, and as many of the others.
    """
    begun = F.explode(F.array_distinct(F.flatten(F.transform(F.array_distinct(F.split("sentence", r"\s+")), lambda token: F.transform(
        F.sequence(F.lit(SHORTEST), F.lit(LONGEST)),
        lambda n: F.substring(F.concat(F.regexp_replace(token, r"[^\p{L}]+", ""), F.lit(END)), F.lit(1), n))))))
    counts = sentences.select("toxic", begun.alias("word")).groupBy("word").agg(
        F.count_if(F.col("toxic") == 1).alias("toxic"), F.count_if(F.col("toxic") == 0).alias("clean"))
    counts = saved(counts.where("toxic + clean > 1"), "labelled-words")
    toxic = counts.where("toxic > clean").orderBy(F.desc("toxic"), "word").limit(WORD_POOL)
    clean = counts.where("toxic <= clean").orderBy(F.desc("clean"), "word").limit(WORD_POOL)
    return toxic.union(clean).toPandas().sort_values("word"), counts.count()


def fit(docs: DataFrame, labels: DataFrame, usable: Column | None = None) -> ToxicityModel:
    """Learn from labelled documents: ``docs`` has doc_id and text, ``labels`` doc_id and toxic (0 or 1).

    ``usable`` (over doc_id) says which labels may be learned from. At most ``TOXIC_DOCS`` and
    ``CLEAN_DOCS`` documents of either class are used, chosen by a hash of their id. With labels of one
    class only, or none, every document gets the same low score.
    """
    known = labels.where("toxic in (0, 1) and doc_id is not null").where(F.lit(True) if usable is None else usable)
    known = known.groupBy("doc_id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"))
    some = known.where("toxic = 1").limit(TOXIC_DOCS).union(known.where("toxic = 0").limit(CLEAN_DOCS))
    sample = docs.select("doc_id", "text").join(F.broadcast(some), "doc_id").where("text is not null").persist()
    sentences = labelled_sentences(sample).persist()
    sizes = {r["toxic"]: r["count"] for r in sentences.groupBy("toxic").count().collect()}
    counts, n_words = labelled_words(sentences)
    sentences.unpersist()
    if len(sizes) < 2 or counts.empty:
        sample.unpersist()
        return ToxicityModel(np.zeros(1 << TABLE_BITS, np.float32), 0.0, 1.0, -4.0)
    share = sizes[1] / (sizes[0] + sizes[1])
    t, c = counts.toxic.to_numpy(float), counts.clean.to_numpy(float)
    rate = (t + 1e-9) / (t + c)
    # Log likelihood gained by giving the word its own share of toxic documents; chance words stay under the bound.
    gain = t * np.log(rate / share) + c * np.log((1 - rate + 1e-9) / (1 - share))
    marked = counts.assign(gain=gain, rate=rate).sort_values(["gain", "word"], ascending=[False, True])
    marked = marked[marked.rate > share]
    marks = marked[(marked.rate > 0.8) & (marked.gain > np.log(n_words) - 1)]
    if marks.empty:
        marks = marked.head(5)
    toxic = marks.word.tolist()[:CLEAN_WORDS // 4]
    pool = counts[rate < max(0.5, share)].word.tolist()
    clean = pool[::max(1, len(pool) // CLEAN_WORDS)]
    for _ in range(6):
        weights, bias = train_machine(toxic, clean)
        margins = stretch_margins(["^" + w for w in pool], weights, bias, whole=True)
        worst = [pool[i] for i in np.argsort(-margins, kind="stable")[:300] if margins[i] > -0.5]
        new = set(worst) - set(clean)
        if not new:
            break
        clean = list(dict.fromkeys(worst + clean))
    model = ToxicityModel(weights, bias, 1.0, 0.0)
    seen = scores(sample, model, keep=["toxic"]).toPandas()
    sample.unpersist()
    p = seen.score.clip(1e-12, 1 - 1e-12)
    model.slope, model.offset = calibrate(np.log(p / (1 - p)).to_numpy(), seen.toxic.to_numpy(float))
    return model


def calibrate(margins: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve from margins to labels (Platt's smoothed targets)."""
    target = np.where(y > 0, (y.sum() + 1) / (y.sum() + 2), 1 / ((1 - y).sum() + 2))
    x, w = np.c_[margins, np.ones(len(margins))], np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w = w + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2), x.T @ (target - p) - 1e-2 * w)
    return float(max(w[0], 0.1)), float(w[1])


def scores(docs: DataFrame, model: ToxicityModel, keep: list[str] | None = None) -> DataFrame:
    """(doc_id, score, *keep) of every row; an empty or null text scores as one without toxic words."""
    keep = keep or []
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"), *keep)
    schema = ", ".join([f"`{n}` {t}" for n, t in rows.dtypes if n != "text"] + ["score double"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = model.scorer()
        for batch in batches:
            for at in range(0, batch.num_rows, 1_000):
                part = batch.slice(at, 1_000)
                found = score(part.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays([part.column(0), *part.columns[2:], pa.array(found, pa.float64())],
                                                 ["doc_id", *keep, "score"])
    return rows.mapInArrow(run, schema)


def without_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score under the threshold, with all their columns."""
    schema, at = docs.schema, docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = model.scorer()
        for batch in batches:
            for start in range(0, batch.num_rows, 1_000):
                part = batch.slice(start, 1_000)
                yield part.filter(pa.array(score(part.column(at).to_pylist()) < threshold))
    return docs.mapInArrow(run, schema)


def may_learn(doc_id: str = "doc_id") -> Column:
    """True for the three quarters of ids whose labels may be learned from; the rest is for measuring."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 != 2


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document, learning from the labels outside the held-out quarter."""
    docs = table(spark, data_dir, "documents")
    model = fit(docs, table(spark, data_dir, "labels"), may_learn())
    return scores(docs, model).select("doc_id", (~may_learn()).alias("held_out"), "score",
                                      (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
