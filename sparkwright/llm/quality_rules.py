"""Quality rules learned as a decision list.

Sequential covering finds one rule after another: a conjunction of thresholds on a document's
statistics that picks out low-quality documents, grown condition by condition on one part of the labelled
rows and pruned on the other, until no rule is worth keeping. The list is readable, and runs as one
Spark conditional expression.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.llm.common import saved, ship, table

ship(__name__)

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_marks"]
MIN_WORDS = 50
#: Bound on the labelled rows that rules are learned from.
TRAINING_ROWS = 20_000

#: What rules may ask about, each as a share so that it means the same in short and long texts.
MEASURES = {
    "chars_per_word": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "repeated_share": ("n_repeat_words", "n_words"),
    "dup_lines_per_word": ("n_dup_lines", "n_words"),
    "upper_share": ("n_upper", "word_chars"),
    "marks_per_word": ("n_marks", "n_words"),
}

Rule = list[tuple[str, str, float]]


def repeated_words(words: list[bytes], size: int = 3) -> int:
    """Words that lie in a window of ``size`` words occurring twice or more in the text."""
    windows = list(zip(*(words[i:] for i in range(size)), strict=False))
    if len(set(windows)) == len(windows):
        return 0
    times, total, end = Counter(windows), 0, 0
    for at, window in enumerate(windows):
        if times[window] > 1:
            total += at + size - max(at, end)
            end = at + size
    return total


def counts_of(text: str | None) -> list[int]:
    """The statistics ``COUNTS`` of one text; all zero where it is null."""
    text = text or ""
    words = text.encode().split()  # bytes: splits at ASCII white space only
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return [len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words), sum(map(str.isupper, text)), text.count("!")]


def text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(doc_id, statistics) of every row."""
    rows = docs.select("doc_id", F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([counts_of(t) for t in batch.column(1).to_pylist()], dtype=np.int64).reshape(-1, len(COUNTS))
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(found[:, i]) for i in range(len(COUNTS)))],
                                             ["doc_id", *COUNTS])
    return rows.mapInArrow(run, "doc_id bigint, " + ", ".join(f"{c} bigint" for c in COUNTS))


def _covered(rule: Rule, x: pd.DataFrame) -> np.ndarray:
    hit = np.ones(len(x), dtype=bool)
    for name, side, cut in rule:
        hit &= (x[name] >= cut).to_numpy() if side == ">=" else (x[name] < cut).to_numpy()
    return hit


def _grow(x: pd.DataFrame, low: np.ndarray) -> Rule:
    """Add the condition of highest information gain until the rule covers low-quality rows only."""
    rule: Rule = []
    inside = np.ones(len(x), dtype=bool)
    while (low & inside).sum() and (~low & inside).any() and len(rule) < 4:
        base, best = np.log2((low & inside).sum() / inside.sum()), (0.0, None)
        for name in x.columns:
            values = x[name].to_numpy()[inside]
            for cut in np.unique(np.quantile(values, np.linspace(0.005, 0.995, 100), method="higher")):
                for side, hit in ((">=", values >= cut), ("<", values < cut)):
                    p, n = low[inside][hit].sum(), hit.sum()
                    if p and n < len(values) and (gain := p * (np.log2(p / n) - base)) > best[0]:
                        best = (gain, (name, side, float(cut)))
        if best[1] is None:
            break
        rule.append(best[1])
        inside &= _covered([best[1]], x)
    return rule


def _worth(rule: Rule, x: pd.DataFrame, low: np.ndarray) -> float:
    hit = _covered(rule, x)
    return ((low & hit).sum() - (~low & hit).sum()) / max(1, hit.sum())


def learn_rules(x: pd.DataFrame, low: np.ndarray, most: int = 12, precision: float = 0.8) -> list[Rule]:
    """Ordered rules that pick out the rows marked ``low``; two thirds grow a rule, the rest prune it."""
    rules: list[Rule] = []
    prune = np.arange(len(x)) % 3 == 2
    while len(rules) < most and (low & ~prune).sum() >= 3:
        rule = _grow(x[~prune], low[~prune])
        if not rule:
            break
        ends = [rule[:n] for n in range(1, len(rule) + 1)]
        rule = max(ends, key=lambda r: (_worth(r, x[prune], low[prune]), -len(r)))
        hit = _covered(rule, x)
        if (low & hit).sum() < 2 or (low & hit).sum() < precision * hit.sum() or _worth(rule, x[prune], low[prune]) < 0:
            break
        rules.append(rule)
        x, low, prune = x[~hit], low[~hit], prune[~hit]
    return rules


def measure(name: str) -> Column:
    top, bottom = MEASURES[name]
    return F.col(top) / F.greatest(F.col(bottom), F.lit(1))


def verdict(rules: list[Rule]) -> Column:
    """The decision list as one conditional expression: false from the first rule that holds, else true."""
    out = F.when(F.lit(False), F.lit(False))
    for rule in rules:
        held = F.lit(True)
        for name, side, cut in rule:
            held = held & (measure(name) >= cut if side == ">=" else measure(name) < cut)
        out = out.when(held, F.lit(False))
    return out.otherwise(F.lit(True))


def fit(statistics: DataFrame, labels: DataFrame) -> list[Rule]:
    """Learn from rows with a quality label (0 or 1), at most ``TRAINING_ROWS`` chosen by a hash of their id.

    A threshold on the hash leaves few more than these, so that no task sends many rows that are not needed.
    """
    known = labels.where("quality in (0, 1)").select("doc_id", "quality")
    usable, place = statistics.where(F.col("n_words") >= MIN_WORDS).join(known, "doc_id"), F.xxhash64("doc_id")
    share = min(1.0, 1.2 * TRAINING_ROWS / max(1, usable.count()))
    rows = usable.where(place <= int(share * (2**64 - 2**11)) - 2**63).orderBy(place, "doc_id").limit(TRAINING_ROWS)
    found = rows.select("quality", *(measure(m).alias(m) for m in MEASURES)).toPandas()
    return learn_rules(found[list(MEASURES)], (found.quality == 0).to_numpy())


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of every document with the verdict of the base rules and of the learned ones."""
    statistics = saved(text_statistics(table(spark, data_dir, "documents")), "text-statistics")
    rules = fit(statistics, table(spark, data_dir, "labels"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return statistics.select("doc_id", *COUNTS[:5], failed.alias("base_failed"), (~failed & verdict(rules)).alias("kept"))
