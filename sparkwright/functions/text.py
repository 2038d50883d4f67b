"""Text functions built from Spark SQL expressions (no Python in the row path).

Sentences and words follow these rules: the text is lower-cased first; a sentence ends
at ``!`` or ``?`` (after lower-casing a full stop ends none); a word is a maximal run
of Unicode letters and digits, an apostrophe between two letters staying inside it;
every other character separates words. An n-gram is n consecutive words of one sentence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sentence ends, and the word pattern: letters/digits, with ' or U+2019 kept between letters.
SENTENCE_END = "[!?]"
WORD_PATTERN = "(?:[\\p{L}\\p{N}]|(?<=\\p{L})['\u2019](?=\\p{L}))+"


def sentences(text: Column) -> Column:
    """``array<array<string>>``: the words of each sentence of the lower-cased text."""
    parts = F.split(F.lower(text), SENTENCE_END)
    return F.transform(parts, lambda s: F.regexp_extract_all(s, F.lit(WORD_PATTERN), 0))


def ngrams_of(sentence_words: Column, n: int) -> Column:
    """``array<string>``: every run of ``n`` consecutive words of every sentence, space-joined."""
    long_enough = F.filter(sentence_words, lambda ws: F.size(ws) >= n)
    per_sentence = F.transform(
        long_enough,
        lambda ws: F.transform(F.sequence(F.lit(1), F.size(ws) - (n - 1)),
                               lambda i: F.array_join(F.slice(ws, i, n), " ")))
    return F.flatten(per_sentence)


def explode_ngrams(df: DataFrame, text_col: str, ns: list[int], weight: Column | None = None
                   ) -> DataFrame:
    """One row per n-gram occurrence: (n, ngram, weight) for every n in ``ns``."""
    w = F.lit(1).cast("bigint") if weight is None else weight
    # Words are found once, in a step of their own, whatever the number of sizes.
    split = df.where(F.col(text_col).isNotNull()).select(sentences(F.col(text_col)).alias("_words"), w.alias("weight"))
    tagged = F.concat(*[_with_size(ngrams_of(F.col("_words"), n), n) for n in ns])
    return split.select(F.explode(tagged).alias("g"), "weight").select("g.n", "g.ngram", "weight")


def _with_size(grams: Column, n: int) -> Column:
    size = F.lit(n)
    return F.transform(grams, lambda g: F.struct(size.alias("n"), g.alias("ngram")))


def space_tokens(text: Column) -> Column:
    """Tokens of a text split on the single space character (two spaces give an empty token)."""
    return F.split(text, " ", -1)


def tokens(df: DataFrame, col: str, keep: Column | None = None, name: str = "token") -> DataFrame:
    """One row per space-separated token of ``col`` (other columns kept), filtered by ``keep``
    (a condition on the token column ``name``)."""
    out = df.withColumn(name, F.explode(space_tokens(F.col(col))))
    return out if keep is None else out.where(keep)


# A title word: a run of letters, decimal digits and underscores.
TITLE_WORD = "([\\p{L}\\p{Nd}_]+)"


def name_title(name: Column) -> Column:
    """First run of word characters (letters, digits, underscore) after the first comma.

    ``"Braund, Mr. Owen"`` gives ``Mr``; a name without a title gives its given name;
    null when the name has no comma or no word after it.
    """
    comma = F.instr(name, ",")
    word = F.regexp_extract(name.substr(comma + 1, F.lit(1 << 30)), TITLE_WORD, 1)
    return F.when(comma > 0, F.nullif(word, F.lit("")))


# The same rule as a SQL function body, so that SQL users call it by name and it stays
# inside generated code (no Python worker in the row path).
_TITLE_WORD_SQL = TITLE_WORD.replace("\\", "\\\\")
NAME_TITLE_SQL_BODY = (
    "CASE WHEN instr(name, ',') > 0 THEN "
    f"nullif(regexp_extract(substr(name, instr(name, ',') + 1), '{_TITLE_WORD_SQL}', 1), '') END"
)


def register_name_title(spark, function_name: str = "name_title") -> str:
    """Register the title rule as a temporary SQL function callable by name."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {function_name}(name STRING) "
              f"RETURNS STRING RETURN {NAME_TITLE_SQL_BODY}")
    return function_name
