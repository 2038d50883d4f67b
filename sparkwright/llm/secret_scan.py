"""Secret scanning with a random forest that removes false positives.

Long runs of token characters are candidates: keys, but also hashes in file names, long compound words and
paths. So are shorter values that a credential's name is given. A forest judges each by its length, the changes between kinds of characters in it, how much of it
common words cover, whether it stands in a path, and the words beside it. It learns from labelled findings;
where a team has none of its own, the clear cases in the documents serve: a value with digits assigned to a
credential's name is a secret, a run made of words or part of a path is not. Only built-in functions
and Spark's own forest run.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.llm.common import saved, table

#: Names that announce a credential ("author" and "secretary" do not), and marks between a name and its value.
NAMES = r"token|secret(?!ar)|passw(?:or)?d|pwd|api_?-?key|access_?-?key|private_?-?key|auth(?!or(?!iz))|bearer|credential"
CREDENTIAL = rf"(?i)({NAMES})"
GIVEN = r"[=:]>?\s{0,3}\\?[\"']?(?:(?i:bearer|basic)\s)?"
ASSIGNED = GIVEN + "$"
#: A value that a credential's name is given; the first two conditions are implied by the third, but quick to check.
NAMED_VALUE = (rf"(?<=[=:>\s\"'])(?<={GIVEN})(?<=(?i:{NAMES})[\w\-]{{0,20}}\\?[\"']?\s{{0,3}}{GIVEN})"
               r"(?!//|(?i:bearer|basic)\s)[^\s\"'\\=:>][^\s\"'\\]{2,}[^\s\"'\\,;.)\]}]")
#: A long run from its start to its end, padding included, unless it is itself the name that a value is given to.
RUN = r"[A-Za-z0-9+/_\-]"
LONG_CHARS = 16
LONG_RUN = (rf"(?<!{RUN})(?={RUN}{{{LONG_CHARS}}})(?!{RUN}{{0,80}}?(?i:{NAMES})[\w\-]{{0,20}}\\?[\"']?\s{{0,3}}[=:])"
            rf"{RUN}++(?:={{1,2}}(?!{RUN}))?")
CANDIDATE = f"{NAMED_VALUE}|{LONG_RUN}"
IN_PATH = r"(://|www\.|[/\\])[^\s\"']*$"
CONTEXT = 40
#: Common words of the corpus that count as its dictionary, and bound on the findings that the forest learns from.
DICTIONARY_WORDS, TRAINING_FINDINGS = 400, 20_000
OWN = ["n_chars", "changes", "coverage", "digits"]
BESIDE = ["in_path", "named", "assigned"]
MASK = "[secret]"


def candidates(docs: DataFrame) -> DataFrame:
    """(doc_id, version, nth, start, value, before, after): every candidate with the text around it.

    ``version`` is a hash of the text, to tell rows apart that repeat a doc_id; ``start`` counts from 0.
    """
    found = F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0))
    some = docs.where(F.col("text").rlike(CANDIDATE)).select(
        "doc_id", F.xxhash64("text").alias("version"), found.alias("values"), F.split("text", CANDIDATE).alias("gaps"))
    each = some.select("doc_id", "version", F.posexplode(F.arrays_zip(
        "values", F.slice("gaps", 1, F.size("values")).alias("before"), F.slice("gaps", 2, F.size("values")).alias("after"),
        starts("gaps", "values").alias("start"))).alias("nth", "c"))
    return each.select("doc_id", "version", "nth", F.col("c.start").alias("start"), F.col("c.values").alias("value"),
                       F.right("c.before", F.lit(CONTEXT)).alias("before"), F.left("c.after", F.lit(CONTEXT)).alias("after"))


def starts(gaps: str, values: str) -> Column:
    """Where each value starts, from the lengths of what stands before it."""
    lengths = F.zip_with(F.slice(gaps, 1, F.size(values)), values, lambda g, v: F.struct(F.length(g).alias("g"), F.length(v).alias("v")))
    first = F.struct(F.lit(0).alias("end"), F.array().cast("array<int>").alias("starts"))
    return F.aggregate(lengths, first, lambda s, x: F.struct(
        (s["end"] + x["g"] + x["v"]).alias("end"), F.concat(s["starts"], F.array(s["end"] + x["g"])).alias("starts")))["starts"]


def common_words(docs: DataFrame, most: int = DICTIONARY_WORDS) -> list[str]:
    """The commonest words of 3 to 12 letters over all documents, from a mergeable sketch of bounded size."""
    words = docs.select(F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(?<![\p{L}\p{N}])[a-z]{3,12}(?![\p{L}\p{N}])"), F.lit(0))).alias("word"))
    top = words.agg(F.expr(f"approx_top_k(word, {most}, {50 * most})").alias("top")).first()["top"]
    return sorted((r["item"] for r in top or []), key=lambda w: (-len(w), w))


def described(found: DataFrame, dictionary: list[str]) -> DataFrame:
    """Candidates with the numbers that the forest looks at."""
    value, n = F.col("value"), F.length("value")
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace(value, "[a-z]+", "a"), "[A-Z]+", "A"), "[0-9]+", "0")
    rest = F.regexp_replace(F.lower(value), "|".join(dictionary) or "$^", "")
    return found.select(
        "*", n.cast("double").alias("n_chars"), ((F.length(kinds) - 1) / n).alias("changes"),
        (1 - F.length(rest) / n).alias("coverage"), (F.length(F.regexp_replace(value, "[^0-9]", "")) / n).alias("digits"),
        (F.col("before").rlike(IN_PATH) | value.rlike("/.*/")).cast("double").alias("in_path"),
        F.col("before").rlike(CREDENTIAL).cast("double").alias("named"),
        F.col("before").rlike(ASSIGNED).cast("double").alias("assigned"))


def clear_cases(found: DataFrame) -> DataFrame:
    """Described candidates whose label is beyond doubt: secrets (1) and false positives (0)."""
    secret = (F.col("named") * F.col("assigned") * (1 - F.col("in_path")) == 1) & (F.col("digits") > 0.1)
    harmless = (((F.col("digits") == 0) & ((F.col("assigned") == 0) | (F.col("coverage") == 1)))
                | ((F.col("in_path") == 1) & (F.col("named") == 0)))
    return found.withColumn("label", F.when(secret, 1.0).when(harmless, 0.0)).where("label is not null")


def fit(labelled: DataFrame) -> RandomForestClassificationModel | None:
    """Forest over described findings with a ``label`` (0 or 1); none where only one label occurs.

    At most ``TRAINING_FINDINGS`` of either label are used, chosen by a hash. Each counts a second time without
    its neighbouring words, so that a secret's looks alone can give it away.
    """
    rows = labelled.select(*OWN, *BESIDE, "label", F.xxhash64("value", "before").alias("_order")).distinct()
    some = rows.where("label = 1").orderBy("_order").limit(TRAINING_FINDINGS).union(
        rows.where("label = 0").orderBy("_order").limit(TRAINING_FINDINGS)).drop("_order")
    some = saved(some.union(some.select(*OWN, "in_path", *(F.lit(0.0).alias(c) for c in BESIDE[1:]), "label")), "labelled-findings")
    if some.select("label").distinct().count() < 2:
        return None
    forest = RandomForestClassifier(numTrees=30, maxDepth=6, seed=7, featuresCol="features", labelCol="label")
    return forest.fit(VectorAssembler(inputCols=OWN + BESIDE, outputCol="features").transform(some))


def judged(found: DataFrame, model: RandomForestClassificationModel | None) -> DataFrame:
    """Described candidates with the forest's ``score`` (0 to 1) and ``is_secret``; without a forest, by the clear cases."""
    if model is None:
        score = (F.col("named") * F.col("assigned") * (1 - F.col("in_path")) * (F.col("coverage") < 1).cast("int")).cast("double")
        return found.withColumn("score", score).withColumn("is_secret", F.col("score") >= 0.5)
    ready = VectorAssembler(inputCols=OWN + BESIDE, outputCol="features").transform(found)
    out = model.transform(ready).withColumn("score", vector_to_array("probability")[1])
    return out.drop("features", "rawPrediction", "probability", "prediction").withColumn("is_secret", F.col("score") >= 0.5)


def scan(docs: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """All candidates of the documents, judged: doc_id, version, nth, start, value, score, is_secret.

    ``labelled`` may bring findings of one's own (value, before, after, label). Null and empty texts have none.
    """
    dictionary = common_words(docs)
    found = saved(described(candidates(docs), dictionary), "secret-candidates")
    known = clear_cases(found) if labelled is None else described(labelled, dictionary)
    return judged(found, fit(known)).select("doc_id", "version", "nth", "start", "value", "score", "is_secret")


def without_secrets(docs: DataFrame) -> DataFrame:
    """All documents, with every secret found in ``text`` replaced by ``[secret]`` wherever it stands.

    A short one is left alone inside longer words, where it occurs by chance.
    """
    found = scan(docs).where("is_secret").groupBy(F.col("doc_id").alias("_id"), F.col("version").alias("_version")).agg(
        F.array_sort(F.collect_set("value"), lambda a, b: F.length(b) - F.length(a)).alias("_values"))
    joined = docs.join(saved(found, "secrets"), (docs.doc_id == F.col("_id")) & (F.xxhash64(docs.text) == F.col("_version")), "left")
    alone = [F.lit(r"(?<![\p{L}\p{N}])\Q"), F.lit(r"\E(?![\p{L}\p{N}])")]
    masked = F.aggregate("_values", F.col("text"), lambda text, value: F.when(
        F.length(value) >= LONG_CHARS, F.replace(text, value, F.lit(MASK))).otherwise(
        F.regexp_replace(text, F.concat(alone[0], value, alone[1]), F.lit(MASK))))
    return joined.withColumn("text", F.when(F.col("_values").isNull(), F.col("text")).otherwise(masked)).select(*docs.columns)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judged candidates of all documents; a value is given by its hash, so that the report leaks nothing."""
    return scan(table(spark, data_dir, "documents")).select(
        "doc_id", "start", F.length("value").alias("length"), F.sha2("value", 256).alias("value_sha256"), "score", "is_secret")
