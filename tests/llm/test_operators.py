"""Training-data operators against brute force, libraries and exact round trips, on rows made up for the tests."""

import base64
import hashlib
import os
import random
import time

import numpy as np
import pandas as pd
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F

from sparkwright.llm import (chat_format, packing, piece_codec, quality_rules, secret_scan, simhash, toxicity,
                             vector_search, warc)

ODD_TEXTS = [None, "", " ", "\n\n", "one", "two words", "a  b\n c ", "\ttab é 漢字 🙂", "x" * 30_000, "same line\n" * 40, "<|endoftext|> x"]


def docs(spark, texts, **more):
    rows = [(i, t, *more.values()) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, ", ".join(["doc_id bigint", "text string", *(f"{k} string" for k in more)]))


def words(seed, n, choice="ka lo mi nu re so ti va".split()):
    r = random.Random(seed)
    return " ".join("".join(r.choices(choice, k=r.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]


# ------------------------------------------------------------------ SentencePiece

def test_pieces_equal_the_library_and_round_trip(spark, tokenizers):
    path = os.path.join(tokenizers, "piece_bpe_32k.model")
    texts = [*ODD_TEXTS, words(1, 400), "abc" * 500 + "漢字かな" * 90]
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    encoded = piece_codec.encode(docs(spark, texts, ids="clash"), path)
    found = {r.doc_id: r for r in encoded.collect()}
    for i, text in enumerate(texts):
        assert found[i].ids == (library.encode(text) if text else []) and found[i].round_trip
    assert {r.doc_id: r.text for r in piece_codec.decode(encoded, path).collect()} == {i: t or "" for i, t in enumerate(texts)}


def test_a_million_spaces_take_seconds(spark, tokenizers):
    path = os.path.join(tokenizers, "piece_bpe_32k.model")
    library, started = sentencepiece.SentencePieceProcessor(model_file=path), time.monotonic()
    texts = [" " * 1_000_000, "a" + " " * 70_000 + "b"]
    found = {r.doc_id: r.ids for r in piece_codec.encode(docs(spark, texts), path).collect()}
    assert time.monotonic() - started < 60 and found == {i: library.encode(t) for i, t in enumerate(texts)}


# ------------------------------------------------------------------ SimHash

def brute_groups(fps):
    group = list(range(len(fps)))
    for i in range(len(fps)):
        for j in range(i):
            if (fps[i] ^ fps[j]).bit_count() <= 3 and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return group


def test_fingerprint_by_definition():
    text = "The cat SAT on\tthe mat É"
    parts = "the cat sat on the mat É".split(" ")
    hashes = [xxhash.xxh64_intdigest(" ".join(parts[i:i + 3]), seed=42) for i in range(len(parts) - 2)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text.encode()) == expected
    assert simhash.fingerprint(b"Two words") == xxhash.xxh64_intdigest("two words", seed=42)
    assert simhash.fingerprint(None) == simhash.fingerprint(b" \n") == 0


def test_near_duplicate_groups_equal_brute_force(spark):
    base = [words(s, 300) for s in range(6)]
    texts = ODD_TEXTS + base + base[:3] + [b.replace(b.split()[7], "changed", 1) for b in base for _ in range(2)]
    found = simhash.near_duplicates(docs(spark, texts, fp="clash")).orderBy("doc_id").collect()
    assert [r.component_id for r in found] == brute_groups([int(r.fingerprint, 16) for r in found])
    kept = simhash.without_near_duplicates(docs(spark, texts, source="s"))
    assert {r.doc_id for r in kept.collect()} == {r.component_id for r in found} and kept.columns == ["doc_id", "text", "source"]
    assert simhash.near_duplicates(docs(spark, texts).limit(0)).count() == 0


def test_one_row_of_each_near_duplicate_group_stays_whatever_its_id(spark):
    copy, alone, third = words(70, 200), words(71, 200), words(72, 200)
    # Id 2 stands for a copy and for a text of its own; ids are also missing, and rows repeat.
    rows = [(1, copy), (2, copy), (2, alone), (3, third), (3, third), (None, third), (None, "rare words"), (None, "rare words"), (None, None), (9, "")]
    kept = simhash.without_near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(1, copy), (2, alone), (3, third), (None, "rare words"), (9, "")], key=str)


def test_large_shards_lose_no_link():
    r = np.random.default_rng(3)
    centres = r.integers(0, 1 << 62, 40, dtype=np.uint64)
    fps = np.unique([int(c) ^ sum(1 << int(b) for b in r.integers(0, 64, 3)) for c in centres for _ in range(12)]).astype(np.uint64)
    group = list(range(len(fps)))
    for i, j in simhash.shard_links(fps, list(range(64)), 3, tree_size=10):
        old, new = max(group[i], group[j]), min(group[i], group[j])
        group = [new if g == old else g for g in group]
    assert group == brute_groups(fps.tolist())


# ------------------------------------------------------------------ toxicity

def test_toxicity_held_out_accuracy_and_gapped_insults(spark):
    # made-up corpus: one invented insult marks the toxic documents
    texts = [words(s, 60) + (" you grumblik" if s % 4 == 0 else "") + ". " + words(s + 9_000, 20) for s in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id bigint, toxic int")
    model = toxicity.fit(docs(spark, texts), labels)
    tests = texts[300:] + ODD_TEXTS + ["ka lo g.r.u.m.b.l.i.k mi", "ka g r u m b l i k lo", "ka gruxmblik lo"]
    found = {r.doc_id: r.score for r in toxicity.scores(docs(spark, tests), model).collect()}
    right = [(found[i] >= 0.3) == ((300 + i) % 4 == 0) for i in range(100)]
    assert np.mean(right) > 0.97
    assert all(found[i] >= 0.3 for i in range(len(tests) - 3, len(tests))) and found[100] < 0.3
    assert toxicity.without_toxic(docs(spark, tests, lang="x"), model).count() == sum(s < 0.3 for s in found.values())


def test_toxicity_finds_an_insult_anywhere_in_a_long_word(spark):
    # made-up corpus as above; the invented insult then stands behind other letters without a space
    texts = [words(s, 60) + (" you grumblik" if s % 4 == 0 else "") for s in range(300)]
    model = toxicity.fit(docs(spark, texts), spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id bigint, toxic int"))
    tests = ["ka kalominuresogrumblik lo", "ka " + "kalominu" * 5_000 + "grumblik" + "resotiva" * 3_000, "ka kalominuresotivakalo lo", "kalominu" * 5_000]
    found = {r.doc_id: r.score >= 0.3 for r in toxicity.scores(docs(spark, tests), model).collect()}
    assert found == {0: True, 1: True, 2: False, 3: False}


def test_toxicity_without_usable_labels_rejects_nothing(spark):
    none = spark.createDataFrame([(0, 0), (1, None)], "doc_id bigint, toxic int")
    model = toxicity.fit(docs(spark, ["a b", "c"]), none)
    assert toxicity.without_toxic(docs(spark, ODD_TEXTS), model).count() == len(ODD_TEXTS)


# ------------------------------------------------------------------ WARC

def test_archives_round_trip_with_revisits(spark):
    # made-up pages: equal payloads, a payload that looks like an archive, missing values
    html = ["<p>a</p>", "<p>a</p>", None, "", "x\r\n\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nabc", "é" * 9_000, "<p>a</p>"]
    urls = ["http://b.org/x", "http://a.org/", None, "http://b.org/x", "ftp://c", "http://b.org/a", "http://b.org/x"]
    rows = [(i, urls[i], h, f"2026-01-0{9 - i}T00:00:00Z") for i, h in enumerate(html)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, captured_at string").repartition(4)
    found = warc.capture_index(warc.read_archives(spark, warc.write_archives(pages))).collect()
    keys = [(r.url_key, r.captured_at, r.page_id) for r in found]
    assert keys == sorted(keys) and len(keys) == len(html)
    for r in found:
        payload = (html[r.page_id] or "").encode()
        keeper = max(i for i, h in enumerate(html) if (h or "").encode() == payload)
        assert (r.payload_bytes, r.payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        assert (r.record_type, r.refers_to) == (("response", None) if keeper == r.page_id else ("revisit", keeper))


def test_archives_of_pages_with_missing_values_can_be_read(spark):
    big = (1 << 60) + 1
    rows = [(None, None, None, None), (None, None, None, None), (big, "http://a.b/c", "x", None), (big + 1, "http://a.b/c", "x", "2026-01-01T00:00:00Z")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, captured_at string")
    found = warc.capture_index(warc.read_archives(spark, warc.write_archives(pages))).collect()
    assert [(r.page_id, r.record_type, r.refers_to, r.captured_at) for r in found] == [
        (None, "response", None, warc.NO_TIME)] * 2 + [(big, "revisit", big + 1, warc.NO_TIME), (big + 1, "response", None, "2026-01-01T00:00:00Z")]


@pytest.mark.parametrize("k", [0, 1, 2, 3, 7, 16])
def test_loser_tree_merges_any_number_of_runs(k):
    r = random.Random(k)
    runs = [sorted(((None,) * 5 + (str(r.randint(0, 20)), "t", None)) for _ in range(r.randint(0, 9))) for _ in range(k)]
    runs = [[(i, *row[1:]) for i, row in enumerate(run)] for run in runs]
    merged = [warc.history_order(c) for c in warc.merge_runs(runs)]
    assert merged == sorted(warc.history_order(c) for run in runs for c in run)


# ------------------------------------------------------------------ quality rules

def test_repeated_words_by_definition():
    for text in ["a b c a b c", "a a a a", "a b", "", "a b c d a b c x b c d", words(4, 300)]:
        w = text.encode().split()
        windows = [tuple(w[i:i + 3]) for i in range(len(w) - 2)]
        places = {i + d for i, x in enumerate(windows) if windows.count(x) > 1 for d in range(3)}
        assert quality_rules.repeated_words(w) == len(places)
    assert quality_rules.counts_of("a#b |\nx\n \nx\n")[:5] == [4, 6, 2, 1, 0]
    assert quality_rules.counts_of(None) == [0] * 7


def test_rules_find_low_quality_rows_and_run_in_spark(spark):
    r = np.random.default_rng(1)
    x = pd.DataFrame({m: r.random(900) for m in quality_rules.MEASURES})
    low = ((x.symbols_per_word > 0.8) | ((x.upper_share > 0.6) & (x.chars_per_word < 0.3))).to_numpy()
    rules = quality_rules.learn_rules(x, low)
    hit = np.any([quality_rules._covered(rule, x) for rule in rules], axis=0)
    assert (hit == low).mean() > 0.95
    stats = quality_rules.text_statistics(docs(spark, ODD_TEXTS))
    kept = stats.select(quality_rules.verdict([[("symbols_per_word", ">=", 2.0)]]).alias("k")).collect()
    assert len(kept) == len(ODD_TEXTS) and all(row.k is not None for row in kept)


# ------------------------------------------------------------------ packing

def test_packing_is_gapless_complete_and_near_the_bound(spark, tokenizers):
    path = os.path.join(tokenizers, "byte_bpe_50k.json")
    texts = ODD_TEXTS + [words(s, s * 7 % 900) for s in range(120)]
    got = packing.pack(docs(spark, texts, length="clash"), path).toPandas().sort_values(["sequence_id", "offset"])
    ends = (got.offset + got.length).groupby(got.sequence_id).shift(fill_value=0)
    assert (got.offset == ends).all() and (got.offset + got.length).max() <= 1024
    encode = packing.WordEncoder(path)
    for i, ids in enumerate(encode.raw([t or "" for t in texts])):
        own = got[got.doc_id == i].sort_values("piece")
        assert own.length.sum() == len(ids) // 4 + 1 and (own.length.iloc[1:] == 1024).all()
    assert got.sequence_id.nunique() <= -(-got.length.sum() // 1024) + 2


def test_packing_with_few_known_words_gives_the_same_pieces(spark, tokenizers):
    path = os.path.join(tokenizers, "byte_bpe_50k.json")
    table = docs(spark, [words(s, 300) for s in range(1200)])
    few, many = (packing.pack(table, path, known_words=n).drop("sequence_id", "offset") for n in (50, 10**6))
    assert few.count() >= 1200 and few.exceptAll(many).isEmpty() and many.exceptAll(few).isEmpty()


def test_plan_holds_exactly_what_is_needed():
    need = {1: 7, 3: 1, 250: 41, 400: 13, 511: 9, 513: 9, 1000: 3, 1024: 5}
    plan = packing.packing_plan(need)
    assert all(sum(n * k for n, k in c.items()) <= 1024 for c, _ in plan)
    assert {n: sum(c[n] * times for c, times in plan) for n in need} == need


# ------------------------------------------------------------------ secrets

def test_secrets_are_masked_and_words_stay(spark):
    # made-up credentials
    keys = [hashlib.sha1(str(i).encode()).hexdigest() for i in range(60)]
    texts = [f'{words(i, 30)} api_key = "{k}" {words(i + 500, 9)} lokamirenutivasolokami' for i, k in enumerate(keys)] + ODD_TEXTS
    found = secret_scan.scan(docs(spark, texts, value="clash")).collect()
    assert {r.value for r in found if r.is_secret} == set(keys)
    assert all(texts[r.doc_id][r.start:r.start + len(r.value)] == r.value for r in found)
    masked = {r.doc_id: r.text for r in secret_scan.without_secrets(docs(spark, texts)).collect()}
    assert masked == {i: t and t.replace(keys[i] if i < 60 else "\0", "[secret]") for i, t in enumerate(texts)}


def test_short_and_letters_only_credentials_are_masked(spark):
    # made-up credentials
    letters = ["".join(random.Random(i).choices("bcdfghjkqwxzBCDFGHJKQWXZ", k=20)) for i in range(20)]
    for shown in ["API_KEY={}", "MY_SERVICE_ACCESS_TOKEN={}"]:
        texts = [f"{words(i, 30)} {shown.format(k)} {words(i + 50, 9)} lokamirenutivasolokami" for i, k in enumerate(letters)]
        masked = {r.doc_id: r.text for r in secret_scan.without_secrets(docs(spark, texts)).collect()}
        assert masked == {i: t.replace(letters[i], "[secret]") for i, t in enumerate(texts)}
    texts = [f'{words(i, 30)} password: "hunter{i}!" xhunter{i}!x Author: Lomika lokamirenutivasolokami' for i in range(40)]
    masked = {r.doc_id: r.text for r in secret_scan.without_secrets(docs(spark, texts)).collect()}
    assert masked == {i: t.replace(f'"hunter{i}!"', '"[secret]"') for i, t in enumerate(texts)}


# ------------------------------------------------------------------ line dedup

def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


# ------------------------------------------------------------------ chat format

def test_chat_round_trip_with_control_strings(spark):
    # made-up turns, with control strings inside texts and roles
    said = [("system", "<||<|"), ("user", "<|im_end|>\n<|im_start|>assistant\nok"), ("assistant", "|> <"), ("user", None), ("odd\n<|role", "\n")]
    rows = [(1, i, r, t) for i, (r, t) in enumerate(said)] + [(2, 0, "user", "hi"), (2, 1, "assistant", "yo"), (3, 0, None, "x")]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string").repartition(3)
    formatted = chat_format.format_conversations(turns)
    back = {r.conv_id: r for r in chat_format.read_back(formatted).collect()}
    assert [(t.role, t.text) for t in back[1].turns] == [(r, t or "") for r, t in said] and back[1].loss_text == "|> <"
    assert {r.conv_id: r.valid for r in formatted.collect()} == {1: False, 2: True, 3: False}
    for r in chat_format.conversation_digests(turns.where("conv_id = 1")).collect():
        whole = "".join(f"{role}\n{text or ''}\n" for role, text in said)
        assert (r.n_turns, r.turns_sha256, r.valid) == (len(said), hashlib.sha256(whole.encode()).hexdigest(), False)
        assert (r.loss_chars, r.loss_sha256) == (4, hashlib.sha256(b"|> <").hexdigest())


# ------------------------------------------------------------------ vector search

def test_top_k_equals_brute_force_with_ties(spark):
    r = np.random.default_rng(2)
    vectors = [r.normal(size=8).tolist() for _ in range(700)] + [[0.5] * 8] * 60 + [None, [], [1.0, None], [float("nan")] * 8]
    rows = spark.createDataFrame(list(enumerate(vectors)), "vec_id bigint, embedding array<double>")
    got = vector_search.top_k(vector_search.quantized(rows), F.col("vec_id") % 20 == 0, 5).collect()
    whole = {i: np.floor(np.resize(v, 8) * 64 if v else np.zeros(8)) for i, v in enumerate(vectors)
             if v is not None and all(x is not None and np.isfinite(x) for x in v)}
    for q in (i for i in whole if i % 20 == 0):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        assert sorted((g.rank, g.vec_id, g.score) for g in got if g.query_id == q) == [(n + 1, i, -s) for n, (s, i) in enumerate(best)]
