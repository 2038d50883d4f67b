"""Online packing: every token stands in one place, and nothing is padded. Texts are made up for the test."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from sparkwright.llm.online_packing import END_ID, pack_online

ODD = [None, "", " ", "\n\n", "a\u0085b c\x1cd 　 e", "It's <|endoftext|>x ΑΣ Σ", "\ttab é é 漢字 🙂", "x" * 9_000, "1 2 3 " * 900]


@pytest.mark.parametrize("tasks,most_open", [(1, 2), (6, 4), (70, 1)])
def test_every_token_has_its_place(spark, tasks, most_open):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    r = random.Random(tasks)
    texts = ODD + [" ".join(r.choices("some words and numbers 42, don't stop\n now".split(" "), k=int(r.paretovariate(0.7)) % 3_000)) for _ in range(250)]
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, part string").repartition(tasks)
    got, library = pack_online(rows, path, 256, END_ID, most_open).collect(), Tokenizer.from_file(path)

    pieces, sequences = defaultdict(list), defaultdict(list)
    for p in got:
        pieces[p.doc_id].append(p)
        sequences[p.sequence_id].append((p.offset, p.length))
    for i, text in enumerate(texts):
        ids, at = [*library.encode(text or "", add_special_tokens=False).ids, END_ID], 0
        for p in sorted(pieces[i], key=lambda p: p.start):
            assert (p.start, p.doc_tokens) == (at, len(ids)) and p.length > 0
            assert p.ids_crc32 == zlib.crc32(np.array(ids[at:at + p.length], dtype="<u4").tobytes())
            at += p.length
        assert at == len(ids)
    lengths = []
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        lengths.append(end)
    short = [n for n in lengths if n != 256]
    assert len(set(short)) == len(short) and all(n < 256 and n & (n - 1) == 0 for n in short)


def test_no_documents(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert pack_online(spark.createDataFrame([], "doc_id bigint, text string"), path).collect() == []
