"""Sequences of documents: every token once, no gaps, and like documents side by side."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tessera.llm.packing import curve_keys, pack


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def made_up_texts():
    rng = random.Random(4)
    odd = [" ", "  ", "\n", "\t ", "a", "don't", "été", "\x1c", " ", " ", "12,5", "<|endoftext|>", "😀", "\x00", ".", "_x", "中文", " \n b"]
    texts = [None, "", " ", "  x", "\0", "<|endoftext|>", "long" * 50_000]
    texts += ["".join(rng.choices(odd, k=rng.randint(1, 60))) for _ in range(150)]
    return texts + texts[7:20]


def test_every_token_is_in_one_piece(spark, tokenizer_file):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in enumerate(texts)], "doc_id int, text string, ids string, key int")
    rows = pack(docs.repartition(3), tokenizer_file, length=64).collect()
    encode = Tokenizer.from_file(tokenizer_file).encode
    held, filled = {}, {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        ids = np.frombuffer(r.ids, "<u4").tolist()
        own = held.setdefault(r.doc_id, [])
        assert r.start == len(own) and ids
        own += ids
        filled.setdefault(r.sequence_id, []).append((r.offset, len(ids)))
    assert held == {i: [*encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(texts)}
    assert all(r.doc_tokens == len(held[r.doc_id]) for r in rows)
    sizes = []
    for pieces in filled.values():
        pieces.sort()
        assert [o for o, _ in pieces] == [0, *np.cumsum([n for _, n in pieces])[:-1]]
        sizes.append(sum(n for _, n in pieces))
    assert max(sizes) == 64 and sum(s < 64 for s in sizes) <= 4
    assert pack(docs.limit(0), tokenizer_file).count() == 0


def test_the_curve_has_no_jumps():
    side = 1 << 3
    points = np.array([(x, y, z) for x in range(side) for y in range(side) for z in range(side)])
    keys = curve_keys(points, 3)
    assert sorted(keys) == list(range(side**3))
    assert (np.abs(np.diff(points[np.argsort(keys)], axis=0)).sum(1) == 1).all()


def test_like_documents_share_sequences(spark, tokenizer_file):
    rng = random.Random(5)
    kinds = [["ka", "lo", "mi", "tu"], ["шар", "дом", "лес"], ["{x}", "=>", "();", "0x1"]]
    rows = [(i, " ".join(rng.choices(kinds[i % 3], k=100))) for i in range(300)]
    pieces = pack(spark.createDataFrame(rows, "doc_id int, text string"), tokenizer_file, length=1024).collect()
    kinds_of = {}
    for p in pieces:
        kinds_of.setdefault(p.sequence_id, set()).add(p.doc_id % 3)
    assert sum(len(k) > 1 for k in kinds_of.values()) <= len(kinds_of) / 5
