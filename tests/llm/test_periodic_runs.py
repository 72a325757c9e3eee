"""Periodic runs against brute force, on texts made up for the test."""

import hashlib
import random

import numpy as np

from tessera.llm import words
from tessera.llm.periodic_runs import find_runs, run_digest, with_runs


def brute_runs(tokens, least):
    runs, n = [], len(tokens)
    for q in range(1, n // 3 + 1):
        i = q
        while i < n:
            end = i
            while end < n and tokens[end] == tokens[end - q]:
                end += 1
            start, size = i - q, end - i + q
            part = tokens[start:end]
            if size >= max(least, 3 * q) and not any(part[d:] == part[:-d] for d in range(1, q)):
                runs.append((start, size, q))
            i = end + 1
    return sorted(runs, key=lambda r: (r[0], r[2]))


def made_up_texts(seed):
    rng = random.Random(seed)
    texts = [None, "", " \n", "a", "a " * 24, "a " * 23, "\ta b\x0b" * 40, "é " * 100 + "x " + "é " * 100]
    for _ in range(60):
        parts = []
        for _ in range(rng.randint(1, 4)):
            unit = rng.choices("abc", k=rng.choice([1, 2, 3, 7, 9, 17, 33, 40]))
            parts += rng.choices("abcdef", k=rng.randint(0, 9)) + (unit * 6)[: rng.randint(1, 6 * len(unit))]
        texts.append(rng.choice([" ", "\n", "  "]).join(parts))
    return texts + texts[8:11]


def test_runs_equal_brute_force(spark):
    for seed in range(3):
        texts = made_up_texts(seed)
        docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id int, text string, repeats string")
        got = {r.doc_id: r for r in with_runs(docs).select("doc_id", "repeats.*").collect()}
        for i, text in enumerate(texts):
            tokens = (text or "").split()
            want = brute_runs(tokens, 24)
            assert [tuple(r) for r in got[i].runs] == want, text
            gone = {k for s, size, q in want for k in range(s + q, s + size)}
            assert got[i].collapsed == " ".join(w for k, w in enumerate(tokens) if k not in gone)


def test_other_shortest_runs():
    for least in (3, 6, 12, 50):
        for text in made_up_texts(9):
            tokens = (text or "").split()
            codes = np.array([sum(map(ord, t)) for t in tokens], np.int64)
            assert [tuple(r) for r in find_runs(codes, 0 * codes, least).tolist()] == brute_runs(tokens, least)


def test_digest(spark):
    docs = spark.createDataFrame([(1, "x " + "a b " * 15 + "c " * 30), (2, None), (3, "one two")], "doc_id int, text string")
    got = {r.doc_id: r for r in run_digest(docs).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert tuple(got[1])[1:] == (2, 31, 30, 1, 30000, sha("1,30,2\n31,30,1\n"), sha("x a b c"))
    assert tuple(got[2])[1:] == (0, None, None, None, None, sha(""), sha(""))
    assert tuple(got[3])[1:] == (0, None, None, None, None, sha(""), sha("one two"))
    assert run_digest(docs.limit(0)).count() == 0


def test_a_very_long_text(spark):
    text = "w " * 300_000 + " ".join(map(str, range(300_000))) + " " + "v" * 3_000_000
    [row] = with_runs(spark.createDataFrame([(text,)], "text string")).select("repeats.*").collect()
    assert [tuple(r) for r in row.runs] == [(0, 300_000, 1)] and len(row.collapsed.split()) == 300_002


def test_words_and_pieces():
    import pyarrow as pa

    texts = ["A b, c", None, "", ".d\te", ",,", "é F"]
    found, row, piece = words.split_words(pa.array(["skipped", *texts]).slice(1), b" \t", b".,")
    assert found.to_pylist() == [w.encode() for w in ("A", "b", "c", "d", "e", "é", "F")]
    assert row.tolist() == [0, 0, 0, 3, 3, 5, 5] and [piece[i] == piece[i + 1] for i in range(6)] == [True, False, False, True, False, True]
