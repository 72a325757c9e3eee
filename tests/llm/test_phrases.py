"""Phrases against brute force, on texts made up for the test."""

import random
import re
from collections import Counter, defaultdict

import pytest

from tessera.llm import phrases


def brute(rows, least, most):
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for n in (1, 2, 3):
                counts[lang].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        scored = []
        for p, a in frequent.items():
            if any(100 * b >= 50 * a for q, b in frequent.items() if len(q) > len(p) and p in (q[:2], q[1:])):
                continue
            score, cut = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), f[p[:cut]], f[p[cut:]]))
        out += [(lang, i, p.decode(), -a, left, right, total[lang], -score) for i, (score, a, p, left, right) in enumerate(sorted(scored)[:most], 1)]
    return sorted(out)


@pytest.mark.parametrize("held", [3_000_000, 500])
def test_phrases_equal_brute_force(spark, monkeypatch, held):
    monkeypatch.setattr(phrases, "HELD", held)  # 500: each task sends its stripes many times
    rng = random.Random(held)
    words = ["New", "new", "york", "CITY", "é", "É", "a", "b\x0bc", "x.", "of, the", "\x1cq", "the\n", "d\te", "nb\xa0sp"]
    rows = [(rng.choice(["en", "de", None, "und", ""]), rng.choice([" ", "  "]).join(rng.choices(words, weights=range(14, 0, -1), k=rng.randint(0, 200)))) for _ in range(120)]
    rows += [("en", None), ("en", ""), (None, "..."), ("fr", "one"), *rows[:5], ("en", "new york city " * 400), ("xx", "w " * 20_000)]
    docs = spark.createDataFrame([(*r, 0, 1) for r in rows], "lang string, text string, words int, phrase int").repartition(3)
    for least, most in ((10, 2000), (3, 7)):
        got = phrases.collocations(docs, least, most).collect()
        assert sorted(tuple(r) for r in got) == brute(rows, least, most)


def test_empty_table(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_products_beyond_64_bits(spark):
    from pyspark.sql import functions as F

    row = spark.range(1).select(phrases._score(F.lit(9 * 10**12), F.lit(10**13), F.lit(10**13 + 1))).first()
    assert row[0] == 10**6 * (9 * 10**12) ** 2 // (10**13 * (10**13 + 1))
