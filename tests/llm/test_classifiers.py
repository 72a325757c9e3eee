"""The learned models: gradients against finite differences, and accuracy on held-out rows that the
tests make up."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import language, quality

SYLLABLES = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ein", "ung", "öd"], "cc": ["és", "oui", "que", "eau"]}


def made_up_text(rng, lang, words):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words))


def check_gradient(weights, loss, gradient):
    rng = np.random.default_rng(0)
    for name, g in gradient.items():
        for at in {tuple(rng.integers(0, n) for n in g.shape) for _ in range(5)} | {np.unravel_index(np.abs(g).argmax(), g.shape)}:
            old, step = weights[name][at], 1e-5
            weights[name][at] = old + step
            up = loss()
            weights[name][at] = old - step
            assert float(g[at]) == pytest.approx(float(up - loss()) / (2 * step), abs=float(2e-3 * np.abs(g).max() + 1e-6)), name
            weights[name][at] = old


def test_attention_gradient():
    rng = np.random.default_rng(3)
    weights = {k: v.astype(float) for k, v in quality.learn([b"a", b"B#"], [0, 1], steps=0).items()}
    x, starts, labels = rng.normal(size=(9, quality.CLASSES + 2)), np.array([0, 1, 5]), np.array([1, 0, 1])

    def loss():
        p = quality.forward(weights, x, starts)["score"]
        return -np.mean(np.where(labels, np.log(p), np.log(1 - p)))

    check_gradient(weights, loss, quality.gradient(weights, x, starts, labels))


def test_recurrent_gradient(monkeypatch):
    weights = {k: v.astype(float) for k, v in language.learn([b"ab", b"c"], [0, 1], 2, steps=0).items()}
    x, labels = np.random.default_rng(4).integers(0, 5, (7, 6)).astype(np.uint8), np.array([0, 1, 1, 0, 1, 0])
    monkeypatch.setattr(np, "float32", np.float64)

    def loss():
        p = language.label_positions(weights, x)[0]
        return -np.log(p[:, labels, np.arange(6)]).mean()

    check_gradient(weights, loss, language.gradient(weights, x, labels))


def test_quality_of_held_out_rows(spark):
    rng, rows, marks = random.Random(1), [], []
    for i in range(400):
        good, text = i % 2, made_up_text(rng, "aa", rng.randint(5, 600))
        if not good:  # one bad passage somewhere in the text
            at = rng.randrange(len(text))
            text = text[:at] + "BUY### NOW!!! " * rng.randint(10, 40) + text[at:]
        rows.append((i, text, "x"))
        marks += [(i, good)] * (1 + i % 3)
    rows += [(1000, None, ""), (1001, "", ""), (None, "ka lo", ""), (1, rows[1][1], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    labels = spark.createDataFrame([*marks, (None, 1), (5000, 0), (7, None)], "doc_id long, quality int")
    out = quality.scored_documents(docs, labels, F.col("doc_id") % 5 != 0).collect()
    assert len(out) == len(rows) and all(0 <= r.score <= 1 for r in out)
    tested = [(r.score >= 0.5) == (r.doc_id % 2 == 1) for r in out if r.doc_id is not None and r.doc_id % 5 == 0 and r.doc_id < 400]
    assert np.mean(tested) > 0.93
    assert quality.scored_documents(docs.limit(0), labels.limit(0)).count() == 0


def test_language_of_held_out_rows(spark):
    rng = random.Random(2)
    rows = [(i, made_up_text(rng, lang, rng.randint(4, 300)), lang) for i, lang in enumerate(rng.choices(list(SYLLABLES), k=300))]
    rows += [(900, None, "aa"), (901, "", "aa"), (902, "12 ?!", None), (903, "\U0001f600" * 70, "bb"), (904, "x" * 300_000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("language", F.lit(1))
    out = {r.doc_id: r for r in language.with_language(docs, F.col("doc_id") % 5 != 0).select("doc_id", "lang", "language.*").collect()}
    assert [out[i].lang_pred for i in (900, 901, 902, 903)] == ["und"] * 4
    assert np.mean([r.lang_pred == r.lang for i, r in out.items() if i % 5 == 0 and i < 900]) > 0.95
    assert language.with_language(docs.limit(0), F.lit(True)).count() == 0


def test_every_language_is_learned(spark, monkeypatch):
    """Made-up languages: one has only long texts, and there are more than a hundred."""
    seen = []
    monkeypatch.setattr(language, "learn", lambda texts, labels, n: seen.append((texts, labels, n)) or {})
    rows = [(f"l{i:03}", "some words") for i in range(120)] + [("long", "é" * 20_000), ("none", ""), ("none", None), (None, "x")]
    language.with_language(spark.createDataFrame(rows, "lang string, text string"), F.lit(True))
    (texts, labels, n), = seen
    assert n == 121 and set(labels) == set(range(121)) and 1000 < max(map(len, texts)) < 20_000
