"""Measures against plain Python, and thresholds that follow the group, on made-up texts."""

import random
import re
from collections import Counter

from tessera.llm.rules import judged, text_measures


def plain_measures(text):
    text = text or ""
    words = text.encode().split()
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if x.encode().split()]
    return (len(words), sum(len(w.decode()) for w in words), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_measures_equal_plain_python(spark):
    rng = random.Random(2)
    parts = ["a", "b ", "é\x1cq", " ", "\n", "\t", "###", "<x>", "a b\n", "\U0001f600 "]
    texts = [None, "", "\n\n", "a b", "a a a a a", "\x0b\x0c\r x\r\n", "w " * 30_000]
    texts += ["".join(rng.choices(parts, k=rng.randint(1, 300))) for _ in range(80)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").selectExpr("*", "1 as n_words", "'x' as _words")
    got = text_measures(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()
    assert {r[0]: tuple(r[1:]) for r in got} == {i: plain_measures(t) for i, t in enumerate(texts)}


def test_limits_follow_the_group(spark):
    rng = random.Random(3)

    def text(symbols):
        words = [f"{rng.randrange(10**6)}" for _ in range(100)]
        return " ".join(w + "#" * (i < symbols) for i, w in enumerate(words))

    rows = [(i, text(80 if i % 2 else 0), "en", "code" if i % 2 else "news") for i in range(80)]
    rows += [(100, text(80), "en", "news"), (101, text(80), "en", "code"), (102, "few words", None, None), (103, None, "en", "news"), (104, text(0), None, None)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string, source string")
    kept = {r.doc_id: r.kept for r in judged(docs).collect()}
    assert {i: kept[i] for i in range(100, 105)} == {100: False, 101: True, 102: False, 103: False, 104: True}
    assert all(kept[i] for i in range(80)) and judged(docs.limit(0)).count() == 0
