"""Word quantiles against a plain count, on the documents at hand and on odd rows made up for the test."""

import math
import os
import re

import pytest

from tessera.llm import lengths

SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def brute(rows):
    groups = {}
    for r in rows:
        groups.setdefault((r.lang, r.source), []).append(len([w for w in SPACE.split(r.text or "") if w]))
    want = set()
    for key, counts in groups.items():
        counts.sort()
        want.add((*key, len(counts), sum(counts), *(counts[math.ceil(s * len(counts) / 100) - 1] for s in (50, 90, 99)), counts[-1]))
    return want


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_documents(spark, data_root, name):
    folder = os.path.join(data_root, name)
    docs = lengths.read_documents(spark, folder)
    assert set(map(tuple, lengths.documents_by_length_and_language(spark, folder).collect())) == brute(docs.collect())


def test_odd_rows(spark):
    texts = [None, "", " \u2003", "a", "a\x1cb \u3000c\x85d", " x\xa0y\u200bz ", "w " * 300_000, "w " * 300_000, "v" * 3_000_000]
    rows = [(t, lang, " s", 1) for t in texts for lang in ("en", None, "En ")]
    docs = spark.createDataFrame(rows, "text string, lang string, source string, n int")
    assert set(map(tuple, lengths.word_quantiles(docs).collect())) == brute(docs.collect())
    assert lengths.word_quantiles(docs.limit(0)).count() == 0
