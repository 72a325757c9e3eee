"""Repeated byte strings and word passages against brute force, on texts made up for the tests."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tessera.llm import windows
from tessera.llm.substring_dedup import cut_repeated_passages, remove_repeated_passages
from tessera.llm.suffix_dedup import cut_repeated_bytes, remove_repeated_bytes

SCHEMA = "doc_id bigint, text string, cut string, _doc int"


def made_up_rows(seed: int) -> list[tuple]:
    """Texts cut from a few shared passages, with nulls, empty texts, copies and long runs."""
    rng = random.Random(seed)
    words = ["de", "é", "la", "Öl", "x", "7", "tion", "\x1cq"]
    shared = [" ".join(rng.choices(words, k=40)) for _ in range(6)]
    texts = ["  \n".join(rng.choices(shared + [" ".join(rng.choices(words, k=9)), "a" * 60], k=rng.randint(1, 4))) for _ in range(30)]
    texts += [None, "", " ", "short", "a" * 200, "ab " * 90, texts[0], texts[1], texts[0]]
    return [(i * 7 % 101, t, "clash", 1) for i, t in enumerate(texts)] + [(None, texts[3], None, None)]


def brute_bytes(rows, length):
    seen, out = set(), {}
    for key, text in sorted((r[0] if r[0] is not None else -(2**63), r[1] or "") for r in rows):
        data, gone = text.encode(), set()
        for i in range(len(data) - length + 1):
            if data[i : i + length] in seen:
                gone |= set(range(i, i + length))
            seen.add(data[i : i + length])
        out[key] = (len(data), bytes(b for i, b in enumerate(data) if i not in gone))
    return out


def brute_words(rows, length):
    seen, out = set(), {}
    for key, text in sorted((r[0] if r[0] is not None else -(2**63), r[1] or "") for r in rows):
        words, gone = text.encode().split(), set()
        own = [tuple(words[i : i + length]) for i in range(len(words) - length + 1)]
        for i, w in enumerate(own):
            if w in seen:
                gone |= set(range(i, i + length))
        seen |= set(own)
        out[key] = (len(words), b" ".join(w for i, w in enumerate(words) if i not in gone))
    return out


@pytest.mark.parametrize("seed", range(2))
@pytest.mark.parametrize(("cut", "brute", "length"), [(cut_repeated_bytes, brute_bytes, 20), (cut_repeated_passages, brute_words, 6)])
@pytest.mark.parametrize("together", [4096, 2])
def test_cut_equals_brute_force(spark, monkeypatch, cut, brute, length, seed, together):
    monkeypatch.setattr(windows, "TOGETHER", together)  # 2: nearly all anchors are compared in parts
    rows = made_up_rows(seed)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = cut(docs, length)
    assert sorted(got.columns) == sorted(docs.columns)
    want = brute(rows, length)
    for r in got.select("doc_id", "_doc", "cut.*").collect():
        key = r.doc_id if r.doc_id is not None else -(2**63)
        assert (r.total, bytes(r.kept)) == want[key], r.doc_id
        assert r.spans == sorted(r.spans) and all(a.end < b.start for a, b in zip(r.spans, r.spans[1:]))


def test_segments_do_not_show(spark):
    """Texts longer than one segment of the scan."""
    rng = random.Random(1)
    long = "".join(rng.choices("abcdefgh ", k=150_000))
    rows = [(1, long), (2, "x" + long[70_000:140_000] + "y"), (3, long[65_400:65_700])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = {r.doc_id: r.cut for r in cut_repeated_bytes(docs, 100).collect()}
    assert [bytes(got[i].kept) for i in (2, 3)] == [b"xy", b""] and len(got[1].kept) == len(long)


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_passages])
def test_empty_table_and_kept_columns(spark, remove):
    docs = spark.createDataFrame([], "doc_id bigint, text string, cut int, spans int")
    assert remove(docs).columns == docs.columns and remove(docs).count() == 0


def test_texts_after_removal(spark):
    passage = " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame([(1, passage), (2, "new  start " + passage), (3, None), (4, "a  b")], "doc_id long, text string")
    got = {r.doc_id: r.text for r in remove_repeated_passages(docs).collect()}
    assert got == {1: passage, 2: "new start", 3: None, 4: "a  b"}
    got = {r.doc_id: r.text for r in remove_repeated_bytes(docs).collect()}
    assert got == {1: passage, 2: "new  start ", 3: None, 4: "a  b"}
    assert docs.select(F.sha2("text", 256)).first()[0] == hashlib.sha256(passage.encode()).hexdigest()


def test_a_cut_character_is_dropped(spark):
    """The last byte of the first character is the same in both texts, and so is all that follows."""
    rest = "".join(random.Random(6).choices("abcdefgh", k=120))
    docs = spark.createDataFrame([(1, "é" + rest), (2, "ok\ufffd ĩ" + rest)], "doc_id long, text string")
    assert {r.doc_id: r.text for r in remove_repeated_bytes(docs).collect()} == {1: "é" + rest, 2: "ok\ufffd "}
