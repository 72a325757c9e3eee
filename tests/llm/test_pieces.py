"""Exact round trips, splits against all possible ones, and the library's own decoder."""

import random

import sentencepiece
from pyspark.sql import functions as F

from tessera.llm import pieces
from tests.llm.test_tokens_and_licenses import brute_count


def test_round_trip(spark):
    rng = random.Random(1)
    texts = [None, "", " ", "   two  spaces ", "new\nline\t\r\x00", "\U0001f600é ñandú Straße", "the quick brown fox", "x" * 5000, "ab " * 3000, "中文 字"]
    texts += ["".join(rng.choices(["the ", "ing", " de", "é", "\n", "ß7", "Qu", " "], k=rng.randint(1, 200))) for _ in range(30)]
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(None, "no id", 1), (5, texts[5], 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, block int")
    out = pieces.encode(docs, pieces.model_path(), block_bytes=400)
    got = out.withColumn("text", pieces.decode(F.col("token_ids"), pieces.model_path())).collect()
    assert sorted((str(r.doc_id), str(r.text)) for r in got) == sorted((str(r[0]), str(r[1])) for r in rows)
    model = sentencepiece.SentencePieceProcessor(model_file=pieces.model_path())
    assert all(model.decode(r.token_ids) == r.text for r in got if r.text and "\x00" not in r.text)
    assert pieces.encode(docs.limit(0), pieces.model_path()).count() == 0


def test_best_split(spark):
    rng = random.Random(4)
    scores = {"".join(rng.choices("abc", k=rng.randint(1, 4))): float(-rng.randint(1, 40)) for _ in range(30)}
    scores.pop("c", None)
    table = spark.createDataFrame([(p, i, s) for i, (p, s) in enumerate(scores.items(), 1)], "piece string, id int, score double")
    words = spark.createDataFrame([("".join(rng.choices("abc", k=rng.randint(1, 9))), i) for i in range(80)], "word string, n int").dropDuplicates(["word"])
    names = {i: p for i, p in enumerate(scores, 1)}
    unknown = min(scores.values()) - 10
    for r in pieces.encode_words(words, table, list(range(1000, 1256))).collect():
        split = [names.get(i) or chr(i - 1000) for i in r.ids]
        assert "".join(split) == r.word
        assert sum(scores.get(p, unknown) for p in split) == brute_count(r.word, scores, unknown)[0]


def test_ids_are_the_best_split_of_the_whole_text(spark):
    rng = random.Random(7)
    texts = ["if x:\n" + " " * 15 + "return", "internationalisation" * 9, "-" * 300, "https://example.org/" + "ab-cd/" * 30, "(«a».)\r\n\t b", "é  中文" * 20]
    texts += ["".join(rng.choices(["the", "ing", "  ", "    ", ";\r\n", "”,", "é", "12", "Qu", " "], k=60)) for _ in range(20)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows, byte_ids = pieces.read_pieces(spark, pieces.model_path())
    table = {r.piece: (r.id, r.score) for r in rows.collect()}
    got = {r.doc_id: r.token_ids for r in pieces.encode(docs, pieces.model_path()).collect()}
    assert got == {i: pieces.best_split("▁" + t.replace(" ", "▁"), table, byte_ids) for i, t in enumerate(texts)}
    assert len(got[0]) < 12
