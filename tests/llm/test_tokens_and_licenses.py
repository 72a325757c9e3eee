import os
import random
import textwrap

from tessera.llm import licenses, seams, token_counts


def brute_count(word, pieces, unknown):
    """Best split by trying all of them."""
    if not word:
        return 0.0, 0
    options = []
    for size in range(1, len(word) + 1):
        head = word[:size]
        rest = brute_count(word[size:], pieces, unknown)
        if head in pieces:
            options.append((pieces[head] + rest[0], rest[1] - 1))
        elif size == 1:
            n = len(head.encode())
            options.append((n * unknown + rest[0], rest[1] - n))
    return max(options)


def test_counts_equal_all_splits():
    rng = random.Random(3)
    letters = token_counts.SPACE + "abé\U0001f600"
    pieces = {"".join(rng.choices(letters[:4], k=rng.randint(1, 4))): float(-rng.randint(1, 40)) for _ in range(40)}
    words = {"".join(rng.choices(letters[1:], k=rng.randint(1, 9))) for _ in range(200)}
    got = token_counts.count_pieces(words, token_counts.trie_of(pieces.items()), -60.0)
    assert got == {w: -brute_count(token_counts.SPACE + w, pieces, -60.0)[1] for w in words}


def test_documents_sum_their_words(spark):
    pieces = {token_counts.SPACE: -3.0, "a": -2.0, "b": -2.0, "ab": -1.0, token_counts.SPACE + "ab": -1.0}
    docs = spark.createDataFrame([(1, None), (2, " \n"), (3, "ab  abab\nb"), (4, "ab " * 900_000), (4, "é")], "doc_id long, text string")
    got = [r[0] for r in docs.select(token_counts.token_count(docs.text, pieces)).collect()]
    assert got == [0, 3, 1 + 1 + 2 + 1 + 1, 900_001, 3]


def test_white_space_counts_as_in_a_split_of_the_whole_text(spark, monkeypatch):
    rng, space = random.Random(5), token_counts.SPACE
    pieces = {space: -9.0, space * 2: -9.0, space * 4: -9.0, space + "a": -2.0, "a": -3.0, "b": -3.0, "ab": -4.0, "b;\r": -4.0, ";": -5.0, "ba": -1.0}
    texts = ["".join(rng.choices("ab;\r\n\t  é", k=rng.randint(1, 14))) for _ in range(150)] + ["a" + " " * 7 + "\n", "\n\n"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r[0]: r[1] for r in rows.select("text", token_counts.token_count(rows.text, pieces)).collect()}
    whole = {t: space + t.replace(" ", space) for t in texts}
    counts = token_counts.count_pieces(whole.values(), token_counts.trie_of(pieces.items()), -19.0, before="")
    assert got == {t: counts[w] for t, w in whole.items()}
    monkeypatch.setattr(seams, "BLOCK", 3)
    cut = seams.Seams(pieces)
    assert all("".join(w for part in cut.parts(t) for w in part) == t for t in texts)
    assert [w for part in cut.parts("aaabababa") for w in part] == ["a", "a", "abababa"]


def test_vocabulary_file():
    pieces = token_counts.vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    assert len(pieces) > 30_000 and token_counts.SPACE + "the" in pieces and "<0x0A>" not in pieces


def test_notices_are_found_with_their_wording(spark):
    filler = "".join(random.Random(1).choices("abcde fgh ", k=20_000))
    rows = [
        (1, f"{filler}\nReleased under the MIT License.\n{filler} licensed under cc by-nc  4.0. {filler}"),
        (2, "This work is licensed under the GNU General Public License, version 3."),
        (3, "This fine work is licensed under the GNU General Public License, version 2."),
        (4, "He lost his driving license and walked home."), (5, None), (6, ""), (6, "LICENSE " * 500),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("license", docs_clash())
    got = [(r.doc_id, r.license, r.missing, r.added) for r in licenses.license_notices(docs).collect()]
    assert got == [(1, "MIT", [], []), (1, "CC-BY-NC-4.0", [], []), (2, "GPL-3.0", [], []), (3, "GPL-2.0", [], ["fine"])]
    assert licenses.license_notices(docs.limit(0)).count() == 0


def test_all_notices_and_full_texts_are_found(spark):
    mit, apache = licenses.NOTICES["MIT"], licenses.NOTICES["Apache-2.0"]
    comment = lambda text: "/*\n * " + "\n * ".join(textwrap.wrap(text, 60)) + "\n */\nint x;\n"
    rows = [(0, f"{mit} {apache}"), (1, f"{apache} {mit} {mit} Or: {licenses.NOTICES['GPL-3.0']} {licenses.NOTICES['GPL-2.0']}"), (2, comment(apache))]
    rows += [(i, comment("Copyright A. Nobody. " + text)) for i, text in enumerate(licenses.TEXTS.values(), 3)] + [(99, comment(licenses.TEXTS["ISC"]) + mit)]
    got = {}
    for r in licenses.license_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        got.setdefault(r.doc_id, []).append(r.license)
    assert got == {0: ["MIT", "Apache-2.0"], 1: ["Apache-2.0", "MIT", "MIT", "GPL-3.0", "GPL-2.0"], 2: ["Apache-2.0"],
                   **{i: [name] for i, name in enumerate(licenses.TEXTS, 3)}, 99: ["ISC", "MIT"]}


def test_the_size_saved_decides_which_notice_is_tried(monkeypatch):
    texts = [f"Some words before. {n} Some words after." for n in licenses.NOTICES.values()]
    find = lambda text: [n["license"] for n in licenses.find_notices(text, licenses.NOTICES)]
    assert [find(t) for t in texts] == [[name] for name in licenses.NOTICES]

    class Constant:
        def compress(self, data):
            return b"x" * 10

    monkeypatch.setattr(licenses, "_compressors", lambda notices: [Constant()] * (len(notices) + 1))
    assert [find(t) for t in texts] == [[]] * len(texts)


def docs_clash():
    from pyspark.sql import functions as F

    return F.lit("a column of the input")
