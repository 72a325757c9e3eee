"""Questions and documents are made up for the tests."""

import random

from tessera.llm.decontamination import contaminated, without_benchmarks

QUESTION = "A train leaves for Hamburg at 80 km per hour while Anna drives 30 miles to Hamburg. When does Anna see the train if 80 cars wait?"


def test_copies_and_new_values_are_found(spark):
    rng = random.Random(1)
    filler = lambda n: " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(n))
    other = QUESTION.replace("Hamburg", "Porto").replace("80", "95").replace("Anna", "Tom").replace("km", "miles")
    mixed = QUESTION.replace("for Hamburg", "for Rome").replace("at 80", "at 7").replace("while Anna", "while Bob")
    rows = [
        (1, filler(300) + " " + QUESTION + " " + filler(50)), (2, filler(9) + ". " + other), (3, mixed), (4, filler(400)),
        (5, QUESTION[:60]), (6, None), (7, ""), (None, QUESTION), (8, QUESTION.replace(" ", "\n") * 3), (8, filler(5)), (9, "Tom " * 500), (10, "x"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as doc", "2 as words")
    items = spark.createDataFrame([(1, QUESTION), (2, filler(20)), (3, None), (4, ""), (None, QUESTION), (1, QUESTION), (5, "Tom Tom Tom Tom Tom Tom")], "item_id long, text string")
    got = {(r.doc, r.item): r for r in contaminated(docs, items).collect()}
    assert set(got) == {(1, 1), (2, 1), (8, 1)}
    assert got[1, 1].changed == 0 and got[2, 1].changed == 4 and got[2, 1].consistent == 1
    kept = without_benchmarks(docs, items)
    assert kept.columns == docs.columns and sorted(str(r.doc_id) for r in kept.collect()) == sorted(map(str, (3, 4, 5, 6, 7, None, 9, 10)))
    assert contaminated(docs.limit(0), items).count() == contaminated(docs, items.limit(0)).count() == 0


def test_copies_in_capitals_or_without_marks_are_found(spark):
    item = "Der Zug nach Hamburg. Wie lang ist die Straße bis Bremen? Anna fährt 30 km! Wann ist Anna in Bremen."
    docs = spark.createDataFrame([(1, "SO! " + item.upper()), (2, item.translate(dict.fromkeys(map(ord, ".?!")))), (3, "TOM " * 99)], "doc_id long, text string")
    items = spark.createDataFrame([(1, item), (2, item.upper())], "item_id long, text string")
    got = contaminated(docs, items).collect()
    assert sorted((r.doc, r.item, r.found, r.changed) for r in got) == [(d, i, 1.0, 0) for d in (1, 2) for i in (1, 2)]


def test_each_occurrence_is_judged_by_itself(spark):
    before = "A train leaves for Porto at 95 km per hour while Tom sleeps. "
    other = QUESTION.replace("Hamburg", "Porto").replace("80", "95")
    halves = QUESTION.replace(" When", " Think of all this for a while. When")
    rows = [(1, before + QUESTION), (2, before * 3 + other + " " + before), (3, other + " " + QUESTION), (4, halves), (5, other), (5, QUESTION)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = contaminated(docs, spark.createDataFrame([(1, QUESTION)], "item_id long, text string")).collect()
    assert sorted((r.doc, r.changed, r.consistent) for r in got) == [(1, 0, 1.0), (2, 2, 1.0), (3, 0, 1.0), (4, 0, 1.0), (5, 0, 1.0)]
