"""SimHash groups against brute force over all pairs, on texts made up for the tests."""

import random

import pytest
import xxhash

from tessera.llm import simhash
from tessera.llm.components import components


def brute_print(text: str | None, size: int = 3) -> int:
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64(s, seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_groups(prints: list[int], max_bits: int) -> list[int]:
    group = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= max_bits and group[i] > group[j]:
                    group[i], changed = group[j], True
    return group


def test_fingerprints_and_groups_equal_brute_force(spark):
    rng = random.Random(5)
    base = rng.choices([f"Wort{i}É" for i in range(300)] + ["THE", "\x1cx"], k=400)
    texts = [None, "", " \n", "one", "One two", "x " * 50]
    for _ in range(40):
        words = list(base)
        for _ in range(rng.randint(0, 5)):
            words[rng.randrange(400)] = "new"
        texts.append(" ".join(words))
    docs = spark.createDataFrame([(i * 37 % 101, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, component int")
    got = {r.doc_id: r for r in simhash.near_duplicate_groups(docs).collect()}
    rows = sorted((i * 37 % 101, brute_print(t)) for i, t in enumerate(texts))
    groups = brute_groups([p for _, p in rows], 2)
    assert len(got) == len(rows)
    for (doc, fingerprint), group in zip(rows, groups, strict=True):
        assert (got[doc].fingerprint, got[doc].component_id) == (f"{fingerprint:016x}", rows[group][0])
    kept = simhash.one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {r.component_id for r in got.values()}


@pytest.mark.parametrize("max_bits", [0, 1, 2])
def test_links_connect_what_is_close(spark, max_bits):
    rng = random.Random(max_bits)
    prints = sorted({sum(1 << b for b in rng.sample(range(8), 3)) | rng.choice([0, 0xFF << 40]) for _ in range(60)})
    links = simhash.linked_fingerprints(spark.createDataFrame([(p,) for p in prints], "print long"), max_bits)
    got = {r.node: r.to for r in components(links).collect()}
    assert [prints.index(got.get(p, p)) for p in prints] == brute_groups(prints, max_bits)


def test_repeated_rows_missing_ids_and_empty_table(spark):
    schema = "doc_id long, text string, _id int"
    docs = spark.createDataFrame([(None, "a b c d", 1), (None, "a b c d", 1), (3, "other words in here", 1), (3, "other words in here", 1)], schema)
    assert sorted(simhash.one_of_each_group(docs).select("text").toPandas().text) == ["a b c d", "other words in here"]
    assert simhash.one_of_each_group(spark.createDataFrame([], schema)).count() == 0


def test_long_chain_is_one_component(spark):
    links = spark.range(1, 200).selectExpr("id as node", "id - 1 as to")
    assert {(r.node, r.to) for r in components(links).collect()} == {(i, 0) for i in range(1, 200)}
