"""Properties: results do not depend on row order or partitioning; chemistry is symmetric;
ranks stay at least 0.15."""

import os

import pytest
from pyspark.sql import functions as F

from tessera.operators import links as lk
from tessera.operators import sketches as sk
from tessera.operators.football import events as ev
from tessera.plans import football
from tessera.plans.common import load
from tests.compare import spark_rows


def shuffled(df, n):
    return df.repartition(n).orderBy(F.rand(seed=n))


@pytest.mark.parametrize("n", [1, 7])
def test_operators_ignore_row_order_and_partitions(spark, data_root, n):
    folder = os.path.join(data_root, "odd")
    m, e = load(spark, folder, "matches"), load(spark, folder, "match_events")
    lines, links_raw = load(spark, folder, "drawings"), load(spark, folder, "link_lines")
    cases = [
        (ev.player_match_stats(m, e), ev.player_match_stats(shuffled(m, n), shuffled(e, n))),
        (sk.word_country_recognition(lines), sk.word_country_recognition(shuffled(lines, n))),
        (lk.node_degrees(lk.parse_links(links_raw)), lk.node_degrees(lk.parse_links(shuffled(links_raw, n)))),
    ]
    for a, b in cases:
        assert sorted(spark_rows(a), key=repr) == sorted(spark_rows(b), key=repr)


def test_chemistry_is_symmetric(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    chem = {(r["player_1"], r["player_2"]): r["chemistry"] for r in football.player_chemistry(spark, folder).collect()}
    assert all(chem.get((b, a)) == pytest.approx(v) for (a, b), v in chem.items())


def test_ranks_at_least_base(spark, data_root):
    from tessera.plans import links
    folder = os.path.join(data_root, "sf0.001")
    assert links.pagerank_converged(spark, folder).agg(F.min("rank")).first()[0] >= 0.15
