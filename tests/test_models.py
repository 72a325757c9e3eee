"""Rating models: k-means partition properties and the elastic-net age model's objective."""

import os

import numpy as np
import pytest

from tessera.operators.football import models as md
from tessera.plans import football


def test_separated_groups_are_recovered(spark):
    ratings = [0.1, 0.11, 0.12, 0.5, 0.52, 0.9, 0.91, 0.9, 0.1]
    prof = spark.createDataFrame(list(enumerate(ratings)), "Id bigint, rating double")
    got = {r["Id"]: r["cluster"] for r in md.cluster_ratings(prof).collect()}
    groups = {}
    for i, r in enumerate(ratings):
        groups.setdefault(round(r, 0) if r > 0.3 else 0.0, set()).add(got[i])
    assert max(got.values()) <= 4
    # equal ratings share a cluster and clusters are numbered by ascending centre
    assert got[0] == got[8] and got[5] == got[7]
    assert got[0] < got[3] < got[5]


def test_constant_ratings_give_one_cluster(spark):
    prof = spark.createDataFrame([(i, 0.5) for i in range(10)], "Id bigint, rating double")
    assert {r["cluster"] for r in md.cluster_ratings(prof).collect()} == {0}


def test_partition_is_a_kmeans_fixed_point(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    rows = football.player_rating_clusters(spark, folder).collect()
    centres = {}
    for r in rows:
        centres.setdefault(r["cluster"], []).append(r["rating"])
    means = {c: float(np.mean(v)) for c, v in centres.items()}
    assert sorted(means) == list(range(len(means))) and len(means) <= 5
    assert [means[c] for c in sorted(means)] == sorted(means.values())
    for r in rows:
        d = {c: abs(r["rating"] - m) for c, m in means.items()}
        assert d[r["cluster"]] <= min(d.values()) + 1e-12


def objective(x, y, b0, a, b, lam=0.3, alpha=0.8):
    s = x.std(axis=0, ddof=1)
    resid = y - b0 - x @ np.array([a, b])
    w = np.array([a, b]) * s
    return (resid ** 2).sum() / (2 * len(y)) + lam * (alpha * np.abs(w).sum() + (1 - alpha) / 2 * (w ** 2).sum())


def brute_minimum(x, y, lam=0.3, alpha=0.8, sweeps=5000):
    """Coordinate descent on standardized features, for comparison."""
    mu, s = x.mean(axis=0), x.std(axis=0, ddof=1)
    z = (x - mu) / s
    yc = y - y.mean()
    w = np.zeros(2)
    n = len(y)
    for _ in range(sweeps):
        for j in range(2):
            r = yc - z @ w + z[:, j] * w[j]
            rho = (z[:, j] * r).sum() / n
            zz = (z[:, j] ** 2).sum() / n
            w[j] = np.sign(rho) * max(abs(rho) - lam * alpha, 0) / (zz + lam * (1 - alpha))
    coef = w / s
    return y.mean() - mu @ coef, coef


def test_age_model_objective_is_near_its_minimum(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    feats = football.age_features(spark, folder).join(
        football.profiles(spark, folder).select("Id", "rating"), "Id"
    ).collect()
    x = np.array([[r["age"], r["age_sq"]] for r in feats])
    y = np.array([r["rating"] for r in feats])
    m = football.age_rating_model(spark, folder).first()
    assert m["rows"] == len(y)
    b0, coef = brute_minimum(x, y)
    best = objective(x, y, b0, *coef)
    ours = objective(x, y, m["intercept"], m["coef_age"], m["coef_age_sq"])
    assert ours - best <= 1e-4


def test_exact_quadratic_is_recovered_without_penalty(spark):
    ages = np.linspace(18, 38, 40)
    rating = 0.2 + 0.03 * ages - 0.0005 * ages ** 2
    import datetime as dt
    on = dt.date(2019, 6, 1)
    births = [dt.date(on.year - int(a), on.month, on.day) for a in ages]
    prof = spark.createDataFrame(
        [(i, b, float(0.2 + 0.03 * (on.year - b.year) - 0.0005 * (on.year - b.year) ** 2))
         for i, b in enumerate(births)],
        "Id bigint, birthDate date, rating double",
    )
    m = md.fit_age_model(prof, on, reg_param=0.0, elastic_net=0.0)
    assert m.coef_age == pytest.approx(0.03, abs=1e-6)
    assert m.coef_age_sq == pytest.approx(-0.0005, abs=1e-7)
    assert rating is not None


def test_effective_rating_rule(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    eff = {r["Id"]: r["effective_rating"] for r in football.effective_ratings(spark, folder).collect()}
    prof = {r["Id"]: r for r in football.profiles(spark, folder).collect()}
    means = {r["cluster"]: r["mean_rating"] for r in football.cluster_mean_ratings(spark, folder).collect()}
    clusters = {r["Id"]: r["cluster"] for r in football.player_rating_clusters(spark, folder).collect()}
    pred = {r["Id"]: r["predicted_rating"] for r in football.predicted_ratings(spark, folder).collect()}
    for i, p in prof.items():
        want = means[clusters[i]] if p["no_of_matches_played"] < 5 else pred.get(i)
        assert eff[i] == pytest.approx(want) if want is not None else eff[i] is None


def test_age_model_uses_the_same_age_as_the_features(spark):
    import datetime as dt
    import random

    rnd = random.Random(7)
    births = [dt.date(1980, 1, 31), dt.date(1984, 2, 29), dt.date(1990, 6, 30), dt.date(1991, 4, 1)]
    births += [dt.date(1975 + rnd.randrange(25), rnd.randrange(1, 13), rnd.randrange(1, 29)) for _ in range(60)]
    prof = spark.createDataFrame(
        [(i, b, rnd.random()) for i, b in enumerate(births)], "Id bigint, birthDate date, rating double"
    )
    for on in (dt.date(2019, 6, 1), dt.date(2019, 2, 28), dt.date(2020, 4, 30)):
        feats = md.age_features(prof, on).join(prof.select("Id", "rating"), "Id").collect()
        x = np.array([[1.0, r["age"], r["age_sq"]] for r in feats])
        y = np.array([r["rating"] for r in feats])
        want = np.linalg.lstsq(x, y, rcond=None)[0]
        m = md.fit_age_model(prof, on, reg_param=0.0, elastic_net=0.0)
        assert [m.intercept, m.coef_age, m.coef_age_sq] == pytest.approx(list(want), rel=1e-5, abs=1e-7)
