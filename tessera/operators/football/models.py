"""Rating models: an elastic-net quadratic of rating on age, and k-means over ratings.

The regression aggregates its summary statistics in one Spark pass (for any number of dates) and
solves the two-coefficient problem from them; k-means fits with MLlib. Only sums and at most
``k`` cluster centres reach the driver.
"""

from __future__ import annotations

import datetime as dt
import itertools
import math
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Model settings of the age regression and the rating clusters.
REG_PARAM, ELASTIC_NET = 0.3, 0.8
CLUSTERS, CLUSTER_SEED = 5, 1
FEW_MATCHES = 5


def age_expr(on: Column, birth: Column) -> Column:
    """Age in years: months_between without rounding, over 12 (31-day months for the fraction,
    none when the days match or both are month ends)."""
    return F.months_between(on, birth, False) / F.lit(12.0)


def age_features(players: DataFrame, on: dt.date | str | Column) -> DataFrame:
    """Id, age and age_sq of every player with a birth date."""
    day = on if isinstance(on, Column) else F.lit(str(on)).cast("date")
    age = age_expr(day, F.col("birthDate"))
    return (
        players.filter(F.col("birthDate").isNotNull())
        .select("Id", age.alias("age"))
        .withColumn("age_sq", F.col("age") * F.col("age"))
    )


@dataclass(frozen=True)
class AgeModel:
    intercept: float | None
    coef_age: float
    coef_age_sq: float
    rows: int

    def predict(self, features: DataFrame) -> DataFrame:
        pred = (
            F.lit(self.intercept)
            + F.lit(self.coef_age) * F.col("age")
            + F.lit(self.coef_age_sq) * F.col("age_sq")
        )
        return features.select("Id", pred.cast("double").alias("predicted_rating"))


# Ages are differences of month counts; both sides are measured from this day so the power sums
# below stay small numbers.
_ORIGIN = dt.date(2000, 1, 1)


def _month_position(year, month, day) -> float:
    return 12.0 * year + month + day / 31.0


def _shift(on: dt.date, birth_month_end_day: int) -> float:
    """Age in months, less the player's own term, for a birth day group: 0 for ordinary birth
    days, else the day number of a month-end birth (28-31)."""
    s = _month_position(on.year, on.month, on.day) - _month_position(
        _ORIGIN.year, _ORIGIN.month, _ORIGIN.day
    )
    on_month_end = (on + dt.timedelta(days=1)).month != on.month
    if on_month_end and birth_month_end_day > 0:
        s += (birth_month_end_day - on.day) / 31.0  # both month ends: no day fraction
    return s / 12.0


def age_moments(profiles: DataFrame) -> list[dict]:
    """One Spark aggregation over the profiles with a birth date: per birth-day group, the count
    and the sums of B^k (k <= 4), y, y^2, B*y and B^2*y, where B is the birth's month position
    (from the origin) in years and y the rating. At most five rows reach the driver."""
    b = F.col("birthDate")
    pos = (
        F.lit(12.0) * F.year(b) + F.month(b) + F.dayofmonth(b) / F.lit(31.0)
        - F.lit(_month_position(_ORIGIN.year, _ORIGIN.month, _ORIGIN.day))
    ) / F.lit(12.0)
    group = F.when(F.last_day(b) == b, F.dayofmonth(b)).otherwise(F.lit(0))
    base = profiles.filter(b.isNotNull()).select(
        group.alias("g"), pos.alias("B"), F.col("rating").cast("double").alias("y")
    )
    B, y = F.col("B"), F.col("y")
    rows = base.groupBy("g").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.sum(B ** k).alias(f"S{k}") for k in (1, 2, 3, 4)],
        F.sum(y).alias("Y"), F.sum(y * y).alias("YY"),
        F.sum(B * y).alias("T1"), F.sum(B * B * y).alias("T2"),
    ).collect()
    return [r.asDict() for r in rows]


def _moments_at(groups: list[dict], on: dt.date) -> dict[str, float]:
    """Sums over players of u, u^2, u^3, u^4, y, y^2, u*y, u^2*y with u = age at ``on``."""
    out = dict.fromkeys(["n", "U1", "U2", "U3", "U4", "Y", "YY", "UY", "UUY"], 0.0)
    for g in groups:
        s, n = _shift(on, int(g["g"])), float(g["n"])
        S1, S2, S3, S4 = g["S1"], g["S2"], g["S3"], g["S4"]
        out["n"] += n
        out["U1"] += n * s - S1
        out["U2"] += n * s * s - 2 * s * S1 + S2
        out["U3"] += n * s ** 3 - 3 * s * s * S1 + 3 * s * S2 - S3
        out["U4"] += n * s ** 4 - 4 * s ** 3 * S1 + 6 * s * s * S2 - 4 * s * S3 + S4
        out["Y"] += g["Y"]
        out["YY"] += g["YY"]
        out["UY"] += s * g["Y"] - g["T1"]
        out["UUY"] += s * s * g["Y"] - 2 * s * g["T1"] + g["T2"]
    return out


def _best_signs(cov: list[list[float]], cy: list[float], l1: float, l2: float) -> list[float]:
    """Minimizes w'(cov)w / 2 - cy'w + l1 * |w| + l2 * w'w / 2 for at most two coefficients. With the
    signs given this is a linear system, so the best of all sign patterns is the exact answer."""
    best, least = [0.0] * len(cy), 0.0
    for signs in itertools.product((-1, 0, 1), repeat=len(cy)):
        on = [j for j, s in enumerate(signs) if s]
        a = [[cov[j][k] + (l2 if j == k else 0.0) for k in on] for j in on]
        c = [cy[j] - l1 * signs[j] for j in on]
        det = a[0][0] * a[1][1] - a[0][1] * a[1][0] if len(on) == 2 else a[0][0] if on else 0.0
        if det <= 0:
            continue
        found = [(c[0] * a[1][1] - c[1] * a[0][1]) / det, (c[1] * a[0][0] - c[0] * a[1][0]) / det] if len(on) == 2 else [c[0] / det]
        if all(x * signs[j] >= 0 for x, j in zip(found, on, strict=True)):
            loss = -sum(x * y for x, y in zip(found, c, strict=True)) / 2
            if loss < least:
                least, best = loss, [found[on.index(j)] if j in on else 0.0 for j in range(len(cy))]
    return best


def _elastic_net(m: dict[str, float], reg: float, l1: float) -> AgeModel:
    """Minimize (1/2n) sum (y - b0 - a*age - b*age^2)^2 + reg * (l1 * |w| + (1 - l1) / 2 * w^2),
    w the coefficients on features scaled to unit (sample) standard deviation, from the
    2x2 statistics."""
    n = m["n"]
    if n == 0:
        return AgeModel(None, 0.0, 0.0, 0)
    mu = [m["U1"] / n, m["U2"] / n]
    ybar = m["Y"] / n
    cov = [
        [m["U2"] / n - mu[0] * mu[0], m["U3"] / n - mu[0] * mu[1]],
        [m["U3"] / n - mu[0] * mu[1], m["U4"] / n - mu[1] * mu[1]],
    ]
    cy = [m["UY"] / n - mu[0] * ybar, m["UUY"] / n - mu[1] * ybar]
    sd = [math.sqrt(max(cov[j][j], 0.0) * n / (n - 1)) if n > 1 else 0.0 for j in (0, 1)]
    live = [j for j in (0, 1) if sd[j] > 0]
    w = _best_signs([[cov[j][k] / (sd[j] * sd[k]) for k in live] for j in live], [cy[j] / sd[j] for j in live], reg * l1, reg * (1 - l1))
    w = [w[live.index(j)] if j in live else 0.0 for j in (0, 1)]
    coef = [w[j] / sd[j] if sd[j] > 0 else 0.0 for j in (0, 1)]
    return AgeModel(ybar - coef[0] * mu[0] - coef[1] * mu[1], coef[0], coef[1], int(n))


def fit_age_models(
    profiles: DataFrame, dates: list, reg_param: float = REG_PARAM, elastic_net: float = ELASTIC_NET
) -> dict:
    """The age model at each date, from a single aggregation over the profiles.

    Age at a date is the date's month position less the birth's (with a fixed correction for
    month-end births), so every date's sums of age powers follow exactly from per-group power
    sums of the birth positions; only those sums (at most five rows) reach the driver, where each
    date's two-coefficient elastic net is solved.
    """
    groups = age_moments(profiles)
    out = {}
    for d in dates:
        day = d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))
        out[d] = _elastic_net(_moments_at(groups, day), reg_param, elastic_net)
    return out


def fit_age_model(
    profiles: DataFrame,
    on: dt.date | str,
    reg_param: float = REG_PARAM,
    elastic_net: float = ELASTIC_NET,
) -> AgeModel:
    """Regress profile rating on age and age squared at date ``on`` (features standardized)."""
    return fit_age_models(profiles, [on], reg_param, elastic_net)[on]


def _nearest(rating: Column, centres: list[float]) -> Column:
    """Index of the nearest centre; equidistant ratings go to the lower centre."""
    best = F.lit(0)
    best_d = F.abs(rating - F.lit(centres[0]))
    for i, c in enumerate(centres[1:], start=1):
        d = F.abs(rating - F.lit(c))
        best = F.when(d < best_d, F.lit(i)).otherwise(best)
        best_d = F.least(best_d, d)
    return best


def cluster_ratings(
    profiles: DataFrame, k: int = CLUSTERS, seed: int = CLUSTER_SEED
) -> DataFrame:
    """Id, rating and cluster: a k-means partition of the ratings.

    MLlib's k-means (k-means|| start, ``seed``) places the centres; refinement rounds then move
    each centre to the mean of its members until no member changes, so every player sits in a
    nearest cluster whose centre is its members' mean. Empty clusters are dropped and the rest
    numbered 0, 1, ... by ascending centre. Each round collects at most ``k`` means. Without
    players there are no rows.
    """
    pts = profiles.select("Id", F.col("rating").cast("double").alias("rating"))
    if pts.isEmpty():
        return pts.withColumn("cluster", F.lit(0))
    vec = VectorAssembler(inputCols=["rating"], outputCol="features").transform(pts)
    model = KMeans(k=k, seed=seed, featuresCol="features").fit(vec)
    centres = sorted({float(c[0]) for c in model.clusterCenters()})
    sizes: list[int] = []
    while True:
        # Each round lowers the spread, so the sizes settle; sums of floats may differ in the last place.
        assigned = pts.withColumn("cluster", _nearest(F.col("rating"), centres))
        rows = sorted(assigned.groupBy("cluster").agg(F.avg("rating").alias("m"), F.count("*").alias("n")).collect(), key=lambda r: r["m"])
        before, centres, sizes = (centres, sizes), [float(r["m"]) for r in rows], [r["n"] for r in rows]
        if sizes == before[1] and all(math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12) for a, b in zip(centres, before[0], strict=True)):
            break
    return pts.withColumn("cluster", _nearest(F.col("rating"), centres).cast("int"))


def cluster_means(clustered: DataFrame) -> DataFrame:
    """Members and mean rating per cluster."""
    return clustered.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("players"), F.avg("rating").alias("mean_rating")
    )


def effective_ratings(
    profiles: DataFrame, cluster_mean: DataFrame, clustered: DataFrame, predicted: DataFrame,
    few: int = FEW_MATCHES,
) -> DataFrame:
    """Cluster mean for players with fewer than ``few`` matches, else the age-model prediction."""
    means = clustered.select("Id", "cluster").join(
        cluster_mean.select("cluster", "mean_rating"), "cluster"
    )
    joined = (
        profiles.select("Id", "no_of_matches_played")
        .join(means.select("Id", "mean_rating"), "Id", "left")
        .join(predicted, "Id", "left")
    )
    eff = F.when(F.col("no_of_matches_played") < few, F.col("mean_rating")).otherwise(
        F.col("predicted_rating")
    )
    return joined.select("Id", eff.alias("effective_rating"))
