"""How likely each shot was to score, learned from all shots."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.columns import has_tag
from tessera.operators.football import events as ev
from tessera.operators.football.possession import first_arrivals

#: Metres of a pitch for one hundredth of its length and width, and from the middle of the goal to a post.
LENGTH, WIDTH, POST = 1.05, 0.68, 3.66


def shots(match_events: DataFrame) -> DataFrame:
    """Each shot with a known place once, as it first arrived: ``player_Id``, ``distance`` from the goal
    in tens of metres, ``angle`` between the posts in radians, and ``goal``."""
    # A corrected event may have begun or ceased to be a shot, so all arrivals of such ids are compared.
    ids = match_events.where(F.col("eventId") == ev.SHOT).select("id").distinct()
    goal = (has_tag("tags", ev.ACCURATE) & has_tag("tags", ev.GOAL)).alias("goal")
    first = first_arrivals(match_events.join(ids, "id", "left_semi"), "playerId", "eventId", F.get("positions", F.lit(0)).alias("place"), goal)
    x, y = LENGTH * (100 - F.col("place.x")), WIDTH * (F.col("place.y") - 50)
    to_post = lambda post: (F.lit(post) - y, -x)
    (y1, x1), (y2, x2) = to_post(-POST), to_post(POST)
    angle = F.abs(F.atan2(x1 * y2 - x2 * y1, x1 * x2 + y1 * y2))
    return first.where((F.col("eventId") == ev.SHOT) & x.isNotNull() & y.isNotNull()).select(
        F.col("playerId").alias("player_Id"), (F.hypot(x, y) / 10).alias("distance"), angle.alias("angle"), "goal")


def with_chances(shot_rows: DataFrame) -> DataFrame:
    """Add the ``chance`` that a shot with its distance and angle scores.

    A logistic regression over all ``shot_rows``, which should be stored, as it reads them many times.
    Its penalty is half the sum of the squared weights, whatever the number of shots. With only goals
    or only misses, each chance is 1 or 0.
    """
    total, goals = shot_rows.agg(F.count("*"), F.count_if("goal")).first()
    if goals in (0, total):
        return shot_rows.withColumn("chance", F.col("goal").cast("double"))
    rows = VectorAssembler(inputCols=["distance", "angle"], outputCol="features").transform(shot_rows.withColumn("label", F.col("goal").cast("double")))
    model = LogisticRegression(regParam=1 / total, standardization=False, tol=1e-14, maxIter=1000).fit(rows)
    return model.transform(rows).select(*shot_rows.columns, vector_to_array("probability")[1].alias("chance"))


def expected_goals(shot_rows: DataFrame) -> DataFrame:
    """Per player, shots, goals, and the goals that an average player scores from the same places."""
    return with_chances(shot_rows).groupBy("player_Id").agg(
        F.count("*").alias("shots"), F.count_if("goal").alias("goals"), F.sum("chance").alias("expected_goals"))
