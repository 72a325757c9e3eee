"""Request queries: parse, route and answer request files against the football tables."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.football import events as ev
from tessera.operators.football import models as md
from tessera.operators.football import requests as rq
from tessera.plans import football as fb
from tessera.plans.common import load, materialize
from tessera.session import new_run_dir
from tessera.sources.text import write_responses


def routed(spark: SparkSession, sf_dir: str) -> DataFrame:
    return rq.route_requests(rq.parse_requests(load(spark, sf_dir, "requests")))


def parse_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    return rq.parse_requests(load(spark, sf_dir, "requests")).drop("has_req_type")


def request_routing(spark: SparkSession, sf_dir: str) -> DataFrame:
    return routed(spark, sf_dir).select("request_id", "kind")


def resolve_player_names(spark: SparkSession, sf_dir: str) -> DataFrame:
    return rq.resolve_player_names(routed(spark, sf_dir), load(spark, sf_dir, "players"))


def squad_validation(spark: SparkSession, sf_dir: str) -> DataFrame:
    return rq.squad_validation(routed(spark, sf_dir), load(spark, sf_dir, "players"))


def _is_calendar_date(text: str | None) -> bool:
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return False
    try:
        dt.date.fromisoformat(text)
    except ValueError:
        return False
    return True


def ratings_at_request_dates(spark: SparkSession, sf_dir: str, r: DataFrame) -> DataFrame:
    """(Id, date, effective_rating) for every squad member at its request's date.

    The age models of all distinct request dates come from one aggregation over the profiles;
    the coefficients are then joined to the members by date, so no player is paired with a date
    it was not asked about.
    """
    players = load(spark, sf_dir, "players")
    members = rq.resolved_members(r, players).filter(F.col("Id").isNotNull())
    wanted = members.select("Id", "date").distinct()
    day = F.try_to_date(F.col("date"), "yyyy-MM-dd")
    dates = [row["date"] for row in wanted.where(day.isNotNull() & (F.length("date") == 10)).select("date").distinct().collect()]
    prof = fb.profiles(spark, sf_dir)
    fitted = md.fit_age_models(prof, sorted(d for d in dates if _is_calendar_date(d)))
    coefs = [(d, m.intercept, m.coef_age, m.coef_age_sq) for d, m in fitted.items()]
    coef_df = spark.createDataFrame(
        coefs, "date string, intercept double, coef_age double, coef_age_sq double"
    )
    clustered = md.cluster_ratings(prof)
    means = md.cluster_means(clustered)
    cluster_of = clustered.select("Id", "cluster").join(means.select("cluster", "mean_rating"), "cluster")
    age = md.age_expr(F.try_to_date(F.col("date"), "yyyy-MM-dd"), F.col("birthDate"))
    predicted = (
        F.col("intercept") + F.col("coef_age") * F.col("_age")
        + F.col("coef_age_sq") * F.col("_age") * F.col("_age")
    )
    j = (
        wanted.join(players.select("Id", "birthDate"), "Id", "left")
        .join(coef_df, "date", "left")
        .join(prof.select("Id", "no_of_matches_played"), "Id", "left")
        .join(cluster_of.select("Id", "mean_rating"), "Id", "left")
        .withColumn("_age", age)
    )
    eff = F.when(F.col("no_of_matches_played") < md.FEW_MATCHES, F.col("mean_rating")).otherwise(
        predicted
    )
    return j.select("Id", "date", eff.alias("effective_rating"))


def _team_strength(spark: SparkSession, sf_dir: str, r: DataFrame) -> DataFrame:
    return rq.team_strength(
        r, load(spark, sf_dir, "players"), fb.chemistry(spark, sf_dir),
        ratings_at_request_dates(spark, sf_dir, r),
    )


def team_strength(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _team_strength(spark, sf_dir, routed(spark, sf_dir))


def _predictions(spark: SparkSession, sf_dir: str, r: DataFrame) -> DataFrame:
    return rq.win_chances(r, load(spark, sf_dir, "players"), _team_strength(spark, sf_dir, r))


def win_prediction_responses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Winning chances per prediction request, also written as one JSON response per request."""
    out = _predictions(spark, sf_dir, routed(spark, sf_dir))
    path = new_run_dir(spark, "prediction-responses")
    write_responses(out, path)
    return spark.read.schema(out.schema).json(path)


def _player_reports(spark: SparkSession, sf_dir: str, r: DataFrame) -> DataFrame:
    return rq.player_reports(r, load(spark, sf_dir, "players"), fb.facts(spark, sf_dir))


def player_report_responses(spark: SparkSession, sf_dir: str) -> DataFrame:
    out = _player_reports(spark, sf_dir, routed(spark, sf_dir))
    path = new_run_dir(spark, "player-responses")
    write_responses(out, path)
    return spark.read.schema(out.schema).json(path)


def match_facts_with_names(spark: SparkSession, sf_dir: str) -> DataFrame:
    return rq.facts_with_names(
        fb.facts(spark, sf_dir), load(spark, sf_dir, "players"), load(spark, sf_dir, "teams")
    ).select(
        "match_date", "label", "player_Id", "team_Id", "player_name", "team_name",
        "no_of_goals", "no_of_own_goals", "yellow_card", "red_card",
    )


def _match_reports(spark: SparkSession, sf_dir: str, r: DataFrame) -> DataFrame:
    named = rq.facts_with_names(
        fb.facts(spark, sf_dir), load(spark, sf_dir, "players"), load(spark, sf_dir, "teams")
    )
    return rq.match_reports(r, named, ev.match_results(load(spark, sf_dir, "matches")))


def match_report_responses(spark: SparkSession, sf_dir: str) -> DataFrame:
    out = _match_reports(spark, sf_dir, routed(spark, sf_dir))
    path = new_run_dir(spark, "match-responses")
    write_responses(out, path)
    return spark.read.schema(out.schema).json(path)


def answer_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One response per request, with its status; each kind is answered by its own job and a
    failing request only gets its own failure status."""
    return answer(spark, sf_dir, load(spark, sf_dir, "requests")).select("request_id", "kind", "status")


def _answered(spark: SparkSession, sf_dir: str, requests: DataFrame) -> tuple[DataFrame, ...]:
    """The routed requests and the stored results of each kind."""
    r = materialize(spark, rq.route_requests(rq.parse_requests(requests)), "routed-requests")
    jobs = ((_predictions, "predictions"), (_player_reports, "player-reports"), (_match_reports, "match-reports"))
    return r, *(materialize(spark, job(spark, sf_dir, r), label) for job, label in jobs)


def answer(spark: SparkSession, sf_dir: str, requests: DataFrame) -> DataFrame:
    """Answers to ``requests`` (a table, or files read by ``read_request_files``) from the tables in
    ``sf_dir``, written as one JSON object each, with the result, and read back."""
    r, *results = _answered(spark, sf_dir, requests)
    out = rq.with_results(rq.answer_statuses(r, *results), *results)
    path = new_run_dir(spark, "responses")
    write_responses(out, path)
    return spark.read.schema(out.schema).json(path)


def results(spark: SparkSession, sf_dir: str, requests: DataFrame) -> DataFrame:
    """The complete result of each of ``requests``, as in :func:`answer`, with the cards of everyone who played."""
    full = ev.full_match_stats(load(spark, sf_dir, "matches"), load(spark, sf_dir, "match_events"))
    return rq.complete_results(*_answered(spark, sf_dir, requests), rq.cards_by_match(full, load(spark, sf_dir, "players")))


def request_results(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The complete result of every request, written as one JSON object each and read back."""
    out = results(spark, sf_dir, load(spark, sf_dir, "requests"))
    path = new_run_dir(spark, "request-results")
    write_responses(out, path)
    return spark.read.schema(out.schema).json(path)
