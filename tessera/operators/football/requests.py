"""Request files: parsing, routing, name resolution, squad checks and the three answers.

Requests are answered as a table: every request is a row, joined to the facts it needs, so a
batch of requests costs a few shuffles instead of one driver round trip per lookup.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.columns import variant_field, variant_string, variant_type
from tessera.operators.football import metrics

# A JSON string literal, or a comma followed only by white space and a closing brace/bracket.
# Possessive repeats need no stack, however long the text.
TRAILING_COMMA = r'("[^"\\]*+(?:\\.[^"\\]*+)*+")|,(\s*[}\]])'
ROLES = ("GK", "DF", "MD", "FW")
PREDICTION, PLAYER, MATCH, MALFORMED, UNSUPPORTED = (
    "prediction", "player", "match", "malformed", "unsupported",
)


def _string_map(v: Column) -> Column:
    as_map = F.try_variant_get(v, "$", "map<string,variant>")
    typed = F.transform_values(as_map, lambda k, x: variant_string(x))
    return F.when(variant_type(v).startswith("OBJECT"), typed)


def parse_requests(requests: DataFrame) -> DataFrame:
    """One row per distinct request_id with typed fields; trailing commas are tolerated.

    Columns: request_id, parsed, req_type, date, label, name, team1, team2 and has_req_type.
    """
    cleaned = F.regexp_replace("body", TRAILING_COMMA, "$1$2")
    wrapped = F.try_parse_json(F.concat(F.lit("["), cleaned, F.lit("]")))
    rec = F.try_variant_get(wrapped, "$[0]", "variant")
    parsed = (
        variant_type(wrapped).startswith("ARRAY<OBJECT")
        & F.try_variant_get(wrapped, "$[1]", "variant").isNull()
    )
    rt = variant_field(rec, "req_type")
    out = requests.dropDuplicates(["request_id"]).select(
        "request_id",
        F.coalesce(parsed, F.lit(False)).alias("parsed"),
        F.when(variant_type(rt) == "BIGINT", F.try_variant_get(rt, "$", "int")).alias("req_type"),
        variant_string(variant_field(rec, "date")).alias("date"),
        variant_string(variant_field(rec, "label")).alias("label"),
        variant_string(variant_field(rec, "name")).alias("name"),
        _string_map(variant_field(rec, "team1")).alias("team1"),
        _string_map(variant_field(rec, "team2")).alias("team2"),
        rt.isNotNull().alias("has_req_type"),
    )
    cols = ["req_type", "date", "label", "name", "team1", "team2", "has_req_type"]
    return out.select(
        "request_id", "parsed", *[F.when(F.col("parsed"), F.col(c)).alias(c) for c in cols]
    )


def kind_expr() -> Column:
    return (
        F.when(~F.col("parsed"), F.lit(MALFORMED))
        .when(F.col("req_type") == 1, F.lit(PREDICTION))
        .when(F.col("req_type") == 2, F.lit(PLAYER))
        .when(~F.col("has_req_type"), F.lit(MATCH))
        .otherwise(F.lit(UNSUPPORTED))
    )


def route_requests(parsed: DataFrame) -> DataFrame:
    """Add ``kind``: prediction, player, match, malformed or unsupported."""
    return parsed.withColumn("kind", kind_expr())


def squad_members(routed: DataFrame) -> DataFrame:
    """One row per member entry of each side of each prediction request (request_id, side,
    team_name, date, entry, member); a side without entries keeps one row with a null entry."""
    preds = routed.filter(F.col("kind") == PREDICTION)
    sides = preds.select(
        "request_id",
        "date",
        F.inline(
            F.array(
                F.struct(F.lit(1).alias("side"), F.col("team1").alias("team")),
                F.struct(F.lit(2).alias("side"), F.col("team2").alias("team")),
            )
        ),
    )
    members = F.map_filter(F.col("team"), lambda k, v: k != F.lit("name"))
    return sides.select(
        "request_id", "side", F.col("team")["name"].alias("team_name"), "date",
        F.explode_outer(members).alias("entry", "member"),
    )


def player_directory(players: DataFrame) -> DataFrame:
    """Per exact name: namesakes, and Id and role of the namesake with the lowest Id."""
    return players.groupBy("name").agg(
        F.count(F.lit(1)).alias("namesakes"),
        F.min_by(F.struct("Id", "role"), F.col("Id")).alias("_p"),
    ).select("name", "namesakes", F.col("_p.Id").alias("Id"), F.col("_p.role").alias("role"))


def resolve_player_names(routed: DataFrame, players: DataFrame) -> DataFrame:
    """Every name used in player and prediction requests, resolved to one player."""
    from_players = routed.filter(F.col("kind") == PLAYER).select("name")
    from_squads = squad_members(routed).select(F.col("member").alias("name"))
    names = from_players.unionByName(from_squads).filter(F.col("name").isNotNull()).distinct()
    zero = F.lit(0).cast("bigint")
    return names.join(player_directory(players), "name", "left").select(
        "name", F.coalesce("namesakes", zero).alias("namesakes"), "Id", "role"
    )


def resolved_members(routed: DataFrame, players: DataFrame) -> DataFrame:
    members = squad_members(routed)
    directory = player_directory(players).select(F.col("name").alias("member"), "Id", "role")
    return members.join(directory, "member", "left")


def squad_validation(routed: DataFrame, players: DataFrame) -> DataFrame:
    """Role counts per side; valid with no unknown name, one GK, 3+ DF, 2+ MD and 1+ FW."""
    m = resolved_members(routed, players)
    present = F.col("entry").isNotNull()
    counts = m.groupBy("request_id", "side").agg(
        F.count_if(present).cast("int").alias("members"),
        F.count_if(present & F.col("Id").isNull()).cast("int").alias("unknown"),
        *[F.count_if(F.col("role") == r).cast("int").alias(r.lower()) for r in ROLES],
    )
    valid = (
        (F.col("unknown") == 0) & (F.col("gk") == 1) & (F.col("df") >= 3)
        & (F.col("md") >= 2) & (F.col("fw") >= 1)
    )
    return counts.withColumn("valid", valid)


def team_strength(
    routed: DataFrame,
    players: DataFrame,
    chemistry: DataFrame,
    effective_at: DataFrame,
    initial_chemistry: float = 0.5,
) -> DataFrame:
    """Strength of each side of prediction requests whose every member name resolves.

    Player strength = (sum of chemistry with the other member entries, ``initial_chemistry``
    when unknown) / 10 * effective rating at the request date; team strength = sum / 11, and 0
    for an invalid squad. ``effective_at`` has (Id, date, effective_rating).
    """
    m = resolved_members(routed, players)
    unresolved = m.filter(F.col("entry").isNotNull() & F.col("Id").isNull()).select(
        "request_id"
    ).distinct()
    ok = m.join(unresolved, "request_id", "left_anti")
    entries = ok.filter(F.col("entry").isNotNull())
    a = entries.select("request_id", "side", "entry", "date", "Id")
    b = entries.select("request_id", "side", F.col("entry").alias("entry_b"), F.col("Id").alias("Id_b"))
    chem = chemistry.select(
        F.col("player_1").alias("Id"), F.col("player_2").alias("Id_b"), "chemistry"
    )
    links = (
        a.join(b, ["request_id", "side"])
        .filter(F.col("entry") != F.col("entry_b"))
        .join(chem, ["Id", "Id_b"], "left")
    )
    per_player = links.groupBy("request_id", "side", "entry", "Id", "date").agg(
        F.sum(F.coalesce("chemistry", F.lit(initial_chemistry))).alias("_chem")
    )
    # A one-member squad has no partner rows; it still counts with zero chemistry.
    singles = a.join(per_player.select("request_id", "side", "entry"), ["request_id", "side", "entry"], "left_anti")
    per_player = per_player.unionByName(singles.withColumn("_chem", F.lit(0.0)))
    at = effective_at.select(F.col("Id").alias("_Id"), F.col("date").alias("_date"), "effective_rating")
    same = (F.col("Id") == F.col("_Id")) & F.col("date").eqNullSafe(F.col("_date"))
    rated = per_player.join(at, same, "left")
    sums = rated.groupBy("request_id", "side").agg(
        F.sum(F.col("_chem") / F.lit(10.0) * F.col("effective_rating")).alias("_s")
    )
    sides = ok.select("request_id", "side", "team_name").distinct()
    valid = squad_validation(routed, players).select("request_id", "side", "valid")
    return (
        sides.join(valid, ["request_id", "side"], "left")
        .join(sums, ["request_id", "side"], "left")
        .select(
            "request_id", "side", "team_name", "valid",
            F.when(F.col("valid"), F.coalesce(F.col("_s"), F.lit(0.0)) / F.lit(11.0))
            .otherwise(F.lit(0.0))
            .alias("strength"),
        )
    )


def win_chances(routed: DataFrame, players: DataFrame, strengths: DataFrame) -> DataFrame:
    """Both teams' winning chances per prediction request, with a status."""
    preds = routed.filter(F.col("kind") == PREDICTION).select(
        "request_id",
        F.col("team1")["name"].alias("team1_name"),
        F.col("team2")["name"].alias("team2_name"),
    )
    s = strengths.groupBy("request_id").agg(
        F.max(F.when(F.col("side") == 1, F.col("strength"))).alias("s1"),
        F.max(F.when(F.col("side") == 2, F.col("strength"))).alias("s2"),
        F.bool_and(F.coalesce(F.col("valid"), F.lit(False))).alias("all_valid"),
        F.count(F.lit(1)).alias("_sides"),
    )
    j = preds.join(s, "request_id", "left")
    found = F.col("_sides").isNotNull()
    status = (
        F.when(~found, F.lit("not_found"))
        .when(F.col("all_valid") & (F.col("_sides") == 2), F.lit("ok"))
        .otherwise(F.lit("invalid_squad"))
    )
    chance1 = F.round(F.lit(50.0) + F.lit(50.0) * (F.col("s1") - F.col("s2")), 9).cast("int")
    return j.select(
        "request_id",
        status.alias("status"),
        F.when(found, F.col("team1_name")).alias("team1_name"),
        F.when(found, chance1).alias("team1_winning_chance"),
        F.when(found, F.col("team2_name")).alias("team2_name"),
        F.when(found, F.lit(100) - chance1).alias("team2_winning_chance"),
    )


def player_reports(routed: DataFrame, players: DataFrame, facts: DataFrame) -> DataFrame:
    """Biography, career fouls/goals/own goals and pass and shot percentages per player request."""
    reqs = routed.filter(F.col("kind") == PLAYER).select("request_id", "name")
    directory = player_directory(players).select("name", "Id")
    asked = reqs.join(directory, "name").select(F.col("Id").alias("player_Id")).distinct()
    totals = facts.join(asked, "player_Id", "left_semi").groupBy(F.col("player_Id").alias("Id")).agg(
        F.sum("no_of_fouls").cast("bigint").alias("fouls"),
        F.sum("no_of_goals").cast("bigint").alias("goals"),
        F.sum("no_of_own_goals").cast("bigint").alias("own_goals"),
        (F.lit(100.0) * metrics.pass_accuracy_expr(F.sum)).alias("percent_pass_accuracy"),
        (F.lit(100.0) * metrics.shot_effectiveness_expr(F.sum)).alias("percent_shots_on_target"),
    )
    bio = players.select(
        "Id", "birthArea", "birthDate", "foot", "role", "height", "passportArea", "weight"
    )
    j = reqs.join(directory, "name", "left").join(bio, "Id", "left").join(totals, "Id", "left")
    found = F.col("Id").isNotNull()
    zero = F.lit(0).cast("bigint")
    bio_cols = ["birthArea", "birthDate", "foot", "role", "height", "passportArea", "weight"]
    return j.select(
        "request_id",
        F.when(found, F.lit("ok")).otherwise(F.lit("not_found")).alias("status"),
        "name",
        *[F.when(found, F.col(c)).alias(c) for c in bio_cols],
        F.when(found, F.col("percent_pass_accuracy")).alias("percent_pass_accuracy"),
        F.when(found, F.col("percent_shots_on_target")).alias("percent_shots_on_target"),
        *[F.when(found, F.coalesce(F.col(c), zero)).alias(c) for c in ("fouls", "goals", "own_goals")],
    )


def facts_with_names(facts: DataFrame, players: DataFrame, teams: DataFrame) -> DataFrame:
    """Fact rows with player and team names (null when unknown)."""
    pn = players.select(F.col("Id").alias("player_Id"), F.col("name").alias("player_name"))
    tn = teams.select(F.col("Id").alias("team_Id"), F.col("name").alias("team_name"))
    return (
        facts.select("match_date", "label", "player_Id", "team_Id", "no_of_goals",
                     "no_of_own_goals", "yellow_card", "red_card", "venue", "gameweek", "duration")
        .join(pn, "player_Id", "left")
        .join(tn, "team_Id", "left")
    )


def _scorer(counter: str) -> Column:
    return F.struct(
        F.col("player_name").alias("name"),
        F.col("team_name").alias("team"),
        F.col(counter).alias("number_of_goals"),
    )


def match_reports(routed: DataFrame, named: DataFrame, results: DataFrame) -> DataFrame:
    """Result, venue, scorers, own goals and cards per match request; lists sorted, [] when empty."""
    reqs = routed.filter(F.col("kind") == MATCH).select(
        "request_id", "date", "label",
        F.try_to_date(F.col("date"), "yyyy-MM-dd").alias("match_date"),
    )
    asked = reqs.select("match_date", "label").distinct()
    per_match = named.join(asked, ["match_date", "label"], "left_semi").groupBy("match_date", "label").agg(
        F.first("duration").alias("duration"),
        F.first("venue").alias("venue"),
        F.first("gameweek").alias("gameweek"),
        F.sort_array(F.collect_list(F.when(F.col("no_of_goals") > 0, _scorer("no_of_goals")))).alias("goals"),
        F.sort_array(F.collect_list(F.when(F.col("no_of_own_goals") > 0, _scorer("no_of_own_goals")))).alias("own_goals"),
        F.sort_array(F.collect_list(F.when(F.col("yellow_card") > 0, F.col("player_name")))).alias("yellow_cards"),
        F.sort_array(F.collect_list(F.when(F.col("red_card") > 0, F.col("player_name")))).alias("red_cards"),
        F.lit(True).alias("_found"),
    ).join(results.select("match_date", "label", "winner"), ["match_date", "label"], "left")
    j = reqs.join(per_match, ["match_date", "label"], "left")
    found = F.col("_found").isNotNull()
    cols = ["duration", "winner", "venue", "gameweek", "goals", "own_goals", "yellow_cards", "red_cards"]
    return j.select(
        "request_id",
        F.when(found, F.lit("ok")).otherwise(F.lit("not_found")).alias("status"),
        F.when(found, F.col("date")).alias("date"),
        *[F.when(found, F.col(c)).alias(c) for c in cols],
    )


def with_results(
    answers: DataFrame, predictions: DataFrame, reports: DataFrame, matches: DataFrame
) -> DataFrame:
    """``answers`` with each request's own result; the columns of other kinds and of failures are
    null."""
    for name, result in (("prediction", predictions), ("player_report", reports), ("match_report", matches)):
        own = F.struct(*[c for c in result.columns if c not in ("request_id", "status")])
        result = result.where("status = 'ok'").select("request_id", own.alias(name))
        answers = answers.join(result, "request_id", "left")
    return answers


def answer_statuses(
    routed: DataFrame, predictions: DataFrame, reports: DataFrame, matches: DataFrame
) -> DataFrame:
    """Exactly one (request_id, kind, status) per request."""
    answered = (
        predictions.select("request_id", "status")
        .unionByName(reports.select("request_id", "status"))
        .unionByName(matches.select("request_id", "status"))
    )
    j = routed.select("request_id", "kind").join(answered, "request_id", "left")
    status = F.when(F.col("kind").isin(MALFORMED, UNSUPPORTED), F.col("kind")).otherwise(
        F.col("status")
    )
    return j.select("request_id", "kind", status.alias("status"))


def cards_by_match(full_facts: DataFrame, players: DataFrame) -> DataFrame:
    """Per match: the names of all known players with a yellow and with a red card, sorted."""
    shown = full_facts.where("yellow_card > 0 or red_card > 0").join(players.select(F.col("Id").alias("player_Id"), "name"), "player_Id")
    return shown.groupBy("match_date", "label").agg(*[
        F.sort_array(F.collect_list(F.when(F.col(f"{c}_card") > 0, F.col("name")))).alias(f"{c}_cards") for c in ("yellow", "red")])


def complete_results(
    routed: DataFrame, predictions: DataFrame, reports: DataFrame, matches: DataFrame, cards: DataFrame
) -> DataFrame:
    """One row per request with its kind, status and whole result; the columns of other kinds, and all
    of a request without a result, are null. ``cards`` comes from :func:`cards_by_match`."""
    status = answer_statuses(routed, predictions, reports, matches)
    teams = predictions.where("status in ('ok', 'invalid_squad')").drop("status")
    player = reports.where("status = 'ok'").drop("status").withColumnsRenamed(
        {c: f"player_{c}" for c in ("fouls", "goals", "own_goals")})
    asked = routed.select("request_id", F.try_to_date("date", "yyyy-MM-dd").alias("match_date"), "label")
    shown = asked.join(cards, ["match_date", "label"]).select("request_id", "yellow_cards", "red_cards")
    match = matches.where("status = 'ok'").drop("status", "yellow_cards", "red_cards").join(shown, "request_id", "left")
    none = F.array().cast("array<string>")
    match = match.withColumns({c: F.coalesce(c, none) for c in ("yellow_cards", "red_cards")})
    return status.join(teams, "request_id", "left").join(player, "request_id", "left").join(match, "request_id", "left")
