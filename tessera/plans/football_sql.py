"""DuckDB reference SQL for the football queries, over tables registered under their names.

Each constant states what its query returns, written independently of the Spark plan; the tests
compare the two.
"""

import re

# Headers once per wyId, with the calendar date of dateutc.
_HEADERS = """
headers AS (
  SELECT * FROM matches QUALIFY row_number() OVER (PARTITION BY wyId ORDER BY received_at) = 1
)"""

_LINEUPS = _HEADERS + """,
team_entries AS (
  SELECT wyId, dateutc, label, venue, gameweek, duration, unnest(map_values(teamsData)) AS team
  FROM headers
),
lineup_rows AS (
  SELECT wyId, dateutc, label, venue, gameweek, duration, team.teamId AS team_Id,
         unnest(team.formation.lineup) AS p
  FROM team_entries
),
lineups AS (
  SELECT wyId AS matchId, CAST(substr(dateutc, 1, 10) AS DATE) AS match_date, label, team_Id,
         p.playerId AS player_Id, venue, gameweek, duration
  FROM lineup_rows
)"""

MATCH_LINEUPS = "WITH " + _LINEUPS + "\nSELECT * FROM lineups"

STARTER_EVENTS = "WITH " + _LINEUPS + """
SELECT e.id, e.matchId, e.playerId, e.teamId, e.eventId, e.tags, e.received_at
FROM match_events e
WHERE EXISTS (SELECT 1 FROM lineups l WHERE l.matchId = e.matchId AND l.player_Id = e.playerId)
"""

# Each event with its tag flags; a null tag list has no tags.
_TAGGED = """
tagged AS (
  SELECT id, matchId, playerId, eventId, received_at,
    coalesce(list_contains(list_transform(tags, lambda x: x.id), 1801), false) AS acc,
    coalesce(list_contains(list_transform(tags, lambda x: x.id), 1802), false) AS nacc,
    coalesce(list_contains(list_transform(tags, lambda x: x.id), 302), false) AS kp,
    coalesce(list_contains(list_transform(tags, lambda x: x.id), 101), false) AS goal,
    coalesce(list_contains(list_transform(tags, lambda x: x.id), 701), false) AS lost,
    coalesce(list_contains(list_transform(tags, lambda x: x.id), 702), false) AS neutral,
    coalesce(list_contains(list_transform(tags, lambda x: x.id), 703), false) AS won
  FROM match_events
)"""

_PASS_COLS = """
  CAST(count_if(NOT kp) AS BIGINT) AS normal_pass,
  CAST(count_if(NOT kp AND acc) AS BIGINT) AS accurate_normal_pass,
  CAST(count_if(kp) AS BIGINT) AS key_pass,
  CAST(count_if(kp AND acc) AS BIGINT) AS accurate_key_pass"""
_DUEL_COLS = """
  CAST(count_if(lost) AS BIGINT) AS duels_lost,
  CAST(count_if(NOT lost AND neutral) AS BIGINT) AS duels_neutral,
  CAST(count_if(NOT lost AND NOT neutral AND won) AS BIGINT) AS duels_won"""
_FK_COLS = """
  CAST(count_if(acc OR (NOT nacc AND goal)) AS BIGINT) AS no_of_effective_freekicks,
  CAST(count_if(acc OR nacc OR goal) AS BIGINT) AS total_no_of_freekicks,
  CAST(count_if(NOT acc AND NOT nacc AND goal) AS BIGINT) AS freekick_goals"""
_SHOT_COLS = """
  CAST(count_if(acc AND goal) AS BIGINT) AS shot_on_target_and_goal,
  CAST(count_if(acc AND NOT goal) AS BIGINT) AS shot_on_target_and_not_goal,
  CAST(count_if(acc OR nacc) AS BIGINT) AS total_shots,
  CAST(count_if(acc AND goal) AS BIGINT) AS shot_goals"""


def _family(cols: str, event_id: int) -> str:
    return (
        "WITH " + _TAGGED + f"\nSELECT matchId, playerId, {cols}\nFROM tagged WHERE eventId = "
        f"{event_id}\nGROUP BY matchId, playerId"
    )


PASS_COUNTS = _family(_PASS_COLS, 8)
DUEL_COUNTS = _family(_DUEL_COLS, 1)
FREE_KICK_COUNTS = _family(_FK_COLS, 3)
SHOT_COUNTS = _family(_SHOT_COLS, 10)
FOUL_COUNTS = _family("CAST(count(*) AS BIGINT) AS no_of_fouls", 2)
OWN_GOAL_COUNTS = _family("CAST(count(*) AS BIGINT) AS no_of_own_goals", 102)

_FACTS = _LINEUPS + """,
""" + _TAGGED.strip() + """,
counters AS (
  SELECT matchId, playerId,
    count_if(eventId = 8 AND NOT kp) AS normal_pass,
    count_if(eventId = 8 AND NOT kp AND acc) AS accurate_normal_pass,
    count_if(eventId = 8 AND kp) AS key_pass,
    count_if(eventId = 8 AND kp AND acc) AS accurate_key_pass,
    count_if(eventId = 1 AND lost) AS duels_lost,
    count_if(eventId = 1 AND NOT lost AND neutral) AS duels_neutral,
    count_if(eventId = 1 AND NOT lost AND NOT neutral AND won) AS duels_won,
    count_if(eventId = 3 AND (acc OR (NOT nacc AND goal))) AS no_of_effective_freekicks,
    count_if(eventId = 3 AND (acc OR nacc OR goal)) AS total_no_of_freekicks,
    count_if(eventId = 3 AND NOT acc AND NOT nacc AND goal) AS freekick_goals,
    count_if(eventId = 10 AND acc AND goal) AS shot_on_target_and_goal,
    count_if(eventId = 10 AND acc AND NOT goal) AS shot_on_target_and_not_goal,
    count_if(eventId = 10 AND (acc OR nacc)) AS total_shots,
    count_if(eventId = 2) AS no_of_fouls,
    count_if(eventId = 102) AS no_of_own_goals
  FROM tagged GROUP BY matchId, playerId
),
facts AS (
  SELECT l.match_date, l.label, l.player_Id, l.team_Id,
    CAST(coalesce(c.normal_pass, 0) AS BIGINT) AS normal_pass,
    CAST(coalesce(c.accurate_normal_pass, 0) AS BIGINT) AS accurate_normal_pass,
    CAST(coalesce(c.key_pass, 0) AS BIGINT) AS key_pass,
    CAST(coalesce(c.accurate_key_pass, 0) AS BIGINT) AS accurate_key_pass,
    CAST(coalesce(c.duels_lost, 0) AS BIGINT) AS duels_lost,
    CAST(coalesce(c.duels_neutral, 0) AS BIGINT) AS duels_neutral,
    CAST(coalesce(c.duels_won, 0) AS BIGINT) AS duels_won,
    CAST(coalesce(c.no_of_effective_freekicks, 0) AS BIGINT) AS no_of_effective_freekicks,
    CAST(0 AS BIGINT) AS no_of_penalties_scored,
    CAST(coalesce(c.total_no_of_freekicks, 0) AS BIGINT) AS total_no_of_freekicks,
    CAST(coalesce(c.shot_on_target_and_goal, 0) AS BIGINT) AS shot_on_target_and_goal,
    CAST(coalesce(c.shot_on_target_and_not_goal, 0) AS BIGINT) AS shot_on_target_and_not_goal,
    CAST(coalesce(c.total_shots, 0) AS BIGINT) AS total_shots,
    CAST(coalesce(c.no_of_fouls, 0) AS BIGINT) AS no_of_fouls,
    CAST(coalesce(c.no_of_own_goals, 0) AS BIGINT) AS no_of_own_goals,
    CAST(coalesce(c.freekick_goals, 0) + coalesce(c.shot_on_target_and_goal, 0) AS BIGINT) AS no_of_goals,
    CAST(90 AS BIGINT) AS minutes_played, CAST(0 AS BIGINT) AS is_substituted,
    CAST(0 AS BIGINT) AS yellow_card, CAST(0 AS BIGINT) AS red_card,
    l.venue, l.gameweek, l.duration
  FROM lineups l LEFT JOIN counters c ON c.matchId = l.matchId AND c.playerId = l.player_Id
)"""

PLAYER_MATCH_STATS = "WITH " + _FACTS + "\nSELECT * FROM facts"

CAREER_TOTALS = "WITH " + _FACTS + """
SELECT player_Id, CAST(count(*) AS BIGINT) AS matches,
""" + ",\n".join(
    f"  CAST(sum({c}) AS BIGINT) AS {c}"
    for c in [
        "normal_pass", "accurate_normal_pass", "key_pass", "accurate_key_pass", "duels_lost",
        "duels_neutral", "duels_won", "no_of_effective_freekicks", "no_of_penalties_scored",
        "total_no_of_freekicks", "shot_on_target_and_goal", "shot_on_target_and_not_goal",
        "total_shots", "no_of_fouls", "no_of_own_goals", "no_of_goals", "minutes_played",
    ]
) + "\nFROM facts GROUP BY player_Id"

MATCH_RESULTS = "WITH " + _HEADERS + """,
m AS (SELECT DISTINCT CAST(substr(dateutc, 1, 10) AS DATE) AS match_date, label FROM headers),
parts AS (
  SELECT match_date, label,
    trim(split_part(split_part(label, ',', 1), '-', 1)) AS home_team,
    trim(substr(split_part(label, ',', 1), strpos(split_part(label, ',', 1), '-') + 1)) AS away_team,
    TRY_CAST(trim(split_part(substr(label, strpos(label, ',') + 1), '-', 1)) AS BIGINT) AS home_goals,
    TRY_CAST(trim(substr(substr(label, strpos(label, ',') + 1),
                         strpos(substr(label, strpos(label, ',') + 1), '-') + 1)) AS BIGINT) AS away_goals
  FROM m
)
SELECT *, CASE WHEN home_goals > away_goals THEN home_team
               WHEN home_goals < away_goals THEN away_team END AS winner
FROM parts
"""

LEAGUE_TABLE = "WITH " + _HEADERS + """,
e AS (SELECT wyId, map_values(teamsData) AS v FROM headers),
sides AS (
  SELECT v[1].teamId AS teamId, v[1].score AS gf, v[2].score AS ga FROM e
  UNION ALL
  SELECT v[2].teamId, v[2].score, v[1].score FROM e
),
t AS (
  SELECT teamId, count(*) AS played, count_if(gf > ga) AS won, count_if(gf = ga) AS drawn,
         count_if(gf < ga) AS lost, coalesce(sum(gf), 0) AS goals_for,
         coalesce(sum(ga), 0) AS goals_against
  FROM sides GROUP BY teamId
)
SELECT t.teamId, teams.name, CAST(played AS BIGINT) AS played, CAST(won AS BIGINT) AS won,
  CAST(drawn AS BIGINT) AS drawn, CAST(lost AS BIGINT) AS lost,
  CAST(goals_for AS BIGINT) AS goals_for, CAST(goals_against AS BIGINT) AS goals_against,
  CAST(3 * won + drawn AS BIGINT) AS points
FROM t LEFT JOIN teams ON teams.Id = t.teamId
"""

ORPHAN_EVENTS = """
SELECT matchId, CAST(count(*) AS BIGINT) AS events, min(received_at) AS first_received,
       max(received_at) AS last_received
FROM match_events
WHERE matchId NOT IN (SELECT wyId FROM matches)
GROUP BY matchId
"""

DUPLICATE_EVENT_IDS = """
SELECT id, CAST(count(*) AS BIGINT) AS copies, CAST(count(DISTINCT received_at) AS BIGINT) AS arrivals
FROM match_events GROUP BY id HAVING count(*) >= 2
"""


def _ratio(num: str, den: str) -> str:
    return f"CASE WHEN ({den}) = 0 THEN NULL ELSE CAST({num} AS DOUBLE) / ({den}) END"


_PASS_ACC = _ratio("accurate_normal_pass + 2 * accurate_key_pass", "normal_pass + 2 * key_pass")
_DUEL_EFF = _ratio("duels_won + 0.5 * duels_neutral", "duels_won + duels_neutral + duels_lost")
_FK_EFF = _ratio("no_of_effective_freekicks + no_of_penalties_scored", "total_no_of_freekicks")
_SHOT_EFF = _ratio("shot_on_target_and_goal + 0.5 * shot_on_target_and_not_goal", "total_shots")


def _sums(expr: str) -> str:
    """The same ratio over per-player sums of each counter."""
    return re.sub(r"\b(" + "|".join(_COUNTERS) + r")\b", r"sum(\1)", expr)


_COUNTERS = [
    "accurate_normal_pass", "accurate_key_pass", "normal_pass", "key_pass", "duels_won",
    "duels_neutral", "duels_lost", "no_of_effective_freekicks", "no_of_penalties_scored",
    "total_no_of_freekicks", "shot_on_target_and_goal", "shot_on_target_and_not_goal",
    "total_shots",
]


def _match_metric(name: str, expr: str) -> str:
    return "WITH " + _FACTS + f"\nSELECT match_date, label, player_Id, {expr} AS {name} FROM facts"


def _career_metric(name: str, expr: str) -> str:
    return "WITH " + _FACTS + f"\nSELECT player_Id, {_sums(expr)} AS {name} FROM facts GROUP BY player_Id"


MATCH_PASS_ACCURACY = _match_metric("pass_accuracy", _PASS_ACC)
CAREER_PASS_ACCURACY = _career_metric("pass_accuracy", _PASS_ACC)
MATCH_DUEL_EFFECTIVENESS = _match_metric("duel_effectiveness", _DUEL_EFF)
CAREER_DUEL_EFFECTIVENESS = _career_metric("duel_effectiveness", _DUEL_EFF)
MATCH_FREE_KICK_EFFECTIVENESS = _match_metric("free_kick_effectiveness", _FK_EFF)
CAREER_FREE_KICK_EFFECTIVENESS = _career_metric("free_kick_effectiveness", _FK_EFF)
MATCH_SHOTS_ON_TARGET = _match_metric(
    "shots_on_target", "shot_on_target_and_goal + shot_on_target_and_not_goal"
)
CAREER_SHOT_EFFECTIVENESS = _career_metric("shot_effectiveness", _SHOT_EFF)

_RATED = _FACTS + f""",
rated0 AS (
  SELECT *, CASE WHEN minutes_played = 0 THEN 0.0 ELSE
    (coalesce({_PASS_ACC}, 0.0) + coalesce({_DUEL_EFF}, 0.0) + coalesce({_FK_EFF}, 0.0)
     + (shot_on_target_and_goal + shot_on_target_and_not_goal)) / 4.0
    * (CASE WHEN is_substituted <> 0 THEN 1.05 ELSE minutes_played / 90.0 END) END AS contribution
  FROM facts
),
rated AS (
  SELECT *, contribution - 0.005 * no_of_fouls - 0.05 * no_of_own_goals AS performance,
         (contribution - 0.005 * no_of_fouls - 0.05 * no_of_own_goals + 0.5) / 2.0 AS rating
  FROM rated0
)"""

PLAYER_MATCH_RATINGS = "WITH " + _RATED + """
SELECT match_date, label, player_Id, CAST(contribution AS DOUBLE) AS contribution,
       CAST(performance AS DOUBLE) AS performance, CAST(rating AS DOUBLE) AS rating
FROM rated"""

PLAYER_SEASON_RATINGS = "WITH " + _RATED + """
SELECT player_Id,
  CAST(year(match_date) - CASE WHEN month(match_date) < 7 THEN 1 ELSE 0 END AS INTEGER) AS season,
  CAST(count(*) AS BIGINT) AS matches, CAST(avg(rating) AS DOUBLE) AS mean_rating,
  CAST(sum(no_of_goals) AS BIGINT) AS goals
FROM rated GROUP BY ALL"""

INITIAL_PROFILES = """
SELECT name, birthArea, birthDate, foot, role, height, passportArea, weight, Id,
  CAST(0 AS BIGINT) AS no_of_fouls, CAST(0 AS BIGINT) AS no_of_goals,
  CAST(0 AS BIGINT) AS no_of_own_goals, CAST(0.0 AS DOUBLE) AS pass_accuracy,
  CAST(0 AS BIGINT) AS shots_on_target, CAST(0 AS BIGINT) AS no_of_matches_played,
  CAST(0.5 AS DOUBLE) AS rating
FROM players"""

_PROFILES = _RATED + f""",
latest AS (
  SELECT player_Id, rating FROM rated
  QUALIFY row_number() OVER (PARTITION BY player_Id ORDER BY match_date DESC, label DESC) = 1
),
stats AS (
  SELECT player_Id, sum(no_of_fouls) AS f, sum(no_of_goals) AS g, sum(no_of_own_goals) AS og,
    {_sums(_PASS_ACC)} AS pa,
    sum(shot_on_target_and_goal + shot_on_target_and_not_goal) AS sot,
    count_if(minutes_played > 0) AS mp
  FROM facts GROUP BY player_Id
),
profiles AS (
  SELECT p.name, p.birthArea, p.birthDate, p.foot, p.role, p.height, p.passportArea, p.weight, p.Id,
    CAST(CASE WHEN s.player_Id IS NULL THEN 0 ELSE s.f END AS BIGINT) AS no_of_fouls,
    CAST(CASE WHEN s.player_Id IS NULL THEN 0 ELSE s.g END AS BIGINT) AS no_of_goals,
    CAST(CASE WHEN s.player_Id IS NULL THEN 0 ELSE s.og END AS BIGINT) AS no_of_own_goals,
    CAST(CASE WHEN s.player_Id IS NULL THEN 0.0 ELSE s.pa END AS DOUBLE) AS pass_accuracy,
    CAST(CASE WHEN s.player_Id IS NULL THEN 0 ELSE s.sot END AS BIGINT) AS shots_on_target,
    CAST(CASE WHEN s.player_Id IS NULL THEN 0 ELSE s.mp END AS BIGINT) AS no_of_matches_played,
    CAST(CASE WHEN s.player_Id IS NULL THEN 0.5 ELSE l.rating END AS DOUBLE) AS rating
  FROM players p LEFT JOIN stats s ON s.player_Id = p.Id LEFT JOIN latest l ON l.player_Id = p.Id
)"""

PLAYER_PROFILES = "WITH " + _PROFILES + "\nSELECT * FROM profiles"

_CHANGES = _RATED + """,
changes AS (
  SELECT match_date, label, player_Id, team_Id, CAST(rating - 0.5 AS DOUBLE) AS change
  FROM rated WHERE player_Id IN (SELECT Id FROM players)
)"""

RATING_CHANGES = "WITH " + _CHANGES + "\nSELECT * FROM changes"

PLAYER_PAIRS = "WITH " + _FACTS + """
SELECT a.match_date, a.label, a.player_Id AS player_1, b.player_Id AS player_2,
       a.team_Id = b.team_Id AS same_team
FROM facts a JOIN facts b ON a.match_date = b.match_date AND a.label = b.label
WHERE a.player_Id < b.player_Id"""

_DELTAS = _CHANGES + """,
deltas AS (
  SELECT a.match_date, a.label, a.player_Id AS player_1, b.player_Id AS player_2,
    a.team_Id = b.team_Id AS same_team,
    CASE WHEN (a.change * b.change >= 0) = (a.team_Id = b.team_Id)
         THEN abs((a.change + b.change) / 2) ELSE -abs((a.change + b.change) / 2) END AS delta
  FROM changes a JOIN changes b ON a.match_date = b.match_date AND a.label = b.label
  WHERE a.player_Id < b.player_Id
)"""

CHEMISTRY_DELTAS = "WITH " + _DELTAS + "\nSELECT * FROM deltas"

_CHEMISTRY = _DELTAS + """,
summed AS (SELECT player_1, player_2, sum(delta) AS d FROM deltas GROUP BY ALL),
both_ways AS (
  SELECT player_1, player_2, d FROM summed
  UNION ALL SELECT player_2, player_1, d FROM summed
),
chem AS (
  SELECT coalesce(w.player_1, p.player_1) AS player_1, coalesce(w.player_2, p.player_2) AS player_2,
         CAST(coalesce(p.chemistry, 0.5) + coalesce(w.d, 0.0) AS DOUBLE) AS chemistry
  FROM both_ways w FULL JOIN (SELECT * FROM prior_chemistry WHERE player_1 <> player_2) p
    ON w.player_1 = p.player_1 AND w.player_2 = p.player_2
)"""

PLAYER_CHEMISTRY = "WITH " + _CHEMISTRY + "\nSELECT * FROM chem"

BEST_PAIRS_PER_TEAM = "WITH " + _CHEMISTRY + """,
cands AS (
  SELECT a.team_Id, a.player_Id AS player_1, b.player_Id AS player_2, count(*) AS matches_together
  FROM facts a JOIN facts b ON a.match_date = b.match_date AND a.label = b.label
  WHERE a.player_Id < b.player_Id AND a.team_Id = b.team_Id
  GROUP BY ALL
),
ranked AS (
  SELECT c.team_Id, c.player_1, c.player_2, ch.chemistry, c.matches_together,
    row_number() OVER (PARTITION BY c.team_Id
                       ORDER BY ch.chemistry DESC NULLS LAST, c.player_1, c.player_2) AS position
  FROM cands c LEFT JOIN chem ch ON ch.player_1 = c.player_1 AND ch.player_2 = c.player_2
)
SELECT team_Id, CAST(position AS INTEGER) AS position, player_1, player_2, chemistry,
       CAST(matches_together AS BIGINT) AS matches_together
FROM ranked WHERE position <= 5"""

AGE_FEATURES = """
WITH a AS (
  -- Months to 2019-06-01; the day fraction vanishes when the birth day is also the 1st.
  SELECT Id,
    (12 * (2019 - year(birthDate)) + (6 - month(birthDate))
     + CASE WHEN day(birthDate) = 1 THEN 0.0
            ELSE (1 - day(birthDate)) / 31.0 END) / 12.0 AS age
  FROM players WHERE birthDate IS NOT NULL
)
SELECT Id, CAST(age AS DOUBLE) AS age, CAST(age * age AS DOUBLE) AS age_sq FROM a"""

MATCH_FACTS_WITH_NAMES = "WITH " + _FACTS + """
SELECT f.match_date, f.label, f.player_Id, f.team_Id, p.name AS player_name, t.name AS team_name,
       f.no_of_goals, f.no_of_own_goals, f.yellow_card, f.red_card
FROM facts f LEFT JOIN players p ON p.Id = f.player_Id LEFT JOIN teams t ON t.Id = f.team_Id"""

SEASON_LEAGUE_TABLE = "WITH " + _HEADERS + """,
e AS (
  SELECT CAST(year(CAST(substr(dateutc, 1, 10) AS DATE))
              - CASE WHEN month(CAST(substr(dateutc, 1, 10) AS DATE)) < 7 THEN 1 ELSE 0 END AS INTEGER) AS season,
         map_values(teamsData) AS v
  FROM headers
),
sides AS (
  SELECT season, v[1].teamId AS teamId, v[1].score AS gf, v[2].score AS ga FROM e
  UNION ALL
  SELECT season, v[2].teamId, v[2].score, v[1].score FROM e
),
t AS (
  SELECT season, teamId, count(*) AS played, count_if(gf > ga) AS won, count_if(gf = ga) AS drawn,
         count_if(gf < ga) AS lost, coalesce(sum(gf), 0) AS goals_for,
         coalesce(sum(ga), 0) AS goals_against
  FROM sides GROUP BY season, teamId
)
SELECT t.season, t.teamId, teams.name, CAST(played AS BIGINT) AS played, CAST(won AS BIGINT) AS won,
  CAST(drawn AS BIGINT) AS drawn, CAST(lost AS BIGINT) AS lost,
  CAST(goals_for AS BIGINT) AS goals_for, CAST(goals_against AS BIGINT) AS goals_against,
  CAST(3 * won + drawn AS BIGINT) AS points
FROM t LEFT JOIN teams ON teams.Id = t.teamId
"""

PLAYER_RATING_FORM = "WITH " + _RATED + """
SELECT match_date, label, player_Id, CAST(rating AS DOUBLE) AS rating,
  CAST(avg(rating) OVER w AS DOUBLE) AS form_rating, CAST(count(*) OVER w AS BIGINT) AS form_matches
FROM rated
WINDOW w AS (PARTITION BY player_Id ORDER BY match_date, label ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)"""

SEASON_TOP_SCORERS = "WITH " + _FACTS + """,
g AS (
  SELECT player_Id,
    CAST(year(match_date) - CASE WHEN month(match_date) < 7 THEN 1 ELSE 0 END AS INTEGER) AS season,
    sum(no_of_goals) AS goals, count(*) AS matches
  FROM facts GROUP BY ALL
),
r AS (SELECT *, row_number() OVER (PARTITION BY season ORDER BY goals DESC, player_Id) AS position FROM g)
SELECT season, CAST(position AS INTEGER) AS position, r.player_Id, p.name, CAST(goals AS BIGINT) AS goals,
       CAST(matches AS BIGINT) AS matches
FROM r LEFT JOIN players p ON p.Id = r.player_Id WHERE position <= 10"""

ONE_MATCH_STATS = "WITH " + _FACTS + """
SELECT f.* FROM facts f
JOIN (SELECT CAST(substr(arg_max(dateutc, wyId), 1, 10) AS DATE) AS d, arg_max(label, wyId) AS l FROM matches) m
  ON f.match_date = m.d AND f.label = m.l"""

FULL_MATCH_STATS = "WITH " + _FACTS + """,
subs AS (
  SELECT wyId AS matchId, CAST(substr(dateutc, 1, 10) AS DATE) AS match_date, label, team.teamId AS team_Id,
         venue, gameweek, duration, unnest(team.formation.substitutions) AS s
  FROM team_entries
),
came AS (
  SELECT matchId, match_date, label, team_Id, s.playerIn AS player_Id, venue, gameweek, duration,
         min(s.minute) AS entered
  FROM subs WHERE s.minute IS NOT NULL AND s.playerIn IS NOT NULL GROUP BY ALL
),
went AS (
  SELECT matchId, team_Id, s.playerOut AS player_Id, min(s.minute) AS gone
  FROM subs WHERE s.minute IS NOT NULL AND s.playerOut IS NOT NULL GROUP BY ALL
),
played AS (
  SELECT *, 0 AS entered FROM lineups
  UNION ALL
  SELECT * FROM came WHERE NOT EXISTS (
    SELECT 1 FROM lineups l WHERE l.matchId = came.matchId AND l.team_Id = came.team_Id AND l.player_Id = came.player_Id)
),
more AS (
  SELECT matchId, playerId,
    count_if(eventId = 3 AND subEventId = 35 AND list_contains(list_transform(tags, lambda x: x.id), 101)) AS penalties,
    count_if(list_contains(list_transform(tags, lambda x: x.id), 1702)) AS yellow,
    count_if(list_contains(list_transform(tags, lambda x: x.id), 1701)) AS red
  FROM match_events GROUP BY ALL
)
SELECT p.match_date, p.label, p.player_Id, p.team_Id,
""" + "\n".join(
    f"  CAST(coalesce({c}, 0) AS BIGINT) AS {c.split('.')[-1]},"
    for c in [
        "c.normal_pass", "c.accurate_normal_pass", "c.key_pass", "c.accurate_key_pass", "c.duels_lost",
        "c.duels_neutral", "c.duels_won", "c.no_of_effective_freekicks",
    ]
) + """
  CAST(coalesce(m.penalties, 0) AS BIGINT) AS no_of_penalties_scored,
  CAST(coalesce(c.total_no_of_freekicks, 0) AS BIGINT) AS total_no_of_freekicks,
  CAST(coalesce(c.shot_on_target_and_goal, 0) AS BIGINT) AS shot_on_target_and_goal,
  CAST(coalesce(c.shot_on_target_and_not_goal, 0) AS BIGINT) AS shot_on_target_and_not_goal,
  CAST(coalesce(c.total_shots, 0) AS BIGINT) AS total_shots,
  CAST(coalesce(c.no_of_fouls, 0) AS BIGINT) AS no_of_fouls,
  CAST(coalesce(c.no_of_own_goals, 0) AS BIGINT) AS no_of_own_goals,
  CAST(coalesce(c.freekick_goals, 0) + coalesce(c.shot_on_target_and_goal, 0) AS BIGINT) AS no_of_goals,
  CAST(greatest(coalesce(w.gone, 90) - p.entered, 0) AS BIGINT) AS minutes_played,
  CAST(w.gone IS NOT NULL OR i.entered IS NOT NULL AS BIGINT) AS is_substituted,
  CAST(coalesce(m.yellow, 0) > 0 AS BIGINT) AS yellow_card, CAST(coalesce(m.red, 0) > 0 AS BIGINT) AS red_card,
  p.venue, p.gameweek, p.duration
FROM played p
LEFT JOIN counters c ON c.matchId = p.matchId AND c.playerId = p.player_Id
LEFT JOIN more m ON m.matchId = p.matchId AND m.playerId = p.player_Id
LEFT JOIN came i ON i.matchId = p.matchId AND i.team_Id = p.team_Id AND i.player_Id = p.player_Id
LEFT JOIN went w ON w.matchId = p.matchId AND w.team_Id = p.team_Id AND w.player_Id = p.player_Id"""

TEAM_CHEMISTRY_BY_SEASON = "WITH " + _CHANGES + """,
together AS (
  SELECT a.team_Id, a.player_Id AS player_1, b.player_Id AS player_2,
    CAST(year(a.match_date) - CASE WHEN month(a.match_date) < 7 THEN 1 ELSE 0 END AS INTEGER) AS season,
    sum(CASE WHEN a.change * b.change >= 0 THEN 1 ELSE -1 END * abs((a.change + b.change) / 2)) AS gained
  FROM changes a JOIN changes b ON a.match_date = b.match_date AND a.label = b.label AND a.team_Id = b.team_Id
  WHERE a.player_Id < b.player_Id GROUP BY ALL
)
SELECT team_Id, season, CAST(count(*) AS BIGINT) AS pairs, avg(0.5 + gained) AS mean_chemistry
FROM together GROUP BY ALL"""

QUERIES = {
    "one_match_stats": ONE_MATCH_STATS,
    "full_match_stats": FULL_MATCH_STATS,
    "team_chemistry_by_season": TEAM_CHEMISTRY_BY_SEASON,
    "season_league_table": SEASON_LEAGUE_TABLE,
    "player_rating_form": PLAYER_RATING_FORM,
    "season_top_scorers": SEASON_TOP_SCORERS,
    "match_lineups": MATCH_LINEUPS,
    "starter_events": STARTER_EVENTS,
    "pass_counts": PASS_COUNTS,
    "duel_counts": DUEL_COUNTS,
    "free_kick_counts": FREE_KICK_COUNTS,
    "shot_counts": SHOT_COUNTS,
    "foul_counts": FOUL_COUNTS,
    "own_goal_counts": OWN_GOAL_COUNTS,
    "player_match_stats": PLAYER_MATCH_STATS,
    # The daily merges end with exactly the batch fact table.
    "incremental_player_match_stats": PLAYER_MATCH_STATS,
    "stream_player_match_stats": PLAYER_MATCH_STATS,
    "stream_chemistry": PLAYER_CHEMISTRY,
    "stream_league_table": LEAGUE_TABLE,
    "career_totals": CAREER_TOTALS,
    "match_results": MATCH_RESULTS,
    "league_table": LEAGUE_TABLE,
    "orphan_events": ORPHAN_EVENTS,
    "duplicate_event_ids": DUPLICATE_EVENT_IDS,
    "match_pass_accuracy": MATCH_PASS_ACCURACY,
    "career_pass_accuracy": CAREER_PASS_ACCURACY,
    "match_duel_effectiveness": MATCH_DUEL_EFFECTIVENESS,
    "career_duel_effectiveness": CAREER_DUEL_EFFECTIVENESS,
    "match_free_kick_effectiveness": MATCH_FREE_KICK_EFFECTIVENESS,
    "career_free_kick_effectiveness": CAREER_FREE_KICK_EFFECTIVENESS,
    "match_shots_on_target": MATCH_SHOTS_ON_TARGET,
    "career_shot_effectiveness": CAREER_SHOT_EFFECTIVENESS,
    "player_match_ratings": PLAYER_MATCH_RATINGS,
    "player_season_ratings": PLAYER_SEASON_RATINGS,
    "initial_profiles": INITIAL_PROFILES,
    "player_profiles": PLAYER_PROFILES,
    "rating_changes": RATING_CHANGES,
    "player_pairs": PLAYER_PAIRS,
    "chemistry_deltas": CHEMISTRY_DELTAS,
    "player_chemistry": PLAYER_CHEMISTRY,
    "best_pairs_per_team": BEST_PAIRS_PER_TEAM,
    "age_features": AGE_FEATURES,
    "match_facts_with_names": MATCH_FACTS_WITH_NAMES,
}
