"""DuckDB reference SQL for the request queries."""

from tessera.plans.football_sql import _FACTS

# Requests once per id; trailing commas removed outside strings; typed fields.
_PARSED = r"""
reqs AS (SELECT DISTINCT ON (request_id) request_id, body FROM requests),
cleaned AS (
  SELECT request_id,
    regexp_replace(body, '("(?:[^"\\]|\\.)*")|,(\s*[}\]])', '\1\2', 'g') AS c
  FROM reqs
),
objs AS (
  SELECT request_id,
    CASE WHEN json_valid(c) AND json_type(c) = 'OBJECT' THEN c END AS j
  FROM cleaned
),
parsed AS (
  SELECT request_id, j IS NOT NULL AS parsed,
    CASE WHEN json_type(j, '$.req_type') IN ('UBIGINT', 'BIGINT')
         THEN TRY_CAST(json_extract_string(j, '$.req_type') AS INTEGER) END AS req_type,
    json_type(j, '$.req_type') IS NOT NULL AS has_req_type,
    CASE WHEN json_type(j, '$.date') = 'VARCHAR' THEN json_extract_string(j, '$.date') END AS date,
    CASE WHEN json_type(j, '$.label') = 'VARCHAR' THEN json_extract_string(j, '$.label') END AS label,
    CASE WHEN json_type(j, '$.name') = 'VARCHAR' THEN json_extract_string(j, '$.name') END AS name,
    CASE WHEN json_type(j, '$.team1') = 'OBJECT' THEN map_from_entries(list_transform(
      json_keys(j, '$.team1'), lambda k: {'key': k, 'value': CASE
        WHEN json_type(json_extract(j, '$.team1'), '$."' || k || '"') = 'VARCHAR'
        THEN json_extract_string(json_extract(j, '$.team1'), '$."' || k || '"') END})) END AS team1,
    CASE WHEN json_type(j, '$.team2') = 'OBJECT' THEN map_from_entries(list_transform(
      json_keys(j, '$.team2'), lambda k: {'key': k, 'value': CASE
        WHEN json_type(json_extract(j, '$.team2'), '$."' || k || '"') = 'VARCHAR'
        THEN json_extract_string(json_extract(j, '$.team2'), '$."' || k || '"') END})) END AS team2
  FROM objs
),
routed AS (
  SELECT *, CASE WHEN NOT parsed THEN 'malformed' WHEN req_type = 1 THEN 'prediction'
                 WHEN req_type = 2 THEN 'player' WHEN NOT has_req_type THEN 'match'
                 ELSE 'unsupported' END AS kind
  FROM parsed
),
members AS (
  SELECT request_id, 1 AS side, unnest(map_keys(team1)) AS entry, unnest(map_values(team1)) AS member
  FROM routed WHERE kind = 'prediction'
  UNION ALL
  SELECT request_id, 2, unnest(map_keys(team2)), unnest(map_values(team2))
  FROM routed WHERE kind = 'prediction'
),
directory AS (
  SELECT name, count(*) AS namesakes, min(Id) AS Id, arg_min(role, Id) AS role FROM players GROUP BY name
)"""

PARSE_REQUESTS = "WITH " + _PARSED + """
SELECT request_id, parsed, req_type, date, label, name, team1, team2 FROM parsed"""

REQUEST_ROUTING = "WITH " + _PARSED + "\nSELECT request_id, kind FROM routed"

RESOLVE_PLAYER_NAMES = "WITH " + _PARSED + """,
names AS (
  SELECT name FROM routed WHERE kind = 'player' AND name IS NOT NULL
  UNION SELECT member FROM members WHERE entry <> 'name' AND member IS NOT NULL
)
SELECT n.name, CAST(coalesce(d.namesakes, 0) AS BIGINT) AS namesakes, d.Id, d.role
FROM names n LEFT JOIN directory d ON d.name = n.name"""

SQUAD_VALIDATION = "WITH " + _PARSED + """,
sides AS (
  SELECT request_id, 1 AS side FROM routed WHERE kind = 'prediction'
  UNION ALL SELECT request_id, 2 FROM routed WHERE kind = 'prediction'
),
m AS (
  SELECT m.request_id, m.side, d.Id, d.role
  FROM members m LEFT JOIN directory d ON d.name = m.member WHERE m.entry <> 'name'
),
counts AS (
  SELECT s.request_id, s.side,
    CAST(count(m.request_id) AS INTEGER) AS members,
    CAST(count_if(m.request_id IS NOT NULL AND m.Id IS NULL) AS INTEGER) AS unknown,
    CAST(count_if(m.role = 'GK') AS INTEGER) AS gk, CAST(count_if(m.role = 'DF') AS INTEGER) AS df,
    CAST(count_if(m.role = 'MD') AS INTEGER) AS md, CAST(count_if(m.role = 'FW') AS INTEGER) AS fw
  FROM sides s LEFT JOIN m ON m.request_id = s.request_id AND m.side = s.side
  GROUP BY s.request_id, s.side
)
SELECT *, unknown = 0 AND gk = 1 AND df >= 3 AND md >= 2 AND fw >= 1 AS valid FROM counts"""

PLAYER_REPORT_RESPONSES = "WITH " + _PARSED + ", " + _FACTS + """,
totals AS (
  SELECT player_Id, sum(no_of_fouls) AS fouls, sum(no_of_goals) AS goals, sum(no_of_own_goals) AS og,
    CASE WHEN sum(normal_pass) + 2 * sum(key_pass) = 0 THEN NULL
         ELSE 100.0 * (sum(accurate_normal_pass) + 2 * sum(accurate_key_pass))
              / (sum(normal_pass) + 2 * sum(key_pass)) END AS ppa,
    CASE WHEN sum(total_shots) = 0 THEN NULL
         ELSE 100.0 * (sum(shot_on_target_and_goal) + 0.5 * sum(shot_on_target_and_not_goal))
              / sum(total_shots) END AS pst
  FROM facts GROUP BY player_Id
)
SELECT r.request_id, CASE WHEN d.Id IS NULL THEN 'not_found' ELSE 'ok' END AS status, r.name,
  p.birthArea, p.birthDate, p.foot, p.role, p.height, p.passportArea, p.weight,
  CAST(t.ppa AS DOUBLE) AS percent_pass_accuracy, CAST(t.pst AS DOUBLE) AS percent_shots_on_target,
  CASE WHEN d.Id IS NOT NULL THEN CAST(coalesce(t.fouls, 0) AS BIGINT) END AS fouls,
  CASE WHEN d.Id IS NOT NULL THEN CAST(coalesce(t.goals, 0) AS BIGINT) END AS goals,
  CASE WHEN d.Id IS NOT NULL THEN CAST(coalesce(t.og, 0) AS BIGINT) END AS own_goals
FROM routed r LEFT JOIN directory d ON d.name = r.name
  LEFT JOIN players p ON p.Id = d.Id LEFT JOIN totals t ON t.player_Id = d.Id
WHERE r.kind = 'player'"""

MATCH_REPORT_RESPONSES = "WITH " + _PARSED + ", " + _FACTS + """,
named AS (
  SELECT f.*, p.name AS player_name, t.name AS team_name
  FROM facts f LEFT JOIN players p ON p.Id = f.player_Id LEFT JOIN teams t ON t.Id = f.team_Id
),
per_match AS (
  SELECT match_date, label, any_value(duration) AS duration, any_value(venue) AS venue,
    any_value(gameweek) AS gameweek,
    coalesce(list_sort(list({'name': player_name, 'team': team_name, 'number_of_goals': no_of_goals})
      FILTER (WHERE no_of_goals > 0), 'ASC', 'NULLS FIRST'), []) AS goals,
    coalesce(list_sort(list({'name': player_name, 'team': team_name, 'number_of_goals': no_of_own_goals})
      FILTER (WHERE no_of_own_goals > 0), 'ASC', 'NULLS FIRST'), []) AS own_goals,
    coalesce(list_sort(list(player_name) FILTER (WHERE yellow_card > 0 AND player_name IS NOT NULL),
      'ASC', 'NULLS FIRST'), []) AS yellow_cards,
    coalesce(list_sort(list(player_name) FILTER (WHERE red_card > 0 AND player_name IS NOT NULL),
      'ASC', 'NULLS FIRST'), []) AS red_cards
  FROM named GROUP BY match_date, label
),
scored AS (
  SELECT *,
    trim(split_part(split_part(label, ',', 1), '-', 1)) AS home,
    trim(substr(split_part(label, ',', 1), strpos(split_part(label, ',', 1), '-') + 1)) AS away,
    TRY_CAST(trim(split_part(substr(label, strpos(label, ',') + 1), '-', 1)) AS BIGINT) AS hg,
    TRY_CAST(trim(substr(substr(label, strpos(label, ',') + 1),
                         strpos(substr(label, strpos(label, ',') + 1), '-') + 1)) AS BIGINT) AS ag
  FROM per_match
)
SELECT r.request_id, CASE WHEN s.label IS NULL THEN 'not_found' ELSE 'ok' END AS status,
  CASE WHEN s.label IS NOT NULL THEN r.date END AS date, s.duration,
  CASE WHEN s.hg > s.ag THEN s.home WHEN s.hg < s.ag THEN s.away END AS winner,
  s.venue, s.gameweek, s.goals, s.own_goals, s.yellow_cards, s.red_cards
FROM routed r LEFT JOIN scored s ON strftime(s.match_date, '%Y-%m-%d') = r.date AND s.label = r.label
WHERE r.kind = 'match'"""

ANSWER_REQUESTS = "WITH " + _PARSED + ", " + _FACTS + """,
side_checks AS (
  SELECT m.request_id, m.side,
    count_if(d.Id IS NULL) AS unknown, count_if(d.role = 'GK') AS gk, count_if(d.role = 'DF') AS df,
    count_if(d.role = 'MD') AS md, count_if(d.role = 'FW') AS fw
  FROM members m LEFT JOIN directory d ON d.name = m.member WHERE m.entry <> 'name'
  GROUP BY m.request_id, m.side
),
pred_status AS (
  SELECT r.request_id,
    CASE WHEN coalesce(max(c.unknown), 0) > 0 THEN 'not_found'
         WHEN count(c.side) = 2 AND bool_and(c.gk = 1 AND c.df >= 3 AND c.md >= 2 AND c.fw >= 1) THEN 'ok'
         ELSE 'invalid_squad' END AS status
  FROM routed r LEFT JOIN side_checks c ON c.request_id = r.request_id
  WHERE r.kind = 'prediction' GROUP BY r.request_id
),
match_keys AS (SELECT DISTINCT strftime(match_date, '%Y-%m-%d') AS d, label FROM facts)
SELECT r.request_id, r.kind,
  CASE r.kind
    WHEN 'prediction' THEN p.status
    WHEN 'player' THEN CASE WHEN r.name IN (SELECT name FROM directory) THEN 'ok' ELSE 'not_found' END
    WHEN 'match' THEN CASE WHEN EXISTS (SELECT 1 FROM match_keys k WHERE k.d = r.date AND k.label = r.label)
                           THEN 'ok' ELSE 'not_found' END
    ELSE r.kind END AS status
FROM routed r LEFT JOIN pred_status p ON p.request_id = r.request_id"""

QUERIES = {
    "answer_requests": ANSWER_REQUESTS,
    "match_report_responses": MATCH_REPORT_RESPONSES,
    "parse_requests": PARSE_REQUESTS,
    "request_routing": REQUEST_ROUTING,
    "resolve_player_names": RESOLVE_PLAYER_NAMES,
    "squad_validation": SQUAD_VALIDATION,
    "player_report_responses": PLAYER_REPORT_RESPONSES,
}
