"""DuckDB reference SQL for the link-graph queries over the raw ``link_lines`` table."""

# Parsed edges: strip white space at both ends, split on tabs, keep lines with two fields or more.
_EDGES = r"""
stripped AS (
  SELECT regexp_replace(line, '^[\s\x0b\x1c-\x1f\x85\xa0]+|[\s\x0b\x1c-\x1f\x85\xa0]+$', '', 'g') AS s
  FROM link_lines
),
fields AS (SELECT string_split(s, chr(9)) AS f FROM stripped),
edges AS (SELECT f[1] AS src, f[2] AS dst FROM fields WHERE len(f) >= 2)"""

LINK_EDGES_PARSED = "WITH " + _EDGES + "\nSELECT src, dst FROM edges"

LINK_ADJACENCY = "WITH " + _EDGES + """
SELECT src, list_sort(list(dst)) AS dsts FROM edges GROUP BY src ORDER BY src"""

INITIAL_RANKS = "WITH " + _EDGES + "\nSELECT DISTINCT src AS node, CAST(1.0 AS DOUBLE) AS rank FROM edges"

_DEGREE = _EDGES + """,
deg AS (SELECT src, count(*) AS od FROM edges GROUP BY src)"""

RANK_CONTRIBUTIONS = "WITH " + _DEGREE + """
SELECT e.src, e.dst, CAST(count(*) AS BIGINT) AS edges,
       CAST(count(*) AS DOUBLE) * 1.0 / any_value(d.od) AS contribution
FROM edges e JOIN deg d USING (src) GROUP BY e.src, e.dst"""

NODES_WITHOUT_INLINKS = "WITH " + _EDGES + """
SELECT DISTINCT src AS node FROM edges WHERE src NOT IN (SELECT dst FROM edges)"""

DANGLING_NODES = "WITH " + _EDGES + """
SELECT dst AS node, CAST(count(*) AS BIGINT) AS inlinks FROM edges
WHERE dst NOT IN (SELECT src FROM edges) GROUP BY dst"""

NODE_DEGREES = "WITH " + _EDGES + """,
nodes AS (SELECT src AS node FROM edges UNION SELECT dst FROM edges),
o AS (SELECT src AS node, count(*) AS od, count(DISTINCT dst) AS dod FROM edges GROUP BY src),
i AS (SELECT dst AS node, count(*) AS idg, count(DISTINCT src) AS did FROM edges GROUP BY dst)
SELECT n.node, CAST(coalesce(od, 0) AS BIGINT) AS out_degree, CAST(coalesce(idg, 0) AS BIGINT) AS in_degree,
       CAST(coalesce(dod, 0) AS BIGINT) AS distinct_out, CAST(coalesce(did, 0) AS BIGINT) AS distinct_in
FROM nodes n LEFT JOIN o USING (node) LEFT JOIN i USING (node)"""


def _round(prev: str, nxt: str) -> str:
    """One damped round from vector ``prev`` to ``nxt``, rounded half up to five places."""
    return f""",
{nxt}_sum AS (
  SELECT e.dst AS node, sum({prev}.rank / d.od) AS s
  FROM edges e JOIN deg d USING (src) JOIN {prev} ON {prev}.node = e.src GROUP BY e.dst
),
{nxt} AS (
  SELECT n.node,
    floor((CAST(0.15 AS DOUBLE) + CAST(0.85 AS DOUBLE) * coalesce(s, 0.0)) * 100000.0 + 0.500001)
      / 100000.0 AS rank
  FROM (SELECT dst AS node FROM edges UNION SELECT node FROM {prev}) n LEFT JOIN {nxt}_sum USING (node)
)"""


_R0 = _DEGREE + """,
r0 AS (SELECT DISTINCT src AS node, CAST(1.0 AS DOUBLE) AS rank FROM edges)"""

PAGERANK_STEP = "WITH " + _R0 + _round("r0", "r1") + "\nSELECT node, rank FROM r1"

PAGERANK_FIXED_ROUNDS = (
    "WITH " + _R0 + _round("r0", "r1") + _round("r1", "r2") + _round("r2", "r3")
    + "\nSELECT node, rank FROM r3"
)

RANK_CONVERGENCE_CHECK = "WITH " + _R0 + _round("r0", "r1") + """
SELECT CAST(count(*) AS BIGINT) AS nodes,
       CAST(count_if(abs(coalesce(r0.rank, 1.0) - r1.rank) < 0.9) AS BIGINT) AS settled,
       count(*) = count_if(abs(coalesce(r0.rank, 1.0) - r1.rank) < 0.9) AS converged
FROM r1 LEFT JOIN r0 USING (node)"""

QUERIES = {
    "link_edges_parsed": LINK_EDGES_PARSED,
    "link_adjacency": LINK_ADJACENCY,
    "initial_ranks": INITIAL_RANKS,
    "rank_contributions": RANK_CONTRIBUTIONS,
    "nodes_without_inlinks": NODES_WITHOUT_INLINKS,
    "dangling_nodes": DANGLING_NODES,
    "node_degrees": NODE_DEGREES,
    "pagerank_step": PAGERANK_STEP,
    "pagerank_fixed_rounds": PAGERANK_FIXED_ROUNDS,
    "rank_convergence_check": RANK_CONVERGENCE_CHECK,
}
