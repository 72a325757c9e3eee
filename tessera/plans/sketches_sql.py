"""DuckDB reference SQL for the sketch queries."""

# A raw line with its validity under the five record rules, and the typed fields.
_VALID = r"""
parsed AS (
  SELECT line, CASE WHEN json_valid(line) THEN line END AS j FROM drawings
),
typed AS (
  SELECT line,
    j IS NOT NULL AND json_type(j) = 'OBJECT' AS is_object,
    json_type(j, '$.word') AS word_t,
    json_extract_string(j, '$.word') AS word,
    json_type(j, '$.countrycode') AS country_t,
    json_extract_string(j, '$.countrycode') AS countrycode,
    json_type(j, '$.recognized') AS recog_t,
    json_extract_string(j, '$.recognized') AS recog_s,
    json_type(j, '$.key_id') AS key_t,
    json_extract_string(j, '$.key_id') AS key_id,
    json_type(j, '$.drawing') AS drawing_t,
    json_extract(j, '$.drawing') AS drawing,
    json_extract_string(j, '$.timestamp') AS ts
  FROM parsed
),
checked AS (
  SELECT *,
    CASE WHEN recog_t = 'BOOLEAN' THEN recog_s = 'true'
         WHEN recog_t IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND TRY_CAST(recog_s AS DOUBLE) = 1 THEN true
         WHEN recog_t IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND TRY_CAST(recog_s AS DOUBLE) = 0 THEN false
    END AS recognized,
    drawing_t = 'ARRAY' AND json_array_length(drawing) >= 1 AND list_bool_and(list_transform(
      CAST(json_extract(drawing, '$[*]') AS JSON[]),
      lambda s: json_type(s) = 'ARRAY' AND json_array_length(s) = 2
        AND json_type(s, '$[0]') = 'ARRAY' AND json_type(s, '$[1]') = 'ARRAY'
        AND json_array_length(s, '$[0]') = json_array_length(s, '$[1]')
        AND coalesce(list_bool_and(list_transform(CAST(json_extract(s, '$[0][*]') AS JSON[]),
              lambda v: json_type(v) IN ('UBIGINT', 'BIGINT'))), true)
        AND coalesce(list_bool_and(list_transform(CAST(json_extract(s, '$[1][*]') AS JSON[]),
              lambda v: json_type(v) IN ('UBIGINT', 'BIGINT'))), true)
    )) AS strokes_ok
  FROM typed
),
validated AS (
  SELECT *, coalesce(is_object
    AND word_t = 'VARCHAR' AND regexp_full_match(word, '[\p{L}\s\x0b\x1c-\x1f\x85\xa0]*')
    AND country_t = 'VARCHAR' AND regexp_full_match(countrycode, '[A-Z]{2}')
    AND recognized IS NOT NULL
    AND key_t = 'VARCHAR' AND regexp_full_match(key_id, '[0-9]{16}')
    AND strokes_ok, false) AS valid
  FROM checked
),
good AS (
  SELECT *, TRY_CAST(json_extract(drawing, '$[0][0][0]') AS BIGINT) AS start_x,
            TRY_CAST(json_extract(drawing, '$[0][1][0]') AS BIGINT) AS start_y,
            TRY_CAST(CASE WHEN regexp_full_match(substr(ts, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                     THEN substr(ts, 1, 10) END AS DATE) AS day
  FROM validated WHERE valid
)"""

DRAWING_VALIDATION = "WITH " + _VALID + "\nSELECT line, valid FROM validated"

SKETCH_RECOGNITION_COUNTS = "WITH " + _VALID + """
SELECT CAST(count_if(recognized) AS BIGINT) AS recognized_count,
       CAST(count_if(NOT recognized AND dayofweek(day) IN (0, 6)) AS BIGINT) AS weekend_unrecognized_count
FROM good WHERE word = 'cat'"""

SKETCH_FAR_START_BY_COUNTRY = "WITH " + _VALID + """
SELECT countrycode, CAST(count(*) AS BIGINT) AS drawings FROM good
WHERE word = 'cat' AND sqrt(CAST(start_x AS DOUBLE) * start_x + CAST(start_y AS DOUBLE) * start_y) > 100.0
GROUP BY countrycode ORDER BY countrycode"""

DRAWING_WEEKEND_FLAGS = "WITH " + _VALID + """
SELECT key_id, word, countrycode, recognized, day, dayofweek(day) IN (0, 6) AS is_weekend FROM good"""

DRAWING_START_DISTANCE = "WITH " + _VALID + """
SELECT key_id, word, countrycode, start_x, start_y,
       sqrt(CAST(start_x AS DOUBLE) * start_x + CAST(start_y AS DOUBLE) * start_y) AS start_distance
FROM good"""

WORD_COUNTRY_RECOGNITION_RATES = "WITH " + _VALID + """
SELECT word, countrycode, CAST(count(*) AS BIGINT) AS drawings,
       CAST(count_if(recognized) AS BIGINT) AS recognized,
       CAST(count_if(recognized) AS DOUBLE) / count(*) AS recognized_share
FROM good GROUP BY word, countrycode"""

DRAWING_KEY_DUPLICATES = "WITH " + _VALID + """
SELECT key_id, CAST(count(*) AS BIGINT) AS lines, CAST(count(DISTINCT line) AS BIGINT) AS distinct_lines
FROM good GROUP BY key_id HAVING count(*) >= 2"""

# Text read as a boolean ignoring case and surrounding spaces.
_STATS = r"""
stats AS (
  SELECT key_id, word,
    CASE lower(regexp_replace(recognized, '^\s+|\s+$', '', 'g'))
      WHEN 'true' THEN true WHEN 'false' THEN false END AS recog,
    TRY_CAST(Total_Strokes AS BIGINT) AS strokes, recognized, Total_Strokes
  FROM shape_stats
)"""

SKETCH_MEAN_STROKES = "WITH " + _STATS + """
SELECT recog AS recognized, avg(strokes) AS mean_strokes
FROM stats WHERE word = 'cat' AND recog IS NOT NULL GROUP BY recog ORDER BY recog DESC"""

SHAPES_STATS_JOIN = """
SELECT s.key_id, s.word, s.countrycode, t.recognized, t.Total_Strokes
FROM shapes s LEFT JOIN shape_stats t ON s.key_id = t.key_id"""

SKETCH_SHORT_UNRECOGNIZED_BY_COUNTRY = "WITH " + _STATS + """
SELECT s.countrycode, CAST(count(*) AS BIGINT) AS drawings
FROM shapes s JOIN stats t ON s.key_id = t.key_id
WHERE s.word = 'cat' AND t.recog = false AND t.strokes < 3
GROUP BY s.countrycode ORDER BY s.countrycode NULLS FIRST"""

SKETCH_STROKE_LENGTH_BY_WORD = "WITH " + _VALID + """,
strokes AS (
  SELECT word, json_array_length(s, '$[0]') AS points
  FROM (SELECT word, unnest(CAST(json_extract(drawing, '$[*]') AS JSON[])) AS s FROM good)
)
SELECT word, CAST(count(*) AS BIGINT) AS strokes, CAST(sum(points) AS BIGINT) AS points,
       sum(points) / count(*) AS mean_points
FROM strokes GROUP BY word"""

QUERIES = {
    "sketch_stroke_length_by_word": SKETCH_STROKE_LENGTH_BY_WORD,
    "drawing_validation": DRAWING_VALIDATION,
    "sketch_recognition_counts": SKETCH_RECOGNITION_COUNTS,
    "sketch_far_start_by_country": SKETCH_FAR_START_BY_COUNTRY,
    "drawing_weekend_flags": DRAWING_WEEKEND_FLAGS,
    "drawing_start_distance": DRAWING_START_DISTANCE,
    "word_country_recognition_rates": WORD_COUNTRY_RECOGNITION_RATES,
    "drawing_key_duplicates": DRAWING_KEY_DUPLICATES,
    "sketch_mean_strokes": SKETCH_MEAN_STROKES,
    "shapes_stats_join": SHAPES_STATS_JOIN,
    "sketch_short_unrecognized_by_country": SKETCH_SHORT_UNRECOGNIZED_BY_COUNTRY,
}
