"""Sketch records: validation of raw JSON lines and the counts built on valid drawings.

A raw line is parsed once into a variant, so each rule can check the JSON type of a field
(a number where text is required fails) without any per-row Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.columns import variant_field, variant_string, variant_type

# Rule 1: only Unicode letters or white space (Python's isalpha/isspace, which also count
# the separators \x1c-\x1f as space); the empty word is allowed.
WORD_PATTERN = r"(?U)\A[\p{L}\s\x1c-\x1f]*\z"
# Rule 2: exactly two capital letters A-Z.
COUNTRY_PATTERN = r"\A[A-Z]{2}\z"
# Rule 4: exactly sixteen ASCII digits.
KEY_PATTERN = r"\A[0-9]{16}\z"

_NUMBER_TYPES = ("BIGINT", "DOUBLE", "FLOAT")
_STROKES_TYPES = ("ARRAY<ARRAY<ARRAY<BIGINT>>>", "ARRAY<ARRAY<ARRAY<VOID>>>")
# Types of strokes with a number that is no bigint: a fraction, or a whole number beyond 64 bits.
_WIDE_STROKES = r"\AARRAY<ARRAY<ARRAY<(DECIMAL\([0-9,]+\)|DOUBLE)>>>\z"
#: Rules that a line can break, in the order in which they are checked.
RULES = ("not one JSON object", "word", "countrycode", "recognized", "key_id", "drawing", "coordinate beyond 64 bits")


def _is_number(t: Column) -> Column:
    return t.isin(*_NUMBER_TYPES) | t.startswith("DECIMAL")


def _strokes(line: str, number: str) -> Column:
    """The drawing in the text of a line, read as lists of ``number``."""
    return F.from_json(line, f"struct<drawing: array<array<array<{number}>>>>")["drawing"]


def _all_coordinates(drawing: Column, test) -> Column:
    return F.forall(drawing, lambda stroke: F.forall(stroke, lambda axis: F.forall(axis, test)))


def _strokes_ok(drawing: Column) -> Column:
    def stroke_ok(s: Column) -> Column:
        xs, ys = F.get(s, 0), F.get(s, 1)
        return (
            (F.size(s) == 2)
            & (F.size(xs) == F.size(ys))
            & F.forall(xs, lambda v: v.isNotNull())
            & F.forall(ys, lambda v: v.isNotNull())
        )

    return (F.size(drawing) >= 1) & F.forall(drawing, stroke_ok)


def parse_drawings(lines: DataFrame) -> DataFrame:
    """Parse raw sketch lines (``line``) into typed fields, the ``broken`` rules and a ``valid`` flag.

    A line is valid when it is exactly one JSON object and (1) ``word`` is text of letters or
    white space, (2) ``countrycode`` is two of A-Z, (3) ``recognized`` is true/false or a number
    equal to 0 or 1, (4) ``key_id`` is sixteen digits, and (5) ``drawing`` is a non-empty list of
    strokes, each two integer lists of equal length. A coordinate beyond 64 bits is an integer too, so
    its line is valid; it is null in ``drawing`` and named in ``broken``.
    """
    # Wrapping in [...] makes trailing text after the first object a parse error. The parsed
    # value is its own column, so each line is parsed once and its fields read from it.
    wrapped = F.try_parse_json(F.concat(F.lit("["), F.col("line"), F.lit("]")))
    step1 = lines.select("line", wrapped.alias("_w"))
    step2 = step1.select(
        "line",
        (
            variant_type(F.col("_w")).startswith("ARRAY<OBJECT")
            & F.try_variant_get("_w", "$[1]", "variant").isNull()
        ).alias("_single"),
        F.try_variant_get("_w", "$[0]", "variant").alias("_rec"),
    )
    rec = F.col("_rec")
    word_v, country_v = variant_field(rec, "word"), variant_field(rec, "countrycode")
    recog_v, key_v, draw_v = (
        variant_field(rec, "recognized"),
        variant_field(rec, "key_id"),
        variant_field(rec, "drawing"),
    )
    parsed = step2.select(
        "line",
        "_single",
        variant_string(word_v).alias("word"),
        variant_string(country_v).alias("countrycode"),
        variant_type(recog_v).alias("_recog_type"),
        F.try_variant_get(recog_v, "$", "double").alias("_recog_num"),
        F.try_variant_get(recog_v, "$", "boolean").alias("_recog_bool"),
        variant_string(key_v).alias("key_id"),
        variant_type(draw_v).alias("_draw_type"),
        # The variant type check above proves the strokes are integer lists; Jackson's reader
        # turns them into arrays faster than a variant cast.
        _strokes("line", "bigint").alias("_drawing"),
        # Few lines have numbers of another kind; only those are read again, as text.
        F.when(variant_type(draw_v).rlike(_WIDE_STROKES), _strokes("line", "string")).alias("_wide"),
        F.try_variant_get(rec, "$.timestamp", "string").alias("timestamp"),
    )
    rt = F.col("_recog_type")
    recognized = (
        F.when(rt == "BOOLEAN", F.col("_recog_bool"))
        .when(_is_number(rt) & (F.col("_recog_num") == 1.0), F.lit(True))
        .when(_is_number(rt) & (F.col("_recog_num") == 0.0), F.lit(False))
    )
    whole = _all_coordinates(F.col("_wide"), lambda v: v.rlike(r"\A-?[0-9]+\z"))
    drawing_ok = F.when(F.col("_draw_type").isin(*_STROKES_TYPES), _strokes_ok(F.col("_drawing"))).otherwise(
        whole & _strokes_ok(F.col("_wide"))
    )
    narrow = F.transform("_wide", lambda s: F.transform(s, lambda a: F.transform(a, lambda v: v.try_cast("bigint"))))
    kept = [
        F.col("_single"),
        F.col("word").rlike(WORD_PATTERN),
        F.col("countrycode").rlike(COUNTRY_PATTERN),
        recognized.isNotNull(),
        F.col("key_id").rlike(KEY_PATTERN),
        drawing_ok,
        ~F.coalesce(whole, F.lit(False)) | _all_coordinates(narrow, lambda v: v.isNotNull()),
    ]
    broken = F.array_compact(F.array(*[F.when(~F.coalesce(k, F.lit(False)), F.lit(r)) for k, r in zip(kept, RULES)]))
    typed = parsed.select(
        "line",
        F.xxhash64("line").alias("line_hash"),
        broken.alias("broken"),
        "key_id",
        "word",
        "countrycode",
        recognized.alias("recognized"),
        "timestamp",
        F.coalesce("_drawing", F.when(whole, narrow)).alias("drawing"),
    )
    return typed.withColumn("valid", F.forall("broken", lambda rule: rule == RULES[-1]))


def _parsed(lines: DataFrame) -> DataFrame:
    """Accept raw lines or records already parsed by :func:`parse_drawings`."""
    return lines if "valid" in lines.columns else parse_drawings(lines)


def drawing_validation(lines: DataFrame) -> DataFrame:
    """Each raw line with its validity under the five record rules."""
    return _parsed(lines).select("line", "valid")


def valid_drawings(lines: DataFrame) -> DataFrame:
    """Only the valid records, typed: line_hash, key_id, word, countrycode, recognized, timestamp,
    drawing. ``lines`` may be raw lines or the output of :func:`parse_drawings`."""
    return _parsed(lines).filter("valid").drop("valid", "broken", "line")


def whole_drawings(rows: DataFrame) -> DataFrame:
    """Key and strokes of the valid drawings of :func:`sorted_out`, in doubles, which also hold
    coordinates beyond 64 bits."""
    stored = F.col("drawing").cast("array<array<array<double>>>")
    return rows.where("valid").select("key_id", F.when(F.col("set_aside"), _strokes("line", "double")).otherwise(stored).alias("drawing"))


def sorted_out(lines: DataFrame) -> DataFrame:
    """Every line once, parsed, with ``set_aside``: true where a rule is broken. Only such rows keep
    the text of their ``line``."""
    aside = F.size("broken") > 0
    return _parsed(lines).withColumns({"line": F.when(aside, F.col("line")), "set_aside": aside})


def loaded_drawings(rows: DataFrame) -> DataFrame:
    """The typed records of :func:`sorted_out`."""
    return with_weekend(rows.where("not set_aside")).select(
        "key_id", "word", "countrycode", "recognized", "day", F.col("drawing").alias("strokes")
    )


def quarantined_lines(rows: DataFrame) -> DataFrame:
    """The lines of :func:`sorted_out` that were set aside, with the rules they break."""
    return rows.where("set_aside").select("line", F.col("broken").alias("reasons"))


def with_weekend(drawings: DataFrame) -> DataFrame:
    """Add ``day`` (first ten characters of timestamp as a date, null when not a real date)
    and ``is_weekend`` (Saturday or Sunday)."""
    day = F.try_to_date(F.substring("timestamp", 1, 10), "yyyy-MM-dd")
    return drawings.withColumn("day", day).withColumn(
        "is_weekend", F.weekday("day").isin(5, 6)
    )


def with_start_distance(drawings: DataFrame) -> DataFrame:
    """Add the first point of the first stroke and its distance from the origin."""
    first = F.get(F.col("drawing"), 0)
    x = F.get(F.get(first, 0), 0)
    y = F.get(F.get(first, 1), 0)
    return drawings.withColumns(
        {
            "start_x": x,
            "start_y": y,
            "start_distance": F.sqrt(x.cast("double") * x + y.cast("double") * y),
        }
    )


def select_word(drawings: DataFrame, word: str) -> DataFrame:
    """Exact, case-sensitive match on the word."""
    return drawings.filter(F.col("word") == F.lit(word))


def recognition_counts(lines: DataFrame, word: str) -> DataFrame:
    """One row: recognized drawings of ``word`` and unrecognized ones made on a weekend."""
    d = with_weekend(select_word(valid_drawings(lines), word))
    return d.agg(
        F.count_if(F.col("recognized")).alias("recognized_count"),
        F.count_if(~F.col("recognized") & F.coalesce(F.col("is_weekend"), F.lit(False))).alias(
            "weekend_unrecognized_count"
        ),
    )


def far_start_by_country(lines: DataFrame, word: str, k: float) -> DataFrame:
    """Per country, drawings of ``word`` whose first point lies farther than ``k`` from the origin."""
    d = with_start_distance(select_word(valid_drawings(lines), word))
    return (
        d.filter(F.col("start_distance") > F.lit(float(k)))
        .groupBy("countrycode")
        .agg(F.count(F.lit(1)).alias("drawings"))
        .orderBy("countrycode")
    )


def weekend_flags(lines: DataFrame) -> DataFrame:
    return with_weekend(valid_drawings(lines)).select(
        "key_id", "word", "countrycode", "recognized", "day", "is_weekend"
    )


def start_distances(lines: DataFrame) -> DataFrame:
    return with_start_distance(valid_drawings(lines)).select(
        "key_id", "word", "countrycode", "start_x", "start_y", "start_distance"
    )


def word_country_recognition(lines: DataFrame) -> DataFrame:
    """Per (word, country): valid drawings, recognized ones and the recognized share."""
    return (
        valid_drawings(lines)
        .groupBy("word", "countrycode")
        .agg(
            F.count(F.lit(1)).alias("drawings"),
            F.count_if("recognized").alias("recognized"),
        )
        .withColumn("recognized_share", F.col("recognized") / F.col("drawings"))
    )


def stroke_lengths(lines: DataFrame) -> DataFrame:
    """Per word, strokes and points of its valid drawings and the mean points of a stroke."""
    points = F.aggregate("drawing", F.lit(0).cast("bigint"), lambda n, stroke: n + F.size(stroke[0]))
    return (
        valid_drawings(lines)
        .groupBy("word")
        .agg(F.sum(F.size("drawing")).alias("strokes"), F.sum(points).alias("points"))
        .withColumn("mean_points", F.col("points") / F.col("strokes"))
    )


def stroke_quantiles(lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per word: drawings and approximate median / 90th percentile of strokes per drawing.

    ``percentile_approx`` keeps a bounded sketch per group, so a hot word never gathers its rows
    in one place; with accuracy 10000 the rank error is at most 1e-4.
    """
    q = F.percentile_approx(F.size("drawing"), [0.5, 0.9], accuracy)
    return (
        valid_drawings(lines)
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("drawings"), q.alias("_q"))
        .select(
            "word",
            "drawings",
            F.col("_q")[0].cast("bigint").alias("median_strokes"),
            F.col("_q")[1].cast("bigint").alias("p90_strokes"),
        )
    )


def key_duplicates(lines: DataFrame) -> DataFrame:
    """Keys found on two or more valid lines, with the number of different line texts."""
    return (
        valid_drawings(lines)
        .groupBy("key_id")
        .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("line_hash").alias("distinct_lines"))
        .filter(F.col("lines") >= 2)
    )


def approx_distinct_keys(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per country, a HyperLogLog++ estimate of distinct keys (standard error ``rsd``)."""
    return (
        valid_drawings(lines)
        .groupBy("countrycode")
        .agg(F.approx_count_distinct("key_id", rsd).alias("distinct_keys"))
    )
