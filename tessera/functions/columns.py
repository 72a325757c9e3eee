"""Reusable Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# Leading or trailing runs of white space.
WHITE_SPACE_EDGES = r"(?U)\A[\s\x1c-\x1f]+|[\s\x1c-\x1f]+\z"


def col_or_name(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round5(x: Column) -> Column:
    """Round half up to five decimals, the same way in every engine: floor(x * 1e5 + 0.500001) / 1e5."""
    return F.floor(x * F.lit(100000.0) + F.lit(0.500001)) / F.lit(100000.0)


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double, null when the denominator is 0 or null."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def has_tag(tags: Column | str, tag_id: int) -> Column:
    """True when the tag list holds ``tag_id``; a null list counts as empty."""
    found = F.array_contains(col_or_name(tags).getField("id"), F.lit(tag_id))
    # A null list, or a list with null entries that lacks the tag, gives null: count it as absent.
    return F.coalesce(found, F.lit(False))


def trimmed(c: Column | str) -> Column:
    """Strip leading and trailing white space of any kind (spaces, tabs, line ends, the
    Unicode spaces and the separators \\x1c-\\x1f that Python's str.strip also removes)."""
    return F.regexp_replace(col_or_name(c), WHITE_SPACE_EDGES, "")


def text_boolean(c: Column | str) -> Column:
    """Read text as a boolean ignoring case and surrounding spaces; anything but true/false is null."""
    t = F.lower(trimmed(c))
    return F.when(t == "true", F.lit(True)).when(t == "false", F.lit(False))


def text_integer(c: Column | str) -> Column:
    """Read text as a bigint; empty, NA and other non-integer text give null."""
    return col_or_name(c).try_cast("bigint")


def variant_type(v: Column) -> Column:
    """Type name of a variant value (BOOLEAN, BIGINT, STRING, OBJECT<...>, ARRAY<...>, VOID)."""
    return F.schema_of_variant(v)


def variant_field(v: Column, name: str) -> Column:
    """The field ``name`` of a variant object as a variant; SQL null when absent."""
    return F.try_variant_get(v, f"$.{name}", "variant")


def variant_string(v: Column) -> Column:
    """The value when it is a JSON string, otherwise null."""
    return F.when(variant_type(v) == "STRING", F.try_variant_get(v, "$", "string"))
