"""Quality rules whose thresholds follow each language and source.

What is odd in one source is normal in another, so the limits are not fixed. Mergeable quantile
sketches give the quartiles of every measure per language and source, each partition sketching its
own rows. The limits join back to the documents, which are kept if all their measures are within.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import free_name, read_documents, store

#: ASCII white space, which separates words.
BLANK = r"[\x20\x09-\x0D]"
#: Least distance from the median at which each measure can fail, whatever the spread.
LEAST_SPREAD = {"symbols_per_word": 0.25, "duplicate_lines": 0.3, "repeated_words": 0.3, "word_length": 4.0}


def _counts(text: str, words: str) -> dict[str, Column]:
    """The counts that need one pass over the text or its words."""
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return {
        "n_words": F.size(words).cast("bigint"),
        "word_chars": F.length(F.array_join(words, "")).cast("bigint"),
        "n_symbols": F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("bigint"),
        "n_lines": F.size(lines).cast("bigint"),
        "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("bigint"),
    }


def text_measures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without its texts, with these counts, null texts having no words: ``n_words``,
    ``word_chars`` (characters in words), ``n_symbols`` (of ``#*$%&|<>``), ``n_lines`` (with a word),
    ``n_dup_lines`` (equal to an earlier one), and ``n_repeat_words`` (words in three-word windows
    that the text has twice or more). Columns of these names are replaced."""
    text, words, hashes, marks, places = (free_name(docs, x) for x in ("_text", "_words", "_windows", "_sorted", "_places"))
    rows = docs.withColumn(text, F.coalesce(F.col(text_col), F.lit("")))
    rows = rows.withColumn(words, F.filter(F.split(text, BLANK + "+"), lambda w: w != ""))
    counts = _counts(text, words)
    last = F.size(words) - 3
    window = lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(3)))
    rows = rows.withColumn(hashes, F.when(last >= 0, F.transform(F.sequence(F.lit(0), last), window)).otherwise(F.array().cast("array<bigint>")))
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in counts and c not in ("n_repeat_words", text_col)]
    rows = rows.select(*kept, *(c.alias(name) for name, c in counts.items()), hashes)
    # Most texts have no window twice. In the others, sorting brings equal windows together.
    pairs = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    rows = rows.withColumn(marks, F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), pairs)).drop(hashes)
    equal = lambda x, k: (x["h"] == F.get(marks, k - 1)["h"]) | (x["h"] == F.get(marks, k + 1)["h"])
    rows = rows.withColumn(places, F.sort_array(F.transform(F.filter(marks, lambda x, k: F.coalesce(equal(x, k), F.lit(False))), lambda x: x["i"]))).drop(marks)
    # A window adds its three words, less those that the next one covers as well.
    added = F.transform(places, lambda p, k: F.least(F.lit(3), F.coalesce(F.get(places, k + 1) - p, F.lit(3))))
    total = F.coalesce(F.aggregate(added, F.lit(0), lambda a, b: a + b), F.lit(0)).cast("bigint")
    return rows.withColumn("n_repeat_words", total).drop(places)


def judged(docs: DataFrame, text_col: str = "text", groups: tuple[str, ...] = ("lang", "source"), spread: float = 4.0) -> DataFrame:
    """The measures of ``docs`` with ``base_failed`` and ``kept``.

    ``base_failed``: fewer than 50 words, or over half of the words in repeated windows. Of the other
    documents, one is kept unless a measure is above its group's limit: the median plus ``spread``
    times the distance between the quartiles, or plus ``LEAST_SPREAD`` if that is more. Missing
    values of ``groups`` form groups of their own; documents in a group of which none passed the
    first test have failed it too. An empty table gives an empty result.
    """
    n = F.greatest("n_words", F.lit(1))
    measures = {
        "symbols_per_word": F.col("n_symbols") / n,
        "duplicate_lines": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
        "repeated_words": F.col("n_repeat_words") / n,
        "word_length": F.col("word_chars") / n,
    }
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    rows = store(text_measures(docs, text_col).withColumn("base_failed", failed), "text-measures")
    keys = [F.coalesce(F.concat(F.lit("="), F.col(g).cast("string")), F.lit("")).alias(f"_by_{g}") for g in groups]
    names = [f"_by_{g}" for g in groups]
    quartiles = store(rows.where("not base_failed").select(*keys, *(m.alias(k) for k, m in measures.items())).groupBy(names).agg(
        *(F.percentile_approx(k, [0.25, 0.5, 0.75], 1000).alias(f"_limit_{k}") for k in measures)), "quartiles")
    limit = lambda k: F.col(f"_limit_{k}")[1] + F.greatest(spread * (F.col(f"_limit_{k}")[2] - F.col(f"_limit_{k}")[0]), F.lit(LEAST_SPREAD[k]))
    within = F.lit(True)
    for k, m in measures.items():
        within &= F.coalesce(m <= limit(k), F.lit(True))
    joined = rows.select("*", *keys).join(quartiles, names, "left")
    return joined.withColumn("kept", ~F.col("base_failed") & within).select(*[F.col(f"`{c}`") for c in rows.columns], "kept")


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict for every row of ``documents``."""
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged(read_documents(spark, folder).select("doc_id", "text", "lang", "source")).select(columns)
