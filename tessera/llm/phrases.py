"""Phrases: words that stand together more often than their own frequency suggests.

Counts are kept as stripes. The key of a stripe is a prefix (nothing, a word, or two words), its value
counts the words that come next. So a stripe holds all extensions of its prefix, the empty prefix holds the words
themselves, and the largest entry of a stripe tells whether its prefix mostly goes on in one way.

Tasks build stripes for portions of text and add equal ones up before they send them. On the way, words
are 64-bit hashes and many stripes share a row. A stripe is dealt by its prefix and a few bits of the
next word, so one of a very frequent word is split. What comes together is merged entry by entry,
and only entries that occur often enough are written.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.common import read_documents, small_batches, store
from tessera.llm.words import in_portions, numbered, split_words

#: Characters after which a phrase cannot go on.
BREAKS = b".,;:!?\n\v\f\r"
#: Entries that a task holds before it sends them, and bytes of text for each group of stripes.
HELD, GROUP = 1_500_000, 16 << 20
_U = np.uint64
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_ENTRY = pa.schema([("words", pa.int8()), ("prefix", pa.uint64()), ("next", pa.uint64()), ("times", pa.int64())])
_WORD = pa.schema([("lang", pa.string()), ("text", pa.binary()), ("times", pa.int64())])


def _mixed(a: np.ndarray, b: np.ndarray | int) -> np.ndarray:
    """One number for an ordered pair."""
    h = (a * _U(0x9E3779B97F4A7C15) ^ b) * _U(0xD6E8FEB86659FD93)
    h = (h ^ h >> _U(32)) * _U(0xC2B2AE3D27D4EB4F)
    return h ^ h >> _U(29)


def _hashed(values: pa.Array) -> np.ndarray:
    return np.fromiter((xxhash.xxh3_64_intdigest(v) for v in values.to_pylist()), _U, len(values))


def _merged(stripes: list[pa.Table]) -> pa.Table:
    """Add up the entries that agree in prefix and next word."""
    table = pa.concat_tables(stripes)
    size, prefix, following, times = (c.to_numpy() for c in table.columns)
    by = np.lexsort([following, prefix])
    new = np.flatnonzero(np.concatenate([[True], (np.diff(prefix[by]) != 0) | (np.diff(following[by]) != 0)])) if len(by) else by
    total = np.add.reduceat(times[by], new) if len(by) else times
    return pa.table([size[by[new]], prefix[by[new]], following[by[new]], total], schema=_ENTRY)


def _merged_words(words: list[pa.Table]) -> pa.Table:
    table = pa.concat_tables(words).group_by(["lang", "text"]).aggregate([("times", "sum")])
    return table.select(["lang", "text", "times_sum"]).rename_columns(_WORD.names)


def _packed(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)) as stream:
        stream.write_table(table.combine_chunks())
    return sink.getvalue().to_pybytes()


def _stripes(langs: pa.Array, texts: pa.Array) -> tuple[pa.Table, pa.Table]:
    """Stripes of these texts: of prefixes with one or two words, and of the empty prefix."""
    words, row, piece = split_words(texts, b" \t", BREAKS, _LOWER)
    number, distinct = numbered(words)
    lang, names = numbered(langs)
    _, first, kind, times = np.unique(lang[row] * (len(distinct) + 1) + number, return_index=True, return_inverse=True, return_counts=True)
    own = pa.table([names.take(pa.array(lang[row[first]])), distinct.take(pa.array(number[first])).cast(pa.binary()), times], schema=_WORD)
    code = _mixed(_hashed(distinct)[number[first]], _hashed(names)[lang[row[first]]])[kind] if len(kind) else np.zeros(0, _U)
    two = np.flatnonzero(piece[1:] == piece[:-1])
    three = two[:-1][np.diff(two) == 1]
    pairs = _mixed(code[three], code[three + 1])
    columns = [np.repeat(np.array([2, 3], np.int8), [len(two), len(three)]), np.concatenate([code[two], pairs]),
               np.concatenate([code[two + 1], code[three + 2]]), np.ones(len(two) + len(three), np.int64)]
    return _merged([pa.table(columns, schema=_ENTRY)]), own


def frequent_phrases(docs: DataFrame, least: int, lang_col: str, text_col: str) -> DataFrame:
    """Entries of the merged stripes with at least ``least`` occurrences: ``words`` (1 to 3), the
    hashes ``prefix`` and ``next``, ``phrase`` (the hash that prefixes of longer phrases have) and ``times``;
    words also have ``lang`` and ``text``. Rows with 0 words hold parts of the number of all words
    of a language."""
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    groups = max(64, size // GROUP)

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stripes: list[pa.Table] = []
        words: list[pa.Table] = []

        def sent() -> pa.RecordBatch:
            entries, own = _merged(stripes), _merged_words(words)
            prefix, following = entries["prefix"].to_numpy(), entries["next"].to_numpy()
            out: dict[int, list] = {}
            for place, table, to in ((0, entries, _mixed(prefix, following >> _U(58))), (1, own, _hashed(own["text"]))):
                to = (to % _U(groups)).astype(np.int64)
                by = np.argsort(to, kind="stable")
                ends = np.searchsorted(to[by], np.arange(groups + 1))
                table = table.take(by)
                for group in np.flatnonzero(np.diff(ends)).tolist():
                    out.setdefault(group, [None, None])[place] = _packed(table.slice(ends[group], ends[group + 1] - ends[group]))
            return pa.RecordBatch.from_arrays([pa.array(out, pa.int32()), *(pa.array([v[i] for v in out.values()], pa.binary()) for i in (0, 1))], ["group", "entries", "own"])

        for batch in batches:
            low = 0
            for texts in in_portions(batch.column(1)):
                found = _stripes(batch.column(0).slice(low, len(texts)), texts)
                low += len(texts)
                stripes.append(found[0])
                words.append(found[1])
                if sum(map(len, stripes)) > HELD:
                    yield sent()
                    stripes.clear()
                    words.clear()
        if stripes:
            yield sent()

    def merged(rows: pa.Table) -> pa.Table:
        def read(column: str, schema: pa.Schema) -> list[pa.Table]:
            return [schema.empty_table(), *(pa.ipc.open_stream(b).read_all() for b in rows.column(column).drop_null().to_pylist())]

        entries, words = _merged(read("entries", _ENTRY)), _merged_words(read("own", _WORD))
        totals = words.group_by("lang").aggregate([("times", "sum")])
        entries, words = (t.filter(pc.greater_equal(t["times"], least)) for t in (entries, words))
        signed = lambda values: pa.array(values.view(np.int64))
        prefix, following = entries["prefix"].to_numpy(), entries["next"].to_numpy()
        code = _mixed(_hashed(words["text"]), _hashed(words["lang"]))
        parts = [
            {"words": entries["words"], "prefix": signed(prefix), "next": signed(following), "phrase": signed(_mixed(prefix, following)), "times": entries["times"]},
            {"words": np.ones(len(words), np.int8), "phrase": signed(code), "times": words["times"], "lang": words["lang"], "text": words["text"].cast(pa.string())},
            {"words": np.zeros(len(totals), np.int8), "times": totals["times_sum"], "lang": totals["lang"]},
        ]
        whole = pa.schema([("words", pa.int8()), ("prefix", pa.int64()), ("next", pa.int64()), ("phrase", pa.int64()), ("times", pa.int64()), ("lang", pa.string()), ("text", pa.string())])
        return pa.concat_tables([pa.table({f.name: p.get(f.name, pa.nulls(len(p["words"]), f.type)) for f in whole}, schema=whole) for p in parts])

    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    sent = texts.mapInArrow(dealt, "group int, entries binary, own binary")
    return sent.groupBy("group").applyInArrow(merged, "words byte, prefix long, next long, phrase long, times long, lang string, text string")


def _score(a: Column, left: Column, right: Column) -> Column:
    a, left, right = (c.cast("decimal(15,0)") for c in (a, left, right))
    return F.call_function("div", a * a * F.lit(1_000_000).cast("decimal(7,0)"), left * right)


def collocations(docs: DataFrame, least: int = 10, most: int = 2000, lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """The ``most`` best phrases of two or three words in each language, ranked by score.

    Texts are lower-cased (A-Z) and cut at punctuation and line ends, which no phrase crosses. A phrase
    that occurs ``a`` times, at least ``least``, is cut in two parts that occur ``l`` and ``r`` times; its
    score is 1,000,000 * a * a / (l * r), rounded down, for the cut where that is lowest. A pair is left
    out if half of its occurrences or more lie in one longer phrase. ``n`` is the number of words of
    the language. A missing language counts as ``und``, a null text as empty. Repeated rows count each
    time; other columns play no part; an empty table gives no phrases.
    """
    with small_batches(docs.sparkSession):
        found = store(frequent_phrases(docs, least, lang_col, text_col), "frequent-phrases")
    of = lambda words: found.where(F.col("words") == words)
    word = of(1).select("phrase", "lang", "text", "times")
    named = lambda df, side: df.select(*[F.col(c).alias(f"{side}_{c}") for c in df.columns])
    pairs = of(2).join(named(word, "first"), F.col("prefix") == F.col("first_phrase")).join(named(word, "second"), F.col("next") == F.col("second_phrase"))
    pairs = store(pairs.select(
        F.col("first_lang").alias("lang"), F.concat_ws(" ", "first_text", "second_text").alias("text"), "phrase", "prefix", "next",
        "times", F.col("first_times").alias("l"), F.col("second_times").alias("r")), "frequent-pairs")
    # The first pair of a triple is its prefix; the last one begins with the second word of that.
    begun = of(3).select(F.col("prefix").alias("begin"), F.col("next").alias("last"), F.col("times").alias("a")).join(pairs, F.col("begin") == F.col("phrase"))
    begun = begun.select("lang", "text", "begin", "last", "a", F.col("prefix").alias("w1"), F.col("next").alias("w2"), F.col("times").alias("begin_times"), F.col("l").alias("first_times"))
    ending = pairs.select(F.col("prefix").alias("w2"), F.col("next").alias("last"), F.col("phrase").alias("end"), F.col("times").alias("end_times"), F.col("r").alias("last_times"))
    triples = begun.join(ending, ["w2", "last"]).join(word.select(F.col("phrase").alias("last"), F.col("text").alias("last_text")), "last")
    early, late = _score(F.col("a"), F.col("first_times"), F.col("end_times")), _score(F.col("a"), F.col("begin_times"), F.col("last_times"))
    triples = store(triples.select(
        "lang", F.concat_ws(" ", "text", "last_text").alias("phrase"), "a", "begin", "end",
        F.when(early <= late, F.struct(F.col("first_times").alias("l"), F.col("end_times").alias("r"), early.alias("score")))
        .otherwise(F.struct(F.col("begin_times").alias("l"), F.col("last_times").alias("r"), late.alias("score"))).alias("cut")), "frequent-triples")
    longest = triples.select(F.explode(F.array("begin", "end")).alias("phrase"), "a").groupBy("phrase").agg(F.max("a").alias("within"))
    alone = pairs.join(longest, "phrase", "left").where("within is null or 100 * within < 50 * times")
    columns = ["lang", "phrase", "a", "l", "r", "score"]
    both = alone.select("lang", F.col("text").alias("phrase"), F.col("times").alias("a"), "l", "r", _score(F.col("times"), F.col("l"), F.col("r")).alias("score")).select(columns).union(
        triples.select("lang", "phrase", "a", "cut.*").select(columns))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    totals = of(0).groupBy("lang").agg(F.sum("times").alias("n"))
    ranked = both.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 best phrases of each language of ``documents``."""
    return collocations(read_documents(spark, folder))
