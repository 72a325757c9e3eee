"""Benchmark questions in training documents, also with other numbers, names or units.

Texts become templates: numbers, units and names give way to placeholders of their type. Windows of
a benchmark item's template are hash-joined to those of all documents. Where most of an item is
found, the values behind the placeholders are compared: in a re-parameterised question, each value
of the item always gives way to the same new value; other texts of a like build are left alone.

Names are told by their capitals and by the marks before them, which a copy may have lost. So windows
of the plain words, without case and marks, are joined as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import free_name, read_documents, store

#: Words of one window.
WINDOW = 5
#: Item windows up to which they are sent to every task: about 32 bytes each.
MOST_SENT = 1_000_000
UNITS = ("%", "km", "m", "cm", "mm", "kg", "g", "mg", "t", "l", "ml", "h", "min", "s", "ms", "km/h", "mph", "miles", "feet",
         "inches", "pounds", "dollars", "euros", "cents", "percent", "hours", "minutes", "seconds", "days", "weeks",
         "months", "years", "meters", "metres", "degrees", "gallons", "liters", "litres")
_NUMBER, _UNIT, _NAME = 1, 2, 3


def _words(text: Column) -> Column:
    """Words with the marks that end sentences, which tell names from first words."""
    return F.split(F.btrim(F.regexp_replace(text, r"[^\p{L}\p{N}.!?%]+", " ")), " ")


def _plain(word: Column) -> Column:
    return F.lower(F.rtrim(word, F.lit(".!?")))


def _code(words: str) -> Column:
    """A number for each word; those of numbers, units and names are the same for all."""

    def code(word: Column, i: Column) -> Column:
        before = F.get(words, i - 1)
        capital = (word != F.lower(word)) & ~F.coalesce(F.substring(before, -1, 1).isin(".", "!", "?"), F.lit(True))
        # Digits and the percent sign come before the colon, letters after it.
        return (F.when((word < ":") & (word != "%"), _NUMBER).when((before < ":") & _plain(word).isin(*UNITS), _UNIT)
                .when(capital, _NAME).otherwise(F.xxhash64(_plain(word))))

    return F.transform(words, code)


def _forms(rows: DataFrame, key: str) -> DataFrame:
    """Two rows for each text, its template and its plain words: ``key``, ``template``, ``words`` and
    ``codes``."""
    text = F.coalesce(F.col("text"), F.lit(""))
    # Capitals, as some letters have no single small one: ß becomes SS.
    bare = F.split(F.btrim(F.regexp_replace(F.upper(text), r"[^\p{L}\p{N}]+", " ")), " ")
    both = rows.select(key, _words(text).alias("words"), bare.alias("bare")).select(key, "words", _code("words").alias("codes"), "bare")
    plain = F.struct(F.lit(False).alias("template"), F.col("bare").alias("words"), F.transform("bare", lambda w: F.xxhash64(w)).alias("codes"))
    return both.select(key, F.inline(F.array(F.struct(F.lit(True).alias("template"), "words", "codes"), plain)))


def _windows() -> Column:
    last = F.size("codes") - WINDOW
    window = lambda i: F.xxhash64(*(F.get("codes", i + k) for k in range(WINDOW)))
    return F.when(last >= 0, F.transform(F.sequence(F.lit(0), last), window))


def _values() -> Column:
    """The windows in order, each with the codes and the words of its places."""
    last = F.size("codes") - WINDOW
    part = lambda i: F.struct(F.xxhash64(*(F.get("codes", i + k) for k in range(WINDOW))).alias("window"),
                              F.slice("codes", i + 1, WINDOW).alias("kinds"), F.transform(F.slice("words", i + 1, WINDOW), _plain).alias("values"))
    return F.when(last >= 0, F.transform(F.sequence(F.lit(0), last), part))


def contaminated(docs: DataFrame, items: DataFrame, share: float = 0.8, doc_id: str = "doc_id", item_id: str = "item_id", text_col: str = "text") -> DataFrame:
    """Pairs of a document and a benchmark item that is in it: ``doc``, ``item``, ``found`` (share of
    the item's windows that the document has, of its template or of its plain words, ``share`` or
    more), ``changed`` (values that differ) and ``consistent`` (share of the item's values that always
    give way to the same one, ``share`` or more).

    Each place where the item may stand is judged by itself, and the best one is reported. Other words
    may stand in between, up to the item's own length.

    An item needs a window with three words that are no placeholders, or with three different words.
    Null and empty texts match nothing; documents or items without an id are left out, and rows that
    share one are taken together. Either table may be empty.
    """
    texts = docs.select(F.col(doc_id).alias("doc"), F.col(text_col).alias("text")).where("doc is not null")
    questions = _forms(items.select(F.col(item_id).alias("item"), F.col(text_col).alias("text")).where("item is not null"), "item")
    words = F.slice("codes", F.col("at") + 1, WINDOW)
    telling = F.when(F.col("template"), F.size(F.filter(words, lambda c: ~c.isin(_NUMBER, _UNIT, _NAME)))).otherwise(F.size(F.array_distinct(words))) >= 3
    wanted = questions.select("item", "template", "codes", F.posexplode(_windows()).alias("at", "window")).where(telling)
    wanted = store(wanted.select("item", "template", "at", "window").distinct(), "item-windows")
    sizes = wanted.groupBy("item", "template").agg(F.count_distinct("window").alias("windows"), (F.max("at") + WINDOW).alias("reach"))

    # Items with enough windows anywhere in the document.
    pair = ["doc", "item", "template"]
    side = F.broadcast(wanted) if wanted.count() <= MOST_SENT else wanted
    own = _forms(texts, "doc").select("doc", "template", F.explode(_windows()).alias("window"))
    likely = own.join(side, ["template", "window"]).groupBy(*pair).agg(F.count_distinct("window").alias("hits")).join(sizes, ["item", "template"])
    likely = store(likely.where(F.col("hits") / F.col("windows") >= share).select(*pair, "windows", "reach"), "likely-items")

    # Their windows at all places. Those of one occurrence have about the same offset from the item.
    holders = _forms(texts.join(likely.select("doc").distinct(), "doc", "left_semi").withColumn("row", F.struct("doc", F.xxhash64("text"))), "row")
    placed = holders.select("row.*", "template", F.posexplode(_values()).alias("place", "own")).toDF("doc", "row", "template", "place", "own")
    asked = questions.select("item", "template", F.posexplode(_values()).alias("at", "asked")).distinct().withColumn("window", F.col("asked.window"))
    asked = asked.join(wanted, ["item", "template", "at", "window"], "left_semi").join(likely, ["item", "template"])
    hits = placed.withColumn("window", F.col("own.window")).join(asked, ["doc", "template", "window"])
    offset = F.col("place") - F.col("at")
    hits = store(hits.select(*pair, "windows", "reach", "row", "at", "window", offset.alias("offset"), F.floor(offset / F.col("reach")).alias("band"),
                             F.col("own.values").alias("values"), "asked.kinds", F.col("asked.values").alias("asked")), "item-hits")

    # Around each offset, the nearest hit of every window of the item.
    place = [*pair, "start_row", "start"]
    starts = hits.select(*pair, "band", F.col("row").alias("start_row"), F.col("offset").alias("start")).distinct()
    near = hits.withColumn("band", F.explode(F.array(*(F.col("band") + k for k in (-1, 0, 1))))).join(starts, [*pair, "band"])
    far = F.abs(F.col("offset") - F.col("start"))
    nearest = F.min(F.struct(F.col("row") != F.col("start_row"), far, "offset", "window", "windows", "values", "kinds", "asked")).alias("hit")
    chosen = store(near.where(far <= F.col("reach")).groupBy(*place, "at").agg(nearest).select(*place, "hit.*"), "item-places")
    found = chosen.groupBy(*place).agg((F.count_distinct("window") / F.max("windows")).alias("found")).where(F.col("found") >= share)

    # The values behind the placeholders, side by side.
    slots = chosen.select(*place, F.inline(F.arrays_zip("kinds", "asked", "values"))).where(F.col("template") & F.col("kinds").isin(_NUMBER, _UNIT, _NAME))
    values = slots.groupBy(*place, "kinds", "asked").agg(F.count_distinct("values").alias("n"), F.max(F.col("values") != F.col("asked")).alias("changed"))
    checked = values.groupBy(*place).agg(F.avg((F.col("n") == 1).cast("double")).alias("consistent"), F.count_if("changed").alias("changed"))
    judged = found.join(checked, place, "left").select(
        "doc", "item", "found", F.coalesce("consistent", F.lit(1.0)).alias("consistent"), F.coalesce("changed", F.lit(0)).alias("changed"))
    best = F.max(F.struct("found", "consistent", (-F.col("changed")).alias("same"))).alias("best")
    return judged.where(F.col("consistent") >= share).groupBy("doc", "item").agg(best).select(
        "doc", "item", "best.found", (-F.col("best.same")).alias("changed"), "best.consistent")


def without_benchmarks(docs: DataFrame, items: DataFrame, share: float = 0.8) -> DataFrame:
    """``docs`` without those that hold an item."""
    out = free_name(docs, "_leaked")
    leaked = store(contaminated(docs, items, share).select(F.col("doc").alias(out)).distinct(), "leaked-documents")
    return docs.join(leaked, F.col("doc_id") == F.col(out), "left_anti")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Items of ``benchmark`` found in ``documents``."""
    return contaminated(read_documents(spark, folder), read_documents(spark, folder, "benchmark")).withColumnsRenamed({"doc": "doc_id", "item": "item_id"})
