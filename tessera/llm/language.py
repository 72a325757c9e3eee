"""Language of a text from a bidirectional gated recurrent network over its bytes.

The network reads pieces of the UTF-8 bytes in both directions and gives every position a
distribution over the languages. The mean over all positions is the document's. It is trained by
backpropagation through time; arrays are laid out with the sequences side by side, so each time step
is a few operations on long rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.adam import Weights, fit
from tessera.llm.common import read_documents, store

#: Bytes read in one go, and units in each direction.
PIECE, UNITS = 64, 8


def _pieces(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Bytes by time step and piece, and the text of each piece. The end of a text is filled up with
    spaces."""
    counts = np.array([-(-len(t) // PIECE) for t in texts], np.int64)
    data = b"".join(t.ljust(c * PIECE) for t, c in zip(texts, counts.tolist(), strict=True))
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(-1, PIECE).T), np.repeat(np.arange(len(texts)), counts)


def _read(x: np.ndarray, table: np.ndarray, back: np.ndarray, keep: bool) -> tuple[np.ndarray, list]:
    """States after each step. ``table`` holds what each byte adds to both gates and to the
    candidate, ``back`` what the state adds. The gates use halved inputs: a logistic function is a
    shifted tanh."""
    states, trace = np.zeros((len(x) + 1, UNITS, x.shape[1]), np.float32), []
    for t, row in enumerate(x):
        old, given = states[t], table[:, row]
        sent = back @ old
        gates = np.tanh(given[: 2 * UNITS] + sent[: 2 * UNITS])
        gates *= 0.5
        gates += 0.5
        reset, update = gates[:UNITS], gates[UNITS:]
        new = np.tanh(given[2 * UNITS :] + reset * sent[2 * UNITS :])
        np.add(new, update * (old - new), out=states[t + 1])
        if keep:
            trace.append((reset, update, new, sent[2 * UNITS :]))
    return states, trace


def _read_gradient(x: np.ndarray, back: np.ndarray, states: np.ndarray, trace: list, at_states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of ``table`` and ``back`` from those of the states: backpropagation through time."""
    of_table, of_back, later = np.zeros((256, 3 * UNITS), np.float32), np.zeros_like(back), 0.0
    for t in range(len(x) - 1, -1, -1):
        (reset, update, new, sent), old = trace[t], states[t]
        at = at_states[t] + later
        at_new = at * (1 - update) * (1 - new**2)
        at_update = at * (old - new) * 2 * update * (1 - update)
        at_reset = at_new * sent * 2 * reset * (1 - reset)
        into = np.concatenate([at_reset, at_update, at_new])
        np.add.at(of_table, x[t], into.T)
        into[2 * UNITS :] *= reset
        of_back += into @ old.T
        later = at * update + back.T @ into
    return of_table.T, of_back


def label_positions(w: Weights, x: np.ndarray, keep: bool = False) -> tuple[np.ndarray, tuple]:
    """Distribution over the languages (first axis: time) at every position of every piece."""
    ahead, trace_a = _read(x, w["table_a"], w["back_a"], keep)
    behind, trace_b = _read(x[::-1], w["table_b"], w["back_b"], keep)
    both = np.concatenate([ahead[1:], behind[:0:-1]], axis=1)
    out = w["label"] @ both + w["offset"][:, None]
    np.exp(out, out=out)
    out /= out.sum(1, keepdims=True)
    return out, (both, ahead, trace_a, behind, trace_b)


def gradient(w: Weights, x: np.ndarray, labels: np.ndarray) -> Weights:
    """Of the cross-entropy, averaged over positions and pieces."""
    out, (both, ahead, trace_a, behind, trace_b) = label_positions(w, x, True)
    out[:, labels, np.arange(len(labels))] -= 1
    out /= x.size
    at = np.einsum("lu,tlp->tup", w["label"], out)
    table_a, back_a = _read_gradient(x, w["back_a"], ahead, trace_a, at[:, :UNITS])
    table_b, back_b = _read_gradient(x[::-1], w["back_b"], behind, trace_b, at[::-1, UNITS:])
    return {"table_a": table_a, "back_a": back_a, "table_b": table_b, "back_b": back_b,
            "label": np.einsum("tlp,tup->lu", out, both), "offset": out.sum((0, 2))}


def learn(texts: list[bytes], labels: list[int], languages: int, steps: int = 500, batch: int = 256, seed: int = 1) -> Weights:
    rng = np.random.default_rng(seed)
    shapes = {"table_a": (3 * UNITS, 256), "back_a": (3 * UNITS, UNITS), "table_b": (3 * UNITS, 256), "back_b": (3 * UNITS, UNITS),
              "label": (languages, 2 * UNITS), "offset": (languages,)}
    weights = {k: (0.3 * rng.normal(size=s)).astype(np.float32) for k, s in shapes.items()}
    x, of = _pieces(texts)
    if not len(of):
        return weights
    labels = np.array(labels)[of]

    def step(_: int) -> Weights:
        drawn = rng.integers(0, len(of), batch)
        return gradient(weights, x[:, drawn], labels[drawn])

    return fit(weights, step, steps, 0.02)


def pooled(w: Weights, texts: list[bytes], together: int = 2048) -> np.ndarray:
    """Mean distribution of each text; all of a text is read."""
    x, of = _pieces(texts)
    total = np.zeros((len(texts), len(w["offset"])))
    for low in range(0, len(of), together):
        part = label_positions(w, x[:, low : low + together])[0].mean(0).T
        np.add.at(total, of[low : low + together], part)
    return total / np.maximum(total.sum(1, keepdims=True), 1e-9)


def language(text: Column, languages: list[str], weights: Weights) -> Column:
    """Struct of ``lang_pred`` and ``score``; null texts and texts without a letter are ``und`` with
    score 0."""

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        out = []
        for low in range(0, len(texts), 512):
            shares = pooled(weights, [t.as_py() or b"" for t in texts[low : low + 512]])
            best = shares.argmax(1)
            out += [{"lang_pred": languages[k], "score": float(s[k])} for k, s in zip(best.tolist(), shares, strict=True)]
        return pa.array(out, pa.struct([("lang_pred", pa.string()), ("score", pa.float64())]))

    unknown = F.struct(F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), predict(text.cast("binary"))).otherwise(unknown) if languages else unknown


def with_language(docs: DataFrame, learn_from: Column, each: int = 300, longest: int = 1 << 13, most_read: int = 1 << 28) -> DataFrame:
    """``docs`` with the column ``language`` (struct of ``lang_pred`` and ``score``), learned from
    the rows for which ``learn_from`` holds: for every value of ``lang`` that has a text, ``each``
    different texts, picked by a hash of the text. Of long texts, the first ``longest`` characters are read, or
    fewer if all would be more than ``most_read``. An existing column ``language`` is replaced. Repeated rows
    teach once and are each predicted. Without anything to learn from, all rows are ``und``."""
    known = docs.where(learn_from).where("lang is not null and text != ''").select("lang", "text", F.xxhash64("text").alias("picked"))
    # Only hashes meet in one place for each language; the texts of the few that are picked follow.
    order = Window.partitionBy("lang").orderBy("picked")
    few = known.select("lang", "picked").distinct().withColumn("place", F.row_number().over(order)).where(F.col("place") <= each)
    few = store(few.select("lang", "picked"), "picked-texts")
    languages = sorted(r.lang for r in few.select("lang").distinct().collect())
    place, texts, labels = {lang: i for i, lang in enumerate(languages)}, [], []
    passage = F.left("text", F.lit(max(PIECE, min(longest, most_read // (each * max(len(languages), 1))))))
    rows = known.join(few, ["lang", "picked"], "left_semi").select("lang", "picked", passage.alias("text")).groupBy("lang", "picked").agg(F.min("text").alias("text"))
    for r in rows.orderBy("lang", "picked").collect():
        texts.append(r.text.encode())
        labels.append(place[r.lang])
    weights = learn(texts, labels, len(languages)) if texts else {}
    return docs.withColumn("language", language(F.col("text"), languages, weights))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every row of ``documents``. A fifth of the ids, by their checksum, is
    held out from learning."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    return with_language(read_documents(spark, folder), ~held_out).select("doc_id", held_out.alias("held_out"), "language.*")
