"""Document quality by multiple-instance learning with gated attention.

A document is a bag of passages, and only the bag has a label. Every passage is described by what
its bytes are and how well they compress, and encoded by one layer. Gated attention weighs the
passages; the weighted mean represents the document and gives its score. The weights are learned
from document labels, so a bad passage in a long good text can decide.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.adam import Weights, fit
from tessera.llm.common import read_documents

PASSAGE = 1024
_OWN = b" \n\t#*$%&|<>!?.,;:-'\"()@/_=+"
#: Class of each byte: one for each mark above, then digits, small and capital letters, other
#: control and ASCII bytes, and bytes of other characters.
_CLASS = np.full(256, len(_OWN) + 3, np.int64)
_CLASS[128:] = len(_OWN) + 4
for _k, _b in enumerate(_OWN):
    _CLASS[_b] = _k
_CLASS[48:58], _CLASS[97:123], _CLASS[65:91] = len(_OWN), len(_OWN) + 1, len(_OWN) + 2
CLASSES = len(_OWN) + 5


def passages(text: bytes) -> np.ndarray:
    """Features of each passage: square roots of the shares of its byte classes, its size after
    compression, and its length. An empty text has one passage."""
    count = max(1, -(-len(text) // PASSAGE))
    codes = _CLASS[np.frombuffer(text, np.uint8)] + np.arange(len(text)) // PASSAGE * CLASSES
    shares = np.bincount(codes, minlength=count * CLASSES).reshape(count, CLASSES).astype(np.float32)
    sizes = np.maximum(shares.sum(1, keepdims=True), 1)
    packed = [[len(zlib.compress(text[i * PASSAGE : (i + 1) * PASSAGE], 1))] for i in range(count)]
    return np.hstack([np.sqrt(shares / sizes), packed / sizes, np.log1p(sizes) / 7]).astype(np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def forward(w: Weights, x: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
    """Scores of documents whose passages in ``x`` begin at ``starts``, with all that led to them."""
    bag = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(x))))
    encoded = np.tanh(x @ w["encode"] + w["bias"])
    content, gate = np.tanh(encoded @ w["content"]), _sigmoid(encoded @ w["gate"])
    energy = (content * gate) @ w["attend"]
    energy = np.exp(energy - np.maximum.reduceat(energy, starts)[bag])
    attention = energy / np.add.reduceat(energy, starts)[bag]
    document = np.add.reduceat(attention[:, None] * encoded, starts)
    return {"bag": bag, "encoded": encoded, "content": content, "gate": gate, "attention": attention,
            "document": document, "score": _sigmoid(document @ w["score"] + w["offset"])}


def gradient(w: Weights, x: np.ndarray, starts: np.ndarray, labels: np.ndarray) -> Weights:
    """Of the mean cross-entropy."""
    s = forward(w, x, starts)
    error = ((s["score"] - labels) / len(labels)).astype(np.float32)
    encoded, attention, content, gate = s["encoded"], s["attention"], s["content"], s["gate"]
    of_document = np.outer(error, w["score"])[s["bag"]]
    pull = (encoded * of_document).sum(1)
    energy = attention * (pull - np.add.reduceat(attention * pull, starts)[s["bag"]])
    inner = np.outer(energy, w["attend"])
    at_content, at_gate = inner * gate * (1 - content**2), inner * content * gate * (1 - gate)
    hidden = attention[:, None] * of_document + at_content @ w["content"].T + at_gate @ w["gate"].T
    hidden *= 1 - encoded**2
    return {"encode": x.T @ hidden, "bias": hidden.sum(0), "content": encoded.T @ at_content, "gate": encoded.T @ at_gate,
            "attend": (content * gate).T @ energy, "score": s["document"].T @ error, "offset": error.sum(keepdims=True)}


def learn(texts: list[bytes], labels: list[int], steps: int = 600, batch: int = 512, seed: int = 1) -> Weights:
    """Attention and encoder weights from labelled texts."""
    rng = np.random.default_rng(seed)
    bags, labels = [passages(t) for t in texts], np.array(labels, np.float32)
    width, hidden = CLASSES + 2, 24
    shapes = {"encode": (width, hidden), "bias": (hidden,), "content": (hidden, 12), "gate": (hidden, 12), "attend": (12,), "score": (hidden,), "offset": (1,)}
    weights = {k: (rng.normal(size=s) / np.sqrt(s[0])).astype(np.float32) for k, s in shapes.items()}
    if not bags:
        return weights

    def step(_: int) -> Weights:
        drawn = rng.integers(0, len(bags), min(batch, 4 * len(bags)))
        sizes = np.array([len(bags[i]) for i in drawn])
        return gradient(weights, np.concatenate([bags[i] for i in drawn]), np.cumsum(sizes) - sizes, labels[drawn])

    return fit(weights, step, steps, 0.01)


def quality_score(text: Column, weights: Weights) -> Column:
    """Score of each text, between 0 and 1. A null text counts as empty."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        out = []
        for low in range(0, len(texts), 256):
            bags = [passages(t.as_py() or b"") for t in texts[low : low + 256]]
            sizes = np.array([len(b) for b in bags])
            out.append(forward(weights, np.concatenate(bags), np.cumsum(sizes) - sizes)["score"].astype(float))
        return pa.array(np.concatenate(out) if out else np.zeros(0))

    return score(text.cast("binary"))


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int, longest: int = 1 << 20) -> tuple[list[bytes], list[int]]:
    """At most ``most`` labelled texts of up to ``longest`` bytes, picked by a hash of their id.
    Rows with a null text, id or label teach nothing."""
    marks = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("mark"))
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("body")).where(F.octet_length("body") <= longest)
    picked = marks.join(texts.select("doc_id"), "doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    rows = texts.join(F.broadcast(picked), "doc_id").orderBy("doc_id", "body").collect()
    return [bytes(r.body) for r in rows], [r.mark for r in rows]


def scored_documents(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None, most: int = 6000) -> DataFrame:
    """``docs`` with ``score``, learned from ``labels.quality`` on a sample of at most ``most``
    documents for which ``learn_from`` holds; a column ``score`` is replaced. Without any label the
    scores say nothing. An empty table gives an empty result."""
    known = docs if learn_from is None else docs.where(learn_from)
    weights = learn(*labelled_sample(known, labels, most))
    return docs.withColumn("score", quality_score(F.col("text"), weights))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score and verdict for every row of ``documents``. A quarter of the ids, by their checksum, is
    held out from learning."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    docs = scored_documents(read_documents(spark, folder), read_documents(spark, folder, "labels"), ~held_out)
    return docs.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
