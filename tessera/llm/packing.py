"""Packing of documents into training sequences, like next to like.

Each text has a vector of hashed byte groups, which a fixed random matrix projects to three dimensions.
The place of that point on a Hilbert curve is the document's key: texts with close keys are alike.
Documents are range-sorted by key, and each range is cut into sequences of equal length, so a sequence
holds neighbours along the curve. Only the last sequence of a range can be short.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from tokenizers import Tokenizer

from tessera.llm.common import read_documents
from tessera.llm.words import in_portions, joined_bytes, numbered

DIMENSIONS, BITS = 3, 20
#: Length of the hashed vectors.
HASHED = 1 << 10
_MATRIX = np.random.default_rng(11).standard_normal((HASHED, DIMENSIONS))
#: First bytes of characters that are no white space: ASCII signs, letters and digits, and U+00C0 to U+07FF.
_SOLID = np.isin(np.arange(256), [*range(0x21, 0x7F), *range(0xC3, 0xE0)])
#: Words that an encoder remembers before it starts anew.
REMEMBERED = 600_000
#: Bytes of text encoded in one go.
PORTION = 2 << 20


def curve_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Places on the Hilbert curve of ``points``, one row each, with coordinates below ``2**bits``.
    Points one place apart differ by one in one coordinate."""
    axes = [points[:, i].astype(np.int64) for i in range(points.shape[1])]
    # Undo the turns of the curve from the largest cube to the smallest.
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for i, axis in enumerate(axes):
            high = (axis >> bit & 1).astype(bool)
            swap = np.where(high, 0, (axes[0] ^ axis) & low)
            axes[0] = axes[0] ^ np.where(high, low, swap)
            if i:
                axes[i] = axis ^ swap
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    turned = np.zeros_like(axes[0])
    for bit in range(bits - 1, 0, -1):
        turned ^= np.where(axes[-1] >> bit & 1, (1 << bit) - 1, 0)
    key = np.zeros_like(axes[0])
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            key = key << 1 | (axis ^ turned) >> bit & 1
    return key


def text_points(texts: pa.Array) -> np.ndarray:
    """A point for each text from the shares of its hashed groups of four bytes."""
    shares = np.zeros((len(texts), HASHED))
    for i, text in enumerate(texts.cast(pa.binary())):
        data = np.frombuffer(text.as_py() or b"", np.uint8).astype(np.uint32)
        if len(data) > 3:
            groups = data[:-3] | data[1:-2] << np.uint32(8) | data[2:-1] << np.uint32(16) | data[3:] << np.uint32(24)
            shares[i] = np.sqrt(np.bincount(groups * np.uint32(0x9E3779B1) >> np.uint32(22), minlength=HASHED) / len(groups))
    # A share vector has length one, so its coordinates lie within a few units of zero.
    return np.clip((shares @ _MATRIX + 4) * 2 ** (BITS - 3), 0, 2**BITS - 1)


@F.arrow_udf(LongType())
def _curve_key(texts: pa.Array) -> pa.Array:
    return pa.array(curve_keys(text_points(texts)), pa.int64())


class Encoder:
    """Encodes texts as the tokenizer does, each distinct word once.

    Tokens of a byte-level vocabulary hold a space only as their first character or among other white
    space, so none crosses the place before a space that a word follows."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        self._forget()

    def _forget(self) -> None:
        self._place: dict[str, int] = {}
        self._ids, self._ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _places(self, words: list[str]) -> np.ndarray:
        if len(self._place) > REMEMBERED or len(self._ids) > 10 * REMEMBERED:
            self._forget()
        if new := [w for w in words if w not in self._place]:
            ids = [found.ids for found in self._tokenizer.encode_batch_fast(new, add_special_tokens=False)]
            self._place.update(zip(new, range(len(self._ends) - 1, len(self._ends) - 1 + len(new)), strict=True))
            self._ends = np.concatenate([self._ends, len(self._ids) + np.cumsum([*map(len, ids)], dtype=np.int64)])
            self._ids = np.concatenate([self._ids, np.fromiter(chain.from_iterable(ids), np.uint32)])
        return np.fromiter(map(self._place.__getitem__, words), np.int64, len(words))

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``texts`` in a row, and where those of each text end."""
        data, ends = joined_bytes(texts)
        new = np.zeros(len(data) + 1, bool)
        new[: max(len(data) - 1, 0)] = (data[:-1] == 0x20) & _SOLID[data[1:]]
        new[np.maximum(ends - 1, 0)] = False  # what follows is another text
        new[ends] = True
        starts = np.flatnonzero(new)
        words = pa.Array.from_buffers(pa.large_string(), len(starts) - 1, [None, pa.py_buffer(starts), pa.py_buffer(data)])
        number, distinct = numbered(words)
        at = self._places(distinct.to_pylist())[number]
        counts = self._ends[at + 1] - self._ends[at]
        sums = np.concatenate([[0], np.cumsum(counts)])
        ids = self._ids[np.repeat(self._ends[at] - sums[:-1], counts) + np.arange(sums[-1])]
        return ids, sums[np.searchsorted(starts, ends[1:])]


@lru_cache(1)
def _encoder(tokenizer: str) -> Encoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task for each core
    return Encoder(Tokenizer.from_str(tokenizer))


def pack(docs: DataFrame, tokenizer_file: str, length: int = 2048, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut ``docs``, in order along the curve, into sequences of ``length`` tokens.

    A document is its token ids and ``end_id``; a null or empty text has that one alone. Returns a row
    for each piece of a document: its id, ``start`` (tokens of the document before the piece),
    ``doc_tokens``, ``sequence_id``, ``offset`` in that sequence and ``ids`` (little-endian unsigned
    32-bit numbers). Every row is packed, repeated ones too, and other columns play no part. An
    empty table gives no pieces.
    """
    tokenizer = Tokenizer.from_file(tokenizer_file).to_str()

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, task = _encoder(tokenizer), TaskContext.get().partitionId() << 40
        done = 0  # tokens of this range so far
        for batch in batches:
            low = 0
            for texts in in_portions(batch.column(1), PORTION):
                ids, ends = encode(texts)
                begins = np.concatenate([[0], ends + np.arange(1, len(ends) + 1)]) + done
                cuts = np.union1d(begins[:-1], np.arange(-(-done // length) * length, begins[-1], length))
                doc = np.searchsorted(begins, cuts, "right") - 1
                places = pa.py_buffer(((np.append(cuts, begins[-1]) - done) * 4).astype(np.int32))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(low, len(texts)).take(pa.array(doc)),
                    *(pa.array(x, pa.int64()) for x in (cuts - begins[doc], np.diff(begins)[doc], task + cuts // length, cuts % length)),
                    pa.Array.from_buffers(pa.binary(), len(cuts), [None, places, pa.py_buffer(np.insert(ids, ends, end_id))]),
                ], [id_col, "start", "doc_tokens", "sequence_id", "offset", "ids"])
                done, low = int(begins[-1]), low + len(texts)

    text = F.coalesce(F.col(text_col), F.lit(""))
    # The hash spreads copies of one text, which share a key, over several ranges.
    keyed = docs.select(F.col(id_col), text.alias("text"), _curve_key(text).alias("key"), F.xxhash64(id_col, text_col).alias("tie"))
    ranges = keyed.repartitionByRange("key", "tie").sortWithinPartitions("key", "tie", id_col)
    return ranges.select(id_col, "text").mapInArrow(
        packed, f"`{id_col}` {dict(docs.dtypes)[id_col]}, start long, doc_tokens long, sequence_id long, offset long, ids binary")


def document_sequences(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Pieces of all ``documents`` in sequences of 2048 tokens, with a checksum of each one's ids. The
    tokenizer is ``byte_bpe_50k.json`` in the folder named by ``TOKENIZER_DIR``, unless another file
    is given."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack(read_documents(spark, folder), tokenizer_file).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("bigint").alias("length"), F.crc32("ids").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset")
