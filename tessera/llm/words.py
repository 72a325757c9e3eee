"""The words of many texts at once, found in their bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of the space characters that part words: space and tab to carriage return.
SPACES = b" \t\n\v\f\r"
_SAME = np.arange(256, dtype=np.uint8)


def in_portions(texts: pa.Array, most: int = 4 << 20) -> Iterator[pa.Array]:
    """``texts`` in order, in slices of about ``most`` bytes; a longer text is a slice of its own."""
    ends = np.cumsum([0 if size is None else size for size in pc.binary_length(texts).to_pylist()])
    low = 0
    while low < len(texts):
        high = max(low + 1, int(np.searchsorted(ends, (ends[low - 1] if low else 0) + most, "right")))
        yield texts.slice(low, high - low)
        low = high


def joined_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all ``texts`` in a row, and where each text begins and the last one ends. A
    null text has none."""
    column = pc.fill_null(texts.cast(pa.large_binary()), b"")
    ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    return np.frombuffer(column.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]], ends - ends[0]


def split_words(texts: pa.Array, spaces: bytes = SPACES, breaks: bytes = b"", letters: np.ndarray = _SAME) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """All words of ``texts`` in order, the row of each one, and the number of its piece.

    ``spaces`` and ``breaks`` part words; a new piece also begins after each of ``breaks`` and with
    each text. ``letters`` replaces bytes by others. A null text has no words.
    """
    data, ends = joined_bytes(texts)
    kinds = np.zeros(256, np.uint8)
    kinds[list(spaces)], kinds[list(breaks)] = 1, 2
    kind = kinds[data]
    inside = kind == 0
    new = np.zeros(len(data) + 1, bool)
    new[ends[:-1]] = True
    new[1:-1] |= ~inside[:-1]
    starts = np.flatnonzero(inside & new[:-1])
    row = np.searchsorted(ends, starts, "right") - 1
    offsets = np.append(np.cumsum(inside, dtype=np.int64)[starts] - 1, inside.sum())
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(letters[data[inside]])])
    return words, row, np.cumsum(kind == 2)[starts] + row if breaks else row


def numbered(words: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """A number for each word, equal for equal words, and the words by number."""
    coded = words.dictionary_encode()
    return coded.indices.to_numpy().astype(np.int64), coded.dictionary
