"""Places where a text can be cut without changing its best split into pieces."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from tessera.llm.words import joined_bytes

#: Characters looked at in one go.
BLOCK = 1 << 18


class Seams:
    """Two characters that stand side by side in no piece are never in one piece. Cut between all of
    these, a text's parts can be split into pieces each by itself."""

    def __init__(self, pieces: Iterable[str]) -> None:
        pairs = {p[i : i + 2] for p in pieces for i in range(len(p) - 1)}
        kinds = {c: i for i, c in enumerate(sorted({c for pair in pairs for c in pair}), 1)}
        # The last entry stands for all characters beyond.
        self._kinds = np.zeros(max(map(ord, kinds), default=0) + 2, np.int16 if len(kinds) < 1 << 15 else np.int32)
        self._kinds[[ord(c) for c in kinds]] = list(kinds.values())
        self._apart = np.ones((len(kinds) + 1, len(kinds) + 1), bool)
        for a, b in pairs:
            self._apart[kinds[a], kinds[b]] = False

    def parts(self, text: str) -> Iterator[list[str]]:
        """All parts of ``text`` in order, some at a time."""
        start = 0
        for low in range(0, len(text), BLOCK):
            points = np.frombuffer(text[low : low + BLOCK + 1].encode("utf-32-le", "surrogatepass"), np.uint32)
            kinds = self._kinds[np.minimum(points, len(self._kinds) - 1)]
            ends = (np.flatnonzero(self._apart[kinds[:-1], kinds[1:]]) + low + 1).tolist()
            if low + BLOCK >= len(text):
                ends.append(len(text))
            yield [text[a:b] for a, b in zip([start, *ends], ends, strict=False)]
            start = ends[-1] if ends else start

    def words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """The parts of all ``texts`` in a row, and where those of each text begin and the last ones end."""
        data, ends = joined_bytes(texts)
        points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
        places = np.zeros(len(points) + 1, np.int64)
        widths = np.ones(len(points), np.uint8)
        for least in (0x80, 0x800, 0x10000):
            widths += points >= least
        np.cumsum(widths, out=places[1:])
        kinds = self._kinds[np.minimum(points, len(self._kinds) - 1)]
        new = np.zeros(len(places), bool)
        new[1:-1] = self._apart[kinds[:-1], kinds[1:]]
        new[np.searchsorted(places, ends)] = True
        starts = places[new]
        parts = pa.Array.from_buffers(pa.large_string(), len(starts) - 1, [None, pa.py_buffer(starts), pa.py_buffer(data)])
        return parts, np.searchsorted(starts, ends)
