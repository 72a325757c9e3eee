"""Windows of consecutive tokens that occur more than once in a corpus.

A corpus has about as many windows as tokens, far too many to shuffle. Three steps leave few:

1. Neighbouring windows mostly have the same smallest gram (a few of their tokens, compared by
   hash). Such a *run* of windows is named by that gram, its anchor. Equal windows always have
   equal anchors, so a window can only be repeated if its anchor is.
2. A count-min sketch counts the anchors. Every task sketches its own rows, the sketches are merged
   slice by slice, and what reaches the tasks again is one bit for each cell, of fixed size. Runs
   whose anchor was seen once are left out. Counts are never too low, so no repeat is lost.
3. The runs that are left meet by anchor. Equal runs hold equal windows and are settled as one row;
   only where different runs share an anchor are the windows themselves listed and compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import free_name, id_key, small_batches, store, text_key

#: Tokens handled at once, so that the arrays stay in the processor's cache.
SEGMENT = 1 << 16
_U = np.uint64
_BASE = 0x9E3779B97F4A7C15


def _powers(base: int) -> np.ndarray:
    out = np.full(2 * SEGMENT, base, dtype=_U)
    out[0] = 1
    return np.cumprod(out, dtype=_U)


_POWER, _INVERSE = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))


def _mixed(h: np.ndarray) -> np.ndarray:
    """Spreads what differs over all bits."""
    h = (h ^ (h >> _U(32))) * _U(0xD6E8FEB86659FD93)
    return h ^ (h >> _U(29))


def _prefix_sums(codes: np.ndarray) -> np.ndarray:
    out = np.zeros(len(codes) + 1, dtype=_U)
    np.cumsum(codes * _POWER[: len(codes)], out=out[1:])
    return out


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[: len(values) - width + span], values[width - span :]) if span < width else values


@dataclass(frozen=True)
class Windows:
    """``length`` tokens make a window. ``tokens`` turns the UTF-8 bytes of a text into an array
    of tokens, ``codes`` turns such an array into well-mixed 64-bit numbers."""

    length: int
    tokens: Callable[[bytes], np.ndarray]
    codes: Callable[[np.ndarray], np.ndarray]
    dtype: str

    @property
    def gram(self) -> int:
        return max(1, self.length // 3)

    def runs(self, text: bytes) -> Iterator[tuple[np.ndarray, ...]]:
        """For each segment: tokens, then of each run the start in them, number of windows, anchor
        and digest, and the segment's own start."""
        tokens, n = self.tokens(text), self.length
        for low in range(0, max(len(tokens) - n + 1, 0), SEGMENT - n + 1):
            part = tokens[low : low + SEGMENT]
            sums = _prefix_sums(self.codes(part))
            grams = _mixed((sums[self.gram :] - sums[: -self.gram]) * _INVERSE[: len(part) - self.gram + 1])
            least = _sliding_min(grams, n - self.gram + 1)
            # A run also ends where its smallest gram is left behind, so no window is in it twice.
            ends = (least[1:] != least[:-1]) | (grams[: len(least) - 1] == least[:-1])
            starts = np.flatnonzero(np.concatenate([[True], ends]))
            ends = np.append(starts[1:], len(least))
            digest = _mixed((sums[ends + n - 1] - sums[starts]) * _INVERSE[starts] + (ends - starts).astype(_U))
            yield part, starts, ends - starts, least[starts], digest, low

    def digests(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Two digits of every window in ``tokens``: the hash of its first half and of the rest."""
        firsts, seconds, half, n = [], [], self.length // 2, self.length
        for low in range(0, len(tokens) - n + 1, SEGMENT - n + 1):
            sums = _prefix_sums(self.codes(tokens[low : low + SEGMENT]))
            count = len(sums) - n
            firsts.append((sums[half : half + count] - sums[:count]) * _INVERSE[:count])
            seconds.append((sums[n:] - sums[half : half + count]) * _INVERSE[half : half + count])
        return _mixed(np.concatenate(firsts)), _mixed(np.concatenate(seconds))


@dataclass(frozen=True)
class Sketch:
    """Count-min sketch with two rows of ``2**bits`` cells, cut into slices to be merged.

    It tells whether a hash occurs more than once, and whether it does with different tags."""

    bits: int

    @staticmethod
    def sized(hits: int, most_bits: int = 27) -> Sketch:
        """Four cells for each expected hit, within a fixed size: what reaches the tasks is never
        more than 48 MB. Beyond that, more unique rows are grouped, with the same result."""
        return Sketch(min(most_bits, max(12, (4 * hits).bit_length())))

    @property
    def slice_bits(self) -> int:
        return self.bits - 8

    def cells(self, hashes: np.ndarray) -> Iterator[np.ndarray]:
        for row in range(2):
            hashes = _mixed(hashes)
            yield (hashes >> _U(64 - self.bits)) + _U(row << self.bits)

    def blobs(self, hashes: np.ndarray, tags: np.ndarray) -> pa.RecordBatch:
        """The sketch of one batch: for each slice the cells that were hit and, in the first row,
        the tags."""
        out: tuple[list, list, list] = ([], [], [])
        for row, where in enumerate(self.cells(hashes)):
            order = np.argsort(where)
            where = where[order]
            slices = (where >> _U(self.slice_bits)).astype(np.int64)
            inner = (where & _U((1 << self.slice_bits) - 1)).astype(np.uint32)
            cuts = np.flatnonzero(np.concatenate([[True], slices[1:] != slices[:-1]]))
            for a, b in zip(cuts, np.append(cuts[1:], len(where)), strict=True):
                for column, value in zip(out, (slices[a], inner[a:b].tobytes(), None if row else tags[order[a:b]].tobytes()), strict=True):
                    column.append(value)
        return pa.RecordBatch.from_arrays([pa.array(out[0], pa.int32()), *(pa.array(x, pa.binary()) for x in out[1:])], ["slice", "cells", "tags"])

    def merge(self, blobs: DataFrame) -> Broadcast:
        """Add up the partition sketches. Sent to all tasks: a bit for each cell that was hit more
        than once, and a bit for each of the first row that was hit with different tags."""
        size = 1 << self.slice_bits

        def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            state: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
            for batch in batches:
                for k, cells, tags in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    if k not in state:
                        state[k] = np.zeros(size if tags else 0, _U), np.zeros(size, np.uint8), np.zeros(size if tags else 0, bool)
                    tag, count, mixed = state[k]
                    at = np.frombuffer(cells, np.uint32)
                    heads = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
                    times, once = np.diff(np.append(heads, len(at))), at[heads]
                    if tags:
                        new = np.frombuffer(tags, _U)
                        mixed[at[new != np.repeat(new[heads], times)]] = True
                        mixed[once[(count[once] > 0) & (tag[once] != new[heads])]] = True
                        tag[once] = new[heads]
                    count[once] = np.minimum(count[once] + times, 2)
            for k, (_, count, mixed) in state.items():
                yield pa.RecordBatch.from_arrays([pa.array([k], pa.int32()), *(pa.array([np.packbits(x).tobytes()], pa.binary()) for x in (count > 1, mixed))], ["slice", "repeated", "mixed"])

        tasks = (2 << self.bits >> 22) or 1  # each holds the state of 4 million cells
        rows = blobs.repartition(tasks, "slice").mapInArrow(merged, "slice int, repeated binary, mixed binary")
        maps = np.zeros((3, 256, size // 8), np.uint8)
        for row in rows.collect():  # at most two bits for each cell
            maps[row.slice >> 8, row.slice & 255] = np.frombuffer(row.repeated, np.uint8)
            if row.mixed:
                maps[2, row.slice] = np.frombuffer(row.mixed, np.uint8)
        return blobs.sparkSession.sparkContext.broadcast(maps.reshape(3, -1))

    def look_up(self, maps: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which hashes are estimated repeated, and which with different tags."""
        first, second = (c & _U((1 << self.bits) - 1) for c in self.cells(hashes))

        def hit(bits: np.ndarray, cells: np.ndarray) -> np.ndarray:
            return (bits[cells >> _U(3)] >> (_U(7) - (cells & _U(7))).astype(np.uint8) & 1).astype(bool)

        repeated = hit(maps[0], first) & hit(maps[1], second)
        return repeated, repeated & hit(maps[2], first)


#: Runs with one anchor that are compared in one task; of more, each part is settled first.
TOGETHER = 4096


def _later(keys: list[np.ndarray], order: list[np.ndarray]) -> np.ndarray:
    """Which rows have an equal row (by ``keys``) that comes before them (by ``order``)."""
    by = np.lexsort([*reversed(order), *reversed(keys)])
    new = np.concatenate([[True], np.any([k[by][1:] != k[by][:-1] for k in keys], axis=0)]) if len(by) else np.zeros(0, bool)
    first = by[np.flatnonzero(new)[np.cumsum(new) - 1]]
    out = np.zeros(len(by), bool)
    out[by] = np.any([o[by] != o[first] for o in order], axis=0)
    return out


def _settle(windows: Windows, order: list[str], runs: pa.Table) -> Iterator[pa.RecordBatch]:
    """Compare the given runs, which hold all of their anchors or a whole part of them. Gives spans
    that are covered by later occurrences. Of anchors in several parts it also gives what was first
    in this part, with two digits that name it."""
    n = windows.length
    names = ["doc", "rev", "start", "count", "anchor", "digest", "parts"]
    col = {name: runs.column(name).to_numpy() for name in names}
    none = np.zeros(0, np.int64)

    def rows(doc, rev, start, size, digits=(none, none)) -> pa.RecordBatch:
        digits = [pa.array(d, pa.int64()) if len(d) else pa.nulls(len(doc), pa.int64()) for d in digits]
        return pa.RecordBatch.from_arrays([*(pa.array(x.astype(np.int64)) for x in (doc, rev, start, size)), *digits], ["doc", "rev", "start", "size", "digit_1", "digit_2"])

    later = _later([col["anchor"], col["digest"]], [col[o] for o in order])
    whole = [col["doc"], col["rev"], col["start"], col["count"] + n - 1]
    yield rows(*(x[later] for x in whole))
    # Runs that differ may still share windows; an equal run need not be looked at again.
    listed = ~later & runs.column("tokens").is_valid().to_numpy()
    alone = ~later & ~listed & (col["parts"] > 1)
    if alone.any():
        yield rows(*(x[alone] for x in whole), (col["anchor"][alone], col["digest"][alone]))
    at = np.flatnonzero(listed)
    if not len(at):
        return
    tokens = np.frombuffer(b"".join(runs.column("tokens").take(at).to_pylist()), windows.dtype)
    count = col["count"][at].astype(np.int64)
    begin = np.cumsum(count + n - 1) - (count + n - 1)
    run = np.repeat(np.arange(len(at)), count)
    step = np.arange(len(run)) - np.repeat(np.cumsum(count) - count, count)
    digits = [d[begin[run] + step].view(np.int64) for d in windows.digests(tokens)]
    place = {"doc": col["doc"][at][run], "rev": col["rev"][at][run], "start": col["start"][at][run] + step}
    later = _later(digits, [place[o] for o in order])
    new = later & np.concatenate([[True], ~later[:-1] | (run[1:] != run[:-1])])
    last = later & np.concatenate([~later[1:] | (run[1:] != run[:-1]), [True]])
    yield rows(*(p[new] for p in place.values()), step[last] - step[new] + n)
    rest = ~later & (col["parts"][at][run] > 1)
    if rest.any():
        yield rows(*(p[rest] for p in place.values()), np.full(rest.sum(), n), [d[rest] for d in digits])


def later_occurrences(docs: DataFrame, windows: Windows, order: list[str]) -> DataFrame:
    """Spans of ``docs`` (columns ``doc``, ``rev``, ``body``: id, version, UTF-8 bytes) covered by
    windows that also occur at a smaller ``order``, some of ``doc``, ``rev`` and ``start``.

    Returns ``doc``, ``rev``, ``start`` and ``size`` in tokens; spans may overlap.
    """
    n = windows.length
    size = docs.agg(F.sum(F.octet_length("body"))).first()[0] or 0
    sketch = Sketch.sized(3 * size // n)

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [r[3:5] for text in batch.column(0).to_pylist() for r in windows.runs(text)]
            if found:
                yield sketch.blobs(*(np.concatenate(x) for x in zip(*found, strict=True)))

    with small_batches(docs.sparkSession):
        maps = sketch.merge(docs.select("body").mapInArrow(sketched, "slice int, cells binary, tags binary"))

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple[np.ndarray, ...]] = []
            bodies: list[bytes | None] = []
            for doc, rev, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                for tokens, starts, counts, anchors, digests, low in windows.runs(text):
                    repeated, mixed = sketch.look_up(maps.value, anchors)
                    at = np.flatnonzero(repeated)
                    if len(at):
                        rows.append((np.full(len(at), doc), np.full(len(at), rev), starts[at] + low, counts[at], anchors[at].view(np.int64), digests[at].view(np.int64)))
                        bodies += [tokens[s : s + c + n - 1].tobytes() if m else None for s, c, m in zip(starts[at], counts[at], mixed[at], strict=True)]
            if rows:
                columns = [pa.array(np.concatenate(x)) for x in zip(*rows, strict=True)]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(bodies, pa.binary())], ["doc", "rev", "start", "count", "anchor", "digest", "tokens"])

    with small_batches(docs.sparkSession):
        runs = store(docs.select("doc", "rev", "body").mapInArrow(
            listed, "doc long, rev long, start long, count long, anchor long, digest long, tokens binary"), "repeated-runs")
    maps.destroy()

    # An anchor in very many runs is compared in parts, which are brought together below.
    crowded = store(runs.groupBy("anchor").count().where(F.col("count") > TOGETHER).select(
        "anchor", F.ceil(F.col("count") / TOGETHER).alias("parts")), "crowded-anchors")
    dealt = runs.join(crowded, "anchor", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    dealt = dealt.withColumn("part", F.pmod(F.xxhash64("doc", "rev", "start"), "parts"))

    def settled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: pa.Table | None = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([rest, table]) if rest is not None else table
            group = [table.column(c).to_numpy() for c in ("anchor", "part")]
            ends = np.flatnonzero(np.any([g[1:] != g[:-1] for g in group], axis=0))
            cut = int(ends[-1]) + 1 if len(ends) else 0  # the last group may go on
            if cut:
                yield from _settle(windows, order, table.slice(0, cut))
            rest = table.slice(cut)
        if rest is not None:
            yield from _settle(windows, order, rest)

    spans = store(dealt.repartition("anchor", "part").sortWithinPartitions("anchor", "part").mapInArrow(
        settled, "doc long, rev long, start long, size long, digit_1 long, digit_2 long"), "repeated-spans")
    digits, own, place = ["digit_1", "digit_2"], F.struct(*order), ["doc", "rev", "start", "size"]
    parts = spans.where(F.col("digit_1").isNotNull())
    firsts = parts.groupBy(digits).agg(F.min(own).alias("first"))
    across = parts.join(firsts, digits).where(own > F.col("first"))
    return spans.where(F.col("digit_1").isNull()).select(place).union(across.select(place))


def merged_spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Disjoint, ordered (start, end) rows that cover the same tokens; touching spans become one."""
    if not len(starts):
        return np.zeros((0, 2), np.int64)
    by_start = np.argsort(starts, kind="stable")
    starts, ends = starts[by_start], np.maximum.accumulate((starts + sizes)[by_start])
    new = np.concatenate([[True], starts[1:] > ends[:-1]])
    return np.column_stack([starts[new], ends[np.append(np.flatnonzero(new)[1:] - 1, len(ends) - 1)]])


def without_later_occurrences(
    docs: DataFrame, windows: Windows, order: list[str],
    kept: Callable[[bytes, np.ndarray], tuple[int, bytes]], id_col: str, text_col: str, out: str,
) -> DataFrame:
    """``docs`` with a column ``out``: the number of tokens ``total``, the bytes ``kept`` that
    ``kept(text, spans)`` leaves, and the removed ``spans`` of tokens."""
    doc, rev = free_name(docs, "_doc"), free_name(docs, "_rev")
    body = F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))
    # Only where an id is not unique does a row need its text's hash as well.
    several = docs.agg(F.count_distinct(id_key(id_col)) < F.count("*")).first()[0]
    keyed = docs.withColumns({doc: id_key(id_col), rev: F.coalesce(text_key(text_col), F.lit(0)) if several else F.lit(0).cast("bigint")})
    found = later_occurrences(keyed.select(F.col(doc).alias("doc"), F.col(rev).alias("rev"), body.alias("body")), windows, order)
    place, start, size = (free_name(docs, x) for x in ("_spans", "_start", "_size"))
    spans = found.groupBy(F.col("doc").alias(doc), F.col("rev").alias(rev)).agg(
        F.collect_list(F.struct(F.col("start").alias(start), F.col("size").cast("bigint").alias(size))).alias(place))

    @F.arrow_udf("struct<total: bigint, kept: binary, spans: array<struct<start: bigint, end: bigint>>>")
    def cut(texts: pa.Array, starts: pa.Array, sizes: pa.Array) -> pa.Array:
        totals, left, removed = [], [], []
        for i, text in enumerate(texts):
            at, many = starts[i].values, sizes[i].values
            spans = merged_spans(at.to_numpy(), many.to_numpy()) if at else np.zeros((0, 2), np.int64)
            total, rest = kept(text.as_py(), spans)
            totals.append(total)
            left.append(rest)
            removed.append(spans)
        ends = np.cumsum([0, *map(len, removed)])
        places = np.concatenate([np.zeros((0, 2), np.int64), *removed])
        pairs = pa.StructArray.from_arrays([pa.array(places[:, 0]), pa.array(places[:, 1])], ["start", "end"])
        return pa.StructArray.from_arrays(
            [pa.array(totals, pa.int64()), pa.array(left, pa.binary()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pairs)],
            ["total", "kept", "spans"])

    return keyed.join(spans, [doc, rev], "left").withColumn(
        out, cut(body, F.col(f"{place}.{start}"), F.col(f"{place}.{size}"))).select(*[F.col(f"`{c}`") for c in docs.columns], out)
