"""Drawings of nearly the same shape, wherever and however large they were drawn.

A drawing becomes 32 points at equal steps along its line, moved to a common middle and size. Its
few slowest waves tell most of its shape. Along them, two shapes are no farther apart than they
are in all, so shapes are sorted into cells by these waves, and each is also sent to the cells that the
limit reaches from it. Within a cell all shapes are compared, many at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Points of a shape, and its slowest waves in x and in y.
POINTS, WAVES = 32, 6
#: Shapes are halved into cells of about PER_CELL, but at most HALVINGS times, as each cut adds copies.
PER_CELL, HALVINGS = 4_000, 8
#: Shapes that tell where to cut, and the most of one cell that are held in memory together.
SAMPLE, HELD = 20_000, 50_000
#: Products, and exact distances, that are computed at once.
PRODUCTS, DISTANCES = 4_000_000, 50_000


def outline(xs: list[np.ndarray], ys: list[np.ndarray]) -> np.ndarray:
    """One row for each line: its points' x and then their y, so scaled that the distance of two rows is
    the root of the mean squared distance of their points. NaN where all points coincide."""
    row = np.repeat(np.arange(len(xs)), [len(x) for x in xs])
    x, y = np.concatenate(xs), np.concatenate(ys)
    new = np.diff(row, prepend=-1) != 0
    step = np.where(new, 0, np.hypot(np.diff(x, prepend=0), np.diff(y, prepend=0)))
    starts = np.flatnonzero(new)
    along = np.concatenate([np.cumsum(s) for s in np.split(step, starts[1:])])
    length = along[np.append(starts[1:], len(x)) - 1]
    with np.errstate(invalid="ignore"):
        # Lines lie one after the other, with a gap between them.
        place = 2 * row + np.nan_to_num(along / length[row])
        wanted = 2 * np.arange(len(xs))[:, None] + np.linspace(0, 1, POINTS)
        both = np.stack([np.interp(wanted, place, v) for v in (x, y)], 1)
        both -= both.mean(2, keepdims=True)
        flat = both.reshape(len(xs), -1)
        return np.where(length[:, None] > 0, flat / np.linalg.norm(flat, axis=1, keepdims=True), np.nan)


def slow_waves(shapes: np.ndarray) -> np.ndarray:
    """The first cosine terms of x and y in turn, by orthogonal directions of length one."""
    terms = np.sqrt(2 / POINTS) * np.cos(np.pi * np.outer(np.arange(1, WAVES + 1), np.arange(POINTS) + 0.5) / POINTS)
    return (shapes.reshape(-1, 2, POINTS) @ terms.T).transpose(0, 2, 1).reshape(-1, 2 * WAVES)


def _packed(shapes: np.ndarray) -> pa.Array:
    """Shapes as bytes, which Spark moves whole, not number by number."""
    return pa.array([None if np.isnan(s[0]) else s.tobytes() for s in shapes], pa.binary())


def _unpacked(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist())).reshape(-1, 2 * POINTS)


def _shape(xs: pa.Array, ys: pa.Array) -> pa.Array:
    """Shape of each line of points; null without two different points."""
    lists = [[np.asarray(v or [], float) for v in c.to_pylist()] for c in (xs, ys)]
    drawn = np.array([len(x) > 0 for x in lists[0]], bool)
    shapes = np.full((len(drawn), 2 * POINTS), np.nan)
    if drawn.any():
        shapes[drawn] = outline(*([v for v in side if len(v)] for side in lists))
    return _packed(shapes)


def _cuts(waves: np.ndarray, halvings: int) -> tuple[np.ndarray, np.ndarray]:
    """Halve the shapes again and again, each time along the wave in which they differ most. Returns the
    wave and the place of each cut; the sides of cut ``k`` are cut by ``2k`` and ``2k + 1``."""
    axis, place, parts = np.zeros(2**halvings, int), np.zeros(2**halvings), {1: waves}
    for k in range(1, 2**halvings):
        part = parts.pop(k)
        if len(part):
            axis[k] = part.std(0).argmax()
            place[k] = np.median(part[:, axis[k]])
        above = part[:, axis[k]] >= place[k]
        parts[2 * k], parts[2 * k + 1] = part[~above], part[above]
    return axis, place


def _cells(waves: np.ndarray, axis: np.ndarray, place: np.ndarray, reach: float) -> tuple[np.ndarray, ...]:
    """Each shape's own cell, and those with higher numbers that lie within ``reach`` of it: row, cell, and
    whether it is its own. Of two near shapes, one is thus always sent to the other's cell."""
    row, cell, own = np.arange(len(waves)), np.ones(len(waves), int), np.ones(len(waves), bool)
    gap = np.zeros_like(waves)  # between shape and cell, along each wave
    for _ in range(len(axis).bit_length() - 1):
        wave = axis[cell]
        past = waves[row, wave] - place[cell]
        above = (past >= 0).astype(int)
        across, at = gap.copy(), np.arange(len(row))
        across[at, wave] = np.maximum(gap[at, wave], np.abs(past))
        near = (across**2).sum(1) <= reach**2
        cell = np.concatenate([2 * cell + above, 2 * cell[near] + 1 - above[near]])
        row, gap = np.concatenate([row, row[near]]), np.concatenate([gap, across[near]])
        own = np.concatenate([own, np.zeros(near.sum(), bool)])
    home = np.empty(len(waves), int)
    home[row[own]] = cell[own]
    ahead = cell >= home[row]
    return row[ahead], cell[ahead], own[ahead]


def _near(keys: pa.Array, shapes: np.ndarray, others: pa.Array, theirs: np.ndarray, most: float, itself: bool) -> Iterator[pa.RecordBatch]:
    """Pairs of one of ``shapes`` and one of ``theirs`` within ``most``. With ``itself``, the latter are the first
    of the former, and each is only compared with those before it."""
    step, small = max(1, PRODUCTS // max(1, len(theirs))), theirs.astype("f4").T
    for start in range(0, len(shapes) if len(theirs) else 0, step):
        # Products of rows of length one, in single precision, leave few pairs for the exact distance.
        alike = shapes[start : start + step].astype("f4") @ small >= 1 - most**2 / 2 - 1e-5
        a, b = np.divmod(np.flatnonzero(alike), len(theirs))
        a += start
        if itself:
            a, b = a[a > b], b[a > b]
        for i in range(0, len(a), DISTANCES):
            x, y = a[i : i + DISTANCES], b[i : i + DISTANCES]
            apart = np.sqrt(((shapes[x] - theirs[y]) ** 2).sum(1))
            found = apart <= most
            yield pa.RecordBatch.from_arrays([keys.take(pa.array(x[found])), others.take(pa.array(y[found])), pa.array(apart[found])], ["a", "b", "distance"])


def _pairs(batches: Iterator[pa.RecordBatch], most: float) -> Iterator[pa.RecordBatch]:
    """Pairs within each cell. Rows come cell by cell, a cell's own shapes first; only these are held."""
    here, held = None, []
    for batch in batches:
        cells = batch["cell"].to_numpy()
        ends = [0, *(np.flatnonzero(np.diff(cells)) + 1), len(cells)]
        for start, end in zip(ends, ends[1:]) if len(cells) else ():
            if cells[start] != here:
                here, held = cells[start], []
            part = batch.slice(start, end - start)
            keys, shapes = part["key_id"], _unpacked(part["shape"])
            own = part["own"].true_count
            for others, theirs in held:
                yield from _near(keys, shapes, others, theirs, most, False)
            yield from _near(keys, shapes, keys, shapes[:own], most, True)
            if own:
                held.append((keys[:own], shapes[:own]))


def shapes(drawings: DataFrame) -> DataFrame:
    """The shape of each drawing of a key: ``key_id``, an ``id`` and the ``shape`` as bytes. ``drawings``
    has ``key_id`` and ``drawing``, the strokes. Those without two different points are left out."""
    axis = lambda i: F.flatten(F.transform("drawing", lambda s: F.transform(s[i], lambda v: v.cast("double"))))
    once = drawings.select("key_id", axis(0).alias("xs"), axis(1).alias("ys")).distinct()
    shape = F.arrow_udf(_shape, "binary")
    return once.select("key_id", F.xxhash64("key_id", "xs", "ys").alias("id"), shape("xs", "ys").alias("shape")).where("shape is not null")


def similar_drawings(shape_rows: DataFrame, most: float = 0.15) -> DataFrame:
    """Pairs of keys with drawings at a distance of ``most`` or less: ``key_1``, ``key_2`` and the
    ``distance`` of their closest two. Direction and order of the strokes matter.

    ``shape_rows`` comes from :func:`shapes` and should be stored, as it is read three times. A sample tells where
    to cut the cells; every shape is placed and compared, whatever the cuts.
    """
    total, reach = shape_rows.count(), most * 1.0001  # a little more than the limit, against rounding
    halvings = min(HALVINGS, (total // PER_CELL).bit_length())
    sample = shape_rows.where(F.pmod("id", F.lit(max(1, total // SAMPLE))) == 0).select("shape").limit(2 * SAMPLE).toArrow()
    waves = slow_waves(_unpacked(sample["shape"]))
    axis, place = _cuts(waves, halvings)
    # A cell of very many shapes, such as copies, is held in parts; each part meets all that the cell gets.
    _, cell, own = _cells(waves, axis, place, 0)
    sizes = np.bincount(cell[own], minlength=2 * len(axis)) * (total / max(1, len(waves)))
    parts = np.maximum(1, np.ceil(sizes / HELD)).astype(int)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, cell, own = _cells(slow_waves(_unpacked(batch["shape"])), axis, place, reach)
            first = np.where(own, batch["id"].to_numpy()[row] % parts[cell], 0)
            times = parts[cell] - first
            step = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
            row, own = np.repeat(row, times), np.repeat(own, times) & (step == 0)
            part = np.repeat(cell, times) + 2 * len(axis) * (np.repeat(first, times) + step)
            rows = pa.array(row)
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(own), batch["key_id"].take(rows), batch["shape"].take(rows)], ["cell", "own", "key_id", "shape"])

    cells = shape_rows.where("key_id is not null").mapInArrow(placed, "cell bigint, own boolean, key_id string, shape binary")
    by_cell = cells.repartition(int(parts[len(axis):].sum()), "cell").sortWithinPartitions("cell", F.desc("own"))
    pairs = by_cell.mapInArrow(lambda batches: _pairs(batches, most), "a string, b string, distance double").where("a != b")
    return pairs.groupBy(F.least("a", "b").alias("key_1"), F.greatest("a", "b").alias("key_2")).agg(F.min("distance").alias("distance"))
