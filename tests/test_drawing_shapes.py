"""Pairs of like drawings against brute force over all pairs of valid drawings."""

import json
import os

import numpy as np
import pytest

from tessera.operators import drawing_shapes as ds
from tessera.plans import sketches


def outline(strokes):
    """32 points at equal steps along the line, walked point by point."""
    line = [(float(x), float(y)) for s in strokes for x, y in zip(s[0], s[1], strict=True)]
    steps = [np.hypot(b[0] - a[0], b[1] - a[1]) for a, b in zip(line, line[1:])]
    if sum(steps) == 0:
        return None
    points = []
    for k in range(32):
        left, i = sum(steps) * k / 31, 0
        while i < len(steps) - 1 and left > steps[i]:
            left, i = left - steps[i], i + 1
        part = min(1, left / steps[i]) if steps[i] else 0
        points.append([line[i][c] + part * (line[i + 1][c] - line[i][c]) for c in (0, 1)])
    points = np.array(points) - np.mean(points, axis=0)
    return points / np.sqrt((points**2).sum(1).mean())


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_all_like_drawings_are_found(spark, data_root, name):
    folder = os.path.join(data_root, name)
    lines = {r.line for r in sketches.drawing_validation(spark, folder).where("valid").collect()}
    drawn = [(r["key_id"], outline(r["drawing"])) for r in map(json.loads, lines)]
    drawn = sorted(((k, s) for k, s in drawn if s is not None), key=lambda x: x[0])
    want = {}
    for i, (key, shape) in enumerate(drawn[:-1]):
        apart = np.sqrt(((np.array([s for _, s in drawn[i + 1 :]]) - shape) ** 2).sum(2).mean(1))
        for j in np.flatnonzero(apart <= 0.15):
            if (other := drawn[i + 1 + j][0]) != key:
                want[key, other] = min(apart[j], want.get((key, other), 1))
    got = {(r.key_1, r.key_2): r.distance for r in sketches.similar_drawings(spark, folder).collect()}
    assert want and got == pytest.approx(want, abs=1e-9)


def test_place_and_size_do_not_matter(spark):
    curve = [[[0, 10, 20], [0, 5, 30]], [[25], [60]]]
    moved = [[[3 * v + 7 for v in axis] for axis in stroke] for stroke in curve]
    rows = [("a", curve), ("b", moved), ("c", [[[5, 5], [5, 5]]]), ("d", [[[], []]]), ("e", [[[20, 0], [30, 0]]]), ("a", curve), ("f", None)]
    shapes = ds.shapes(spark.createDataFrame(rows, "key_id string, drawing array<array<array<bigint>>>"))
    assert [(r.key_1, r.key_2, round(r.distance, 9)) for r in ds.similar_drawings(shapes).collect()] == [("a", "b", 0)]
    assert ds.similar_drawings(shapes.limit(0)).count() == 0


def test_cells_lose_no_pair_and_compare_few(spark, monkeypatch):
    """Random shapes and many copies of one, in small cells that are held in parts."""
    rng = np.random.default_rng(5)
    points = rng.normal(size=(700, 2, 4)) @ np.cos(np.pi * np.outer(np.arange(1, 5), np.arange(32) + 0.5) / 32)
    points = np.concatenate([points, points[:300] + rng.normal(size=(300, 2, 32)) * 0.1, np.repeat(points[:1], 60, 0)])
    flat = (points - points.mean(2, keepdims=True)).reshape(len(points), -1)
    flat /= np.linalg.norm(flat, axis=1, keepdims=True)
    rows = [(f"{i:04}", i, s.tobytes()) for i, s in enumerate(flat)]
    apart = np.sqrt(((flat[:, None] - flat) ** 2).sum(2))
    want = {(f"{i:04}", f"{j:04}"): apart[i, j] for i, j in zip(*np.nonzero(apart <= 0.15)) if i < j}
    for name, value in {"PER_CELL": 20, "HELD": 15, "PRODUCTS": 500, "DISTANCES": 7}.items():
        monkeypatch.setattr(ds, name, value)
    shapes = spark.createDataFrame(rows, "key_id string, id bigint, shape binary")
    got = {(r.key_1, r.key_2): r.distance for r in ds.similar_drawings(shapes).collect()}
    assert len(want) > 1900 and got == pytest.approx(want, abs=1e-9)
    waves = ds.slow_waves(flat[:700])
    row, cell, own = ds._cells(waves, *ds._cuts(waves, 5), 0.15)
    assert own.sum() == 700 and (np.bincount(cell) * np.bincount(cell[own], minlength=cell.max() + 1)).sum() < 700 * 700 / 4
