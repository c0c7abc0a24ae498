"""Embedding operators against plain numpy, on made-up vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from firmwatch.llm import hard_negatives, queries
from firmwatch.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, label int, x string, row int"


def table(seed: int, n: int = 900) -> list[tuple]:
    """Vectors around a few centres, with copies, rows of zeros, broken vectors and missing values."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(0, 0.2, (6, 8))
    rows = []
    for i in range(n):
        v = (centres[i % 6] + rng.normal(0, 0.05, 8)).astype(np.float32).tolist()
        rows.append((i, v if i % 3 else [0.125] * 8, int(rng.integers(4)), "a", 1))
    rows += [(n, [0.0] * 8, 1, None, None), (n + 1, None, 1, "b", 2), (n + 2, rows[1][1], None, "c", 3), (None, rows[1][1], 1, "d", 4)]
    rows += [(n + 3 + i, [*rows[4][1][:7], bad], 2, "e", 5) for i, bad in enumerate((None, math.nan, math.inf, -math.inf))]
    return rows


def grid(rows: list[tuple], labelled: bool) -> list[tuple]:
    whole = [r for r in rows if r[0] is not None and r[1] and all(c is not None and math.isfinite(c) for c in r[1])]
    return [(r[0], [math.floor(256 * c) for c in r[1]], r[2]) for r in whole if not labelled or r[2] is not None]


def expected_negatives(rows: list[tuple]) -> set[tuple]:
    found = set()
    whole = grid(rows, labelled=True)
    for anchor, x, label in whole:
        if anchor % 100:
            continue
        scored = sorted((-sum(a * b for a, b in zip(x, y, strict=True)), other, lab) for other, y, lab in whole)
        near = [(-s, other) for s, other, lab in scored if lab == label and other != anchor][:5]
        for high, positive in near:
            far = [(-s, other) for s, other, lab in scored if lab != label and 80 * high <= -100 * s <= 100 * high][:5]
            found |= {(anchor, positive, k, other, high, s) for k, (s, other) in enumerate(far, 1)}
    return found


@pytest.mark.parametrize("partitions", [1, 7])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, partitions):
    monkeypatch.setattr(hard_negatives, "CANDIDATES", 300)
    rows = table(1)
    frame = spark.createDataFrame(rows, SCHEMA).repartition(partitions)
    found = hard_negatives.mine_hard_negatives(frame, F.col("id") % 100 == 0)
    again = [tuple(r) for r in found.collect()]
    assert len(set(again)) == len(again) and set(again) == expected_negatives(rows)


def test_repeated_rows_give_each_negative_once(spark):
    rows = table(2, 300)
    frame = spark.createDataFrame(rows + rows[:200], SCHEMA).repartition(5)
    found = [tuple(r) for r in hard_negatives.mine_hard_negatives(frame, F.col("id") % 100 == 0).collect()]
    assert sorted(found) == sorted(expected_negatives(rows))


def test_walks_stop_early_on_clear_groups():
    """With tight groups, the bound certifies most candidates without a look at them."""
    rng = np.random.default_rng(3)
    centres = np.eye(8) * 200
    x = np.concatenate([c + rng.integers(-9, 9, (2000, 8)) for c in centres]).astype(np.int64)
    found = {"id": np.arange(16_000), "label": np.zeros(16_000, dtype=np.int64), "x": x}
    pack = {name: values[:20] for name, values in found.items()}
    one = np.zeros((20, 1), dtype=np.int64)
    ranges = hard_negatives.Ranges(one, one - (1 << 62), one + (1 << 62), 5)
    assert hard_negatives.walk(pack, found, True, ranges) < 6000
    scores = x[:20] @ x.T
    scores[np.arange(20), np.arange(20)] = -1
    assert (ranges.score[:, 0] == -np.sort(-scores, axis=1)[:, :5]).all()


def test_no_anchor_no_result(spark):
    frame = spark.createDataFrame(table(4, 50), SCHEMA)
    assert hard_negatives.mine_hard_negatives(frame, F.col("id") < 0).count() == 0
    assert hard_negatives.mine_hard_negatives(frame.limit(0), F.col("id") % 100 == 0).count() == 0


def test_labels_move_before_mining(spark, scratch_dir):
    rows = [(*r[:2], r[2]) for r in table(5, 200)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(f"{scratch_dir}/embeddings.parquet")
    moved = [(i, v, (lab + 1) % 10 if i is not None and lab is not None and i % 7 == 0 else lab) for i, v, lab in rows]
    assert {tuple(r) for r in queries.hard_negatives(spark, scratch_dir).collect()} == expected_negatives(moved)


def test_whitening_equals_numpy(spark):
    rows = table(6)
    rows += rows[5:20]
    found = whiten(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    whole = grid(rows, labelled=False)
    fit = np.array(sorted({tuple(x) for _, x, _ in whole}))
    n, sums = len(fit), fit.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    order = np.argsort(-values)[:4]
    assert len(found) == 4 * len(whole) and {r.n for r in found} == {n}
    got = {(r.id, r.component): r for r in found}
    for key, x, _ in whole:
        off = np.array(x) - sums / n
        for k, axis in enumerate(order, 1):
            r = got[key, k]
            assert abs(r.whitened) == pytest.approx(abs(off @ vectors[:, axis]) / values[axis] ** 0.5, abs=1e-8)
            assert r.explained == pytest.approx(values[axis] / values.sum())
            assert r.deviation == sum((n * a - int(s)) ** 2 for a, s in zip(x, sums, strict=True))
    assert all(r.identity_error < 1e-9 for r in found)


def test_whitening_without_variance(spark):
    frame = spark.createDataFrame(table(7, 50), SCHEMA)
    assert whiten(frame.limit(0)).count() == 0
    same = frame.where("vec_id % 3 = 0 and vec_id < 50")
    assert whiten(same).count() == 0
    line = spark.createDataFrame([(i, [i / 256, 0.5]) for i in range(4)], "vec_id long, embedding array<double>")
    assert sorted((r.id, r.component) for r in whiten(line).collect()) == [(i, 1) for i in range(4)]
