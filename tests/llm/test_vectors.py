"""Nearest neighbours and hard negatives against plain comparisons of all pairs; all vectors are made up."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from costflow.llm import nearest, negatives

SCHEMA = "vec_id long, embedding array<float>, label int, block string, score int"


def rows(n, seed=1, dims=8):
    """Clustered vectors with small numbers, so that ties are common, and odd rows; the last columns are extra."""
    rng = np.random.default_rng(seed)
    centres = rng.standard_normal((6, dims))
    x = np.round(centres[rng.integers(0, 6, n)] + rng.standard_normal((n, dims)) / 2, 1)
    x[n // 2 : n // 2 + n // 5] = x[0]
    some = [(i, v.tolist(), int(i * 7 % 5), "b", 1) for i, v in enumerate(x, 1)]
    nan = float("nan")
    odd = [(None, [1.0] * dims, 1, "b", 1), (-20, None, 1, "b", 1), (-40, [0.0] * dims, 1, None, 1), (-60, [nan] * dims, 1, "b", 1),
           (-80, [None] * dims, 1, "b", 1), (-100, [float("inf")] * dims, 1, "b", None), (-120, [], 2, "b", 1), (-140, [1.0, 2.0], None, "b", 1)]
    return some + odd + some[:40]


def plain(some, dims=8):
    """id, label and vector of the rows that take part, each once."""
    out = {}
    for i, v, label, *_ in some:
        if i is not None and v is not None and all(x is not None and np.isfinite(x) for x in v):
            out[i] = (label, np.array([*v, *[0.0] * (dims - len(v))], "float32").astype("float64"))
    return out


def test_neighbours_as_compared_one_by_one(spark, monkeypatch):
    monkeypatch.setattr(nearest, "BLOCK_ROWS", 100)
    monkeypatch.setattr(nearest, "CELL_ROWS", 8)
    some = rows(1500)
    got = nearest.nearest(spark.createDataFrame(some, SCHEMA).repartition(5), F.col("vec_id") % 20 == 0, 7).collect()
    vecs = {i: v for i, (_, v) in plain(some).items() if v.any()}
    found, hits, wanted = {}, 0, 0
    for r in got:
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    assert set(found) == {i for i in vecs if i % 20 == 0} and -140 in found
    for q, near in found.items():
        near.sort()
        ids = [i for _, i, _ in near]
        assert [n for n, _, _ in near] == list(range(1, 8)) and q not in ids and len(set(ids)) == 7
        assert all(s == pytest.approx(vecs[q] @ vecs[i]) for _, i, s in near)
        assert [(-s, i) for _, i, s in near] == sorted((-s, i) for _, i, s in near)
        true = sorted(((-(vecs[q] * v).sum(), i) for i, v in vecs.items() if i != q))[:7]
        hits, wanted = hits + len({i for _, i in true} & set(ids)), wanted + 7
    assert hits >= 0.9 * wanted


def test_few_vectors_and_none(spark):
    df = spark.createDataFrame([(20, [1.0, 0.0], 1, "", 1), (1, [0.5, 0.0], 1, "", 1), (2, [0.5, 9.0], 1, "", 1)], SCHEMA)
    found = nearest.nearest(df, F.col("vec_id") == 20).collect()
    assert sorted(map(tuple, found)) == [(20, 1, 1, 0.5), (20, 2, 2, 0.5)]
    assert nearest.nearest(df.limit(0), F.lit(True)).count() == 0 == nearest.nearest(df, F.lit(False)).count()
    assert negatives.mine(df.limit(0), F.lit(True)).count() == 0 == negatives.mine(df, F.lit(False)).count()


def plain_negatives(some, every, k=5):
    vecs = {i: (label, np.floor(256 * v)) for i, (label, v) in plain(some).items() if label is not None}
    out = set()
    for a, (label, v) in vecs.items():
        if a % every:
            continue
        scores = sorted((-int(v @ w), i, other == label) for i, (other, w) in vecs.items() if i != a)
        for p, i, _ in [s for s in scores if s[2]][:k]:
            under = [s for s in scores if not s[2] and -80 * p <= -100 * s[0] <= -100 * p][:k]
            out |= {(a, i, rank, j, -p, -n) for rank, (n, j, _) in enumerate(under, 1)}
    return out


def test_negatives_as_compared_one_by_one(spark, monkeypatch):
    monkeypatch.setattr(negatives, "BLOCK_ROWS", 150)
    monkeypatch.setattr(negatives, "SLICE", 7)
    some = rows(900, seed=3)
    want = plain_negatives(some, 10)
    got = negatives.mine(spark.createDataFrame(some, SCHEMA).repartition(3), F.col("vec_id") % 10 == 0).collect()
    assert len(got) == len(want) > 300 and set(map(tuple, got)) == want
