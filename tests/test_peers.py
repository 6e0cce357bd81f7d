"""Peer municipalities against all pairs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F
from silverbook.plans import peers
from tests.conftest import rows_of


def recall(got: list[tuple], vectors: dict[int, np.ndarray]) -> float:
    """Share of the rows that are as near as the tenth nearest; checks everything that must be exact."""
    ids, v = np.array(list(vectors)), np.stack(list(vectors.values()))
    place, k = {i: n for n, i in enumerate(ids.tolist())}, min(10, len(vectors) - 1)
    assert len(set((m, p) for m, p, _ in got)) == len(got) == k * len(vectors)
    tenth = {}
    for m in {m for m, _, _ in got}:
        tenth[m] = np.sort(np.linalg.norm(v - vectors[m], axis=1))[k]  # the member itself comes first
    for m, p, distance in got:
        assert m != p and np.isclose(distance, np.linalg.norm(v[place[m]] - v[place[p]]), rtol=1e-9, atol=1e-12)
    return float(np.mean([distance <= tenth[m] * (1 + 1e-9) + 1e-12 for m, _, distance in got]))


def test_recall_in_many_leaves(spark, monkeypatch):
    monkeypatch.setattr(peers, "LEAF", 256)
    rng = np.random.default_rng(8)
    v = rng.normal(size=(9000, 10)) * 0.1
    v[:1500] = v[0]  # equal profiles, more than a leaf holds
    table = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(v)], "municipio_id long, v array<double>")
    found = recall(rows_of(peers.nearest_profiles(table)), dict(enumerate(v)))
    print("recall", found)
    assert found >= 0.9


def test_few_members(spark):
    table = spark.createDataFrame([(i, y, 10.0 + i * (y - 2011) * (i != 3 or y != 2015)) for i in range(4) for y in range(2012, 2023)], "municipio_id long, ano int, x double")
    vectors = peers.growth_vectors(table.where("municipio_id <> 2 OR ano <> 2018"))
    assert sorted((m, p) for m, p, _ in rows_of(peers.nearest_profiles(vectors))) == [(a, b) for a in (0, 1, 3) for b in (0, 1, 3) if a != b]
    assert rows_of(peers.nearest_profiles(vectors.where("municipio_id = 1"))) == []
    assert rows_of(peers.nearest_profiles(vectors.where(F.lit(False)))) == []
