"""Hard negative mining against a plain numpy version, in one piece and in many small ones."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelscope.llm import hard_negatives as hn


def mined_one_by_one(ids, labels, x, is_anchor):
    q, found = np.floor(256 * x.astype(float)).astype(np.int64), []
    for a in np.flatnonzero(is_anchor):
        scores = q @ q[a]
        ranked = [j for j in np.lexsort((ids, -scores)) if ids[j] != ids[a]]
        for p in [j for j in ranked if labels[j] == labels[a]][:5]:
            fits = [j for j in ranked if labels[j] != labels[a] and 80 * scores[p] <= 100 * scores[j] <= 100 * scores[p]]
            found += [(ids[a], ids[p], r + 1, ids[j], scores[p], scores[j]) for r, j in enumerate(fits[:5])]
    return sorted(tuple(map(int, r)) for r in found)


def small_pieces(monkeypatch):
    for name, size in {"BLOCK_ROWS": 16, "ROWS_PER_STRETCH": 200, "STRETCHES_PER_GROUP": 1, "BLOCKS_PER_TASK": 7}.items():
        monkeypatch.setattr(hn, name, size)


def clustered(n, dims=8, spread=0.15, clusters=40):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(clusters, dims))
    x = (centres[rng.integers(0, clusters, n)] + spread * rng.normal(size=(n, dims))) * 0.2
    return x.astype(np.float32), rng.integers(0, 4, n), rng.permutation(n)


@pytest.mark.parametrize("pieces", ["large", "small"])
def test_hard_negatives_match_brute_force(spark, monkeypatch, pieces):
    if pieces == "small":
        small_pieces(monkeypatch)
    x, labels, ids = clustered(1200)
    x[100:220] = x[100]
    rows = [(int(i), int(c), v.tolist()) for i, c, v in zip(ids, labels, x)]
    rows += [(5000, None, [.1] * 8), (5020, 1, None), (5040, 1, [None] * 8), (5060, 1, [float("nan")] * 8), (5080, 1, []),
             (None, 1, [.5] * 8), (6000, 1, [.5] * 3), (6001, 1, [.5] * 3), (6002, 2, [.5] * 3)]
    frame = spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>").withColumn("team", F.lit("x"))
    got = sorted(map(tuple, hn.mine_hard_negatives(frame, F.col("vec_id") % 20 == 0).collect()))
    assert got == mined_one_by_one(ids, labels, x, ids % 20 == 0) + [(6000, 6001, 1, 6002, 49152, 49152)]


def test_repeated_ids_and_empty_tables(spark):
    schema = "vec_id long, label string, embedding array<double>"
    assert hn.mine_hard_negatives(spark.createDataFrame([], schema), F.col("vec_id") == 0).count() == 0
    rows = [(0, "a", [1.0, 0.0]), (0, "a", [1.0, 0.0]), (1, "a", [1.0, 0.0]), (2, "b", [0.9, 0.0]), (2, "b", [0.9, 0.0])]
    got = hn.mine_hard_negatives(spark.createDataFrame(rows, schema), F.col("vec_id") == 0).collect()
    assert sorted(map(tuple, got)) == [(0, 1, 1, 2, 65536, 58880), (0, 1, 2, 2, 65536, 58880)]


def test_curve_visits_neighbours():
    # Of a square of cells, consecutive ones along the curve share a side.
    cells = np.array([(i, j) for i in range(8) for j in range(8)])
    keys = hn.hilbert_keys((cells + 0.5) / 4 - 1, 1.0)
    path = cells[sorted(range(64), key=keys.__getitem__)]
    assert len(set(keys)) == 64 and (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_zone_maps_spare_most_blocks(spark, monkeypatch):
    small_pieces(monkeypatch)
    x, _, ids = clustered(4000, dims=4, spread=0.02, clusters=20)
    frame = spark.createDataFrame([(int(i), 1, v.tolist()) for i, v in zip(ids, x)], "vec_id long, label int, embedding array<float>")
    blocks = hn.candidate_blocks(frame, F.col("vec_id") % 50 == 0)
    anchors = hn.anchors_in(blocks, 5)
    teams = anchors.select("team").distinct().count()
    assert hn.blocks_to_read(anchors, blocks, True).count() < 0.5 * teams * blocks.count()
