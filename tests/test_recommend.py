import numpy as np
import pandas as pd

from reelscope.operators import recommend
from reelscope.operators.recommend import recommend_unseen


def test_top_n_excludes_rated_and_breaks_ties_by_item(spark):
    rng = np.random.default_rng(4)
    users = {u: rng.normal(size=3) for u in range(15)}
    items = {i: rng.normal(size=3) for i in range(30)}
    items[29] = items[28].copy()
    rated = [(u, int(i)) for u in range(15) for i in rng.choice(30, size=6, replace=False)]
    udf = spark.createDataFrame([(u, v.tolist()) for u, v in users.items()], "user_id BIGINT, features ARRAY<DOUBLE>")
    idf = spark.createDataFrame([(i, v.tolist()) for i, v in items.items()], "item_id BIGINT, features ARRAY<DOUBLE>")
    rdf = spark.createDataFrame(rated, "user_id BIGINT, item_id BIGINT")
    for per_block, cells in ((1000, 1_000_000), (7, 20)):
        got = recommend_unseen(udf, idf, rdf, n=5, items_per_block=per_block, max_cells=cells).collect()
        by_user = {}
        for r in got:
            by_user.setdefault(r.user_id, []).append((r.rank, r.item_id))
        for u, v in users.items():
            seen = {i for uu, i in rated if uu == u}
            cand = sorted(((round(float(v @ items[i]) * 1e12), i) for i in items if i not in seen),
                          key=lambda t: (-t[0], t[1]))[:5]
            assert sorted(by_user[u]) == [(k + 1, i) for k, (_, i) in enumerate(cand)]


def test_nearest_neighbours_match_brute_force(spark):
    from reelscope.operators.recommend import nearest_neighbours
    rng = np.random.default_rng(9)
    vecs = {i: rng.normal(size=4) for i in range(25)}
    vecs[24] = np.zeros(4)
    df = spark.createDataFrame([(i, v.tolist()) for i, v in vecs.items()], "item_id BIGINT, features ARRAY<DOUBLE>")
    got = {}
    for r in nearest_neighbours(df, n=3).collect():
        got.setdefault(r.item_id, []).append((r.rank, r.neighbour_id, r.similarity))
    assert 24 not in got
    unit = {i: v / np.linalg.norm(v) for i, v in vecs.items() if i != 24}
    for i, u in unit.items():
        sims = sorted(((round(float(u @ w) * 1e12), j, float(u @ w)) for j, w in unit.items() if j != i),
                      key=lambda t: (-t[0], t[1]))[:3]
        assert [(k, j) for k, j, _ in got[i]] == [(k + 1, j) for k, (_, j, _) in enumerate(sims)]
        assert all(abs(a[2] - b[2]) < 1e-9 for a, b in zip(got[i], sims))


def test_many_tied_items_go_by_lowest_id(spark):
    users = spark.createDataFrame([(1, [1.0, 0.0])], "user_id BIGINT, features ARRAY<DOUBLE>")
    items = spark.createDataFrame([(i, [2.0, float(i)]) for i in range(200)], "item_id BIGINT, features ARRAY<DOUBLE>")
    rated = spark.createDataFrame([(1, 0)], "user_id BIGINT, item_id BIGINT")
    for per_block in (1000, 30):
        got = recommend_unseen(users, items, rated, items_per_block=per_block).orderBy("rank").collect()
        assert [r.item_id for r in got] == list(range(1, 11))


def test_users_leave_once_the_items_to_come_are_too_short():
    rng = np.random.default_rng(4)
    items = pd.DataFrame({"item_id": np.arange(20_000), "features": list(rng.uniform(0, 1e-3, (20_000, 3)))})
    for i in range(10):
        items.at[19_000 + i, "features"] = np.array([1.0, 1.0, 1.0 + i])
    seen = (np.zeros(0, int), np.zeros(0, int))
    factors = np.stack(items["features"])
    by_length = factors[np.argsort(-np.linalg.norm(factors, axis=1))]
    rows, places = recommend.candidates(rng.uniform(1, 2, (50, 3)), by_length, seen, 5)
    # A part of 8,192 items decides; the two after it are never scored.
    assert places.max() < recommend.ITEMS_AT_ONCE and len(rows) < 50 * 128
    users = pd.DataFrame({"user_id": [1, 2], "features": [np.ones(3)] * 2, "seen": [None, [19_009, 5, 40_000]]})
    best = recommend.best_of_block(users, items, 3)
    assert best["item_id"].to_list() == [19_009, 19_008, 19_007, 19_008, 19_007, 19_006]
