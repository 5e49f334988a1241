import numpy as np

from reelscope.operators import segments
from reelscope.plans import jobs


def points_df(spark, pts):
    return spark.createDataFrame([(i, [float(v) for v in p]) for i, p in enumerate(pts)],
                                 "user_id BIGINT, features ARRAY<DOUBLE>")


def planted(seed=5):
    rng = np.random.default_rng(seed)
    groups = []
    for centre, n in (((0, 0), 30), ((10, 0), 20), ((0, 10), 10)):
        groups.append(np.array(centre) + rng.uniform(-0.1, 0.1, size=(n, 2)))
    return np.vstack(groups)


def numpy_lloyd(x, centres, max_iter=20, tol=1e-9):
    c = np.array(centres, dtype=float)
    prev = None
    for _ in range(max_iter):
        d = np.sqrt(((x[:, None, :] - c[None]) ** 2).sum(-1))
        a = (d <= d.min(1, keepdims=True) + tol).argmax(1)
        if prev is not None and (a == prev).all():
            break
        for k in range(len(c)):
            if (a == k).any():
                c[k] = x[a == k].mean(0)
        prev = a
    return c, prev


def test_planted_groups_are_recovered(spark):
    x = planted()
    centres, assigned = segments.lloyd(points_df(spark, x), [x[0], x[35], x[55]], max_iter=20)
    sizes = sorted(r.n for r in assigned.groupBy("cluster_id").count().withColumnRenamed("count", "n").collect())
    assert sizes == [10, 20, 30]


def test_lloyd_matches_numpy(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(120, 3))
    init = [x[i] for i in (0, 1, 2, 3)]
    centres, assigned = segments.lloyd(points_df(spark, x), init, max_iter=20)
    ref_c, ref_a = numpy_lloyd(x, init)
    assert np.allclose(np.array(centres), ref_c, atol=1e-9)
    got = dict((r.user_id, r.cluster_id) for r in assigned.collect())
    assert [got[i] for i in range(len(x))] == list(ref_a)


def test_assignment_ties_go_to_lower_index(spark):
    pts = points_df(spark, [[0.0, 0.0], [1.0, 0.0]])
    centres = [[1.0, 1.0], [-1.0, -1.0], [2.0, 0.0]]
    got = dict((r.user_id, r.cluster_id) for r in segments.assign_nearest(pts, centres).collect())
    assert got == {0: 0, 1: 0}
    near = segments.assign_nearest(pts, [[0.5, 0.0], [0.5 + 1e-12, 0.0]], tolerance=1e-9).collect()
    assert {r.cluster_id for r in near} == {0}


def test_assignment_matches_kmeans_model(spark):
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector
    rng = np.random.default_rng(3)
    x = rng.normal(size=(200, 5))
    pts = points_df(spark, x)
    model = KMeans(k=6, seed=1, maxIter=10).fit(pts.select(array_to_vector("features").alias("features")))
    centres = [list(map(float, c)) for c in model.clusterCenters()]
    ours = {r.user_id: r.cluster_id for r in segments.assign_nearest(pts, centres).collect()}
    theirs = model.transform(pts.select("user_id", array_to_vector("features").alias("features")))
    for r in theirs.collect():
        assert ours[r.user_id] == r.prediction


def test_fitted_centres_are_the_means_of_their_members(spark, sf_medium):
    centres = np.array([r.center for r in jobs.kmeans_fit(spark, sf_medium).orderBy("cluster_id").collect()])
    assert len(centres) == 25 and np.isfinite(centres).all()
    label = {r.user_id: r.cluster_id for r in jobs.kmeans_assign(spark, sf_medium).collect()}
    factors = [(label[r.user_id], r.features) for r in jobs.user_factors(spark, sf_medium).collect()]
    members, x = np.array([c for c, _ in factors]), np.array([f for _, f in factors])
    means = np.array([x[members == c].mean(axis=0) for c in range(25)])
    spread = np.sqrt(((x - x.mean(axis=0)) ** 2).sum(axis=1).mean())
    assert np.linalg.norm(means - centres, axis=1).max() < 0.05 * spread
