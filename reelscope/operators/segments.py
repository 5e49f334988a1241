"""User segments: cluster sizes, the largest clusters and centre assignment.

Cluster labels are arbitrary, so sizes are always reported by size rank
(descending size, ties to the lower cluster_id).  Assignment to the nearest
centre is a projection (the centres travel with the task, never a join);
the number of centres is small and checked.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reelscope.functions.vectors import nearest_centre

MAX_INLINE_CENTRES = 10_000


def cluster_sizes(assignments: DataFrame, by: list[str] | None = None) -> DataFrame:
    """n_users per non-empty cluster (assignments are one row per user)."""
    keys = [*(by or []), "cluster_id"]
    return assignments.groupBy(*keys).agg(F.count(F.lit(1)).cast("bigint").alias("n_users"))


def top_clusters(sizes: DataFrame, n: int = 5, by: list[str] | None = None) -> DataFrame:
    """The n largest clusters with size_rank 1..n."""
    keys = by or []
    w = Window.partitionBy(*keys).orderBy(F.desc("n_users"), F.asc("cluster_id"))
    return (sizes.withColumn("size_rank", F.row_number().over(w))
            .filter(F.col("size_rank") <= n)
            .select(*keys, F.col("size_rank").cast("int"), F.col("cluster_id").cast("int"), "n_users"))


def largest_cluster(sizes: DataFrame, by: list[str] | None = None) -> DataFrame:
    """The biggest cluster (ties to the lower id), per group of ``by``."""
    return top_clusters(sizes, 1, by).drop("size_rank")


def cluster_members(assignments: DataFrame, clusters: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Users of the chosen clusters (a semi-join on the cluster id and any grouping keys)."""
    keys = [*(by or []), "cluster_id"]
    return assignments.join(clusters.select(*keys), keys, "left_semi")


def collect_centres(centres: DataFrame, id_col: str = "cluster_id", vec_col: str = "center") -> list[list[float]]:
    """Centres as a dense 0..k-1 list; k is bounded so the table is safe to fetch."""
    k = centres.count()
    if k > MAX_INLINE_CENTRES:
        raise ValueError(f"{k} centres is more than the {MAX_INLINE_CENTRES} that can be inlined")
    rows = centres.select(id_col, vec_col).collect()
    by_id = {int(r[id_col]): [float(v) for v in r[vec_col]] for r in rows}
    if sorted(by_id) != list(range(len(by_id))):
        raise ValueError("cluster ids must be 0..k-1")
    return [by_id[i] for i in range(len(by_id))]


def assign_nearest(points: DataFrame, centres: list[list[float]], id_col: str = "user_id",
                   features: str = "features", tolerance: float = 0.0) -> DataFrame:
    """id and cluster_id of the nearest centre, ties to the lower cluster id."""
    return points.select(id_col, nearest_centre(F.col(features), centres, tolerance).alias("cluster_id"))


def lloyd(points: DataFrame, initial_centres: list[list[float]], id_col: str = "user_id",
          features: str = "features", max_iter: int = 20, tolerance: float = 1e-9):
    """Plain k-means iterations from given centres.

    Each iteration assigns every point to its nearest centre and moves each
    centre to the mean of its members; a centre with no members stays.  The
    loop stops once no assignment changes, or after ``max_iter`` iterations.
    Points keep their label from one iteration to the next, so each computes
    distances once; only the k centres reach the driver.  Returns (centres,
    assignments DataFrame).
    """
    centres = [list(map(float, c)) for c in initial_centres]
    dim = len(centres[0])
    labelled = points.select(id_col, F.col(features).cast("array<double>").alias("_f"),
                             F.lit(-1).alias("cluster_id")).persist()
    for _ in range(max_iter):
        label = nearest_centre(F.col("_f"), centres, tolerance)
        moved = labelled.select(id_col, "_f", label.alias("cluster_id"), F.col("cluster_id").alias("_was")).persist()
        stats = (moved.groupBy("cluster_id")
                 .agg(F.count_if(F.col("_was") != F.col("cluster_id")).alias("changed"),
                      *[F.avg(F.col("_f")[j]).alias(f"m{j}") for j in range(dim)])
                 .collect())
        labelled.unpersist()
        labelled = moved
        if not any(r["changed"] for r in stats):
            break
        for r in stats:
            centres[r["cluster_id"]] = [float(r[f"m{j}"]) for j in range(dim)]
    return centres, labelled.select(id_col, "cluster_id")


def centres_frame(spark, centres: list[list[float]], counts: dict[int, int] | None = None) -> DataFrame:
    """cluster_id, center (and n_users when counts are given) as a small DataFrame."""
    if counts is None:
        return spark.createDataFrame([(i, c) for i, c in enumerate(centres)],
                                     "cluster_id INT, center ARRAY<DOUBLE>")
    return spark.createDataFrame([(i, int(counts.get(i, 0)), c) for i, c in enumerate(centres)],
                                 "cluster_id INT, n_users BIGINT, center ARRAY<DOUBLE>")


def cheapest_matching(cost: np.ndarray) -> list[tuple[int, int]]:
    """Row and column pairs, as many as there can be, with the least summed cost.

    Rows enter one by one; each takes the cheapest chain of re-assignments that
    frees a column, measured in costs less the prices paid so far.
    """
    if cost.shape[0] > cost.shape[1]:
        return sorted((r, c) for c, r in cheapest_matching(cost.T))
    n, m = cost.shape
    row_price, column_price = np.zeros(n), np.zeros(m)
    owner = np.full(m, -1)
    for new in range(n):
        distance, before, closed = np.full(m, np.inf), np.full(m, -1), np.zeros(m, bool)
        row, column, reached = new, -1, 0.0
        while row >= 0:
            offer = reached + cost[row] - row_price[row] - column_price
            better = ~closed & (offer < distance)
            distance[better], before[better] = offer[better], column
            column = int(np.where(closed, np.inf, distance).argmin())
            reached, row, closed[column] = distance[column], owner[column], True
        paid = closed & (distance < reached)
        row_price[owner[paid]] += reached - distance[paid]
        column_price[paid] -= reached - distance[paid]
        row_price[new] += reached
        while column >= 0:
            previous = int(before[column])
            owner[column] = owner[previous] if previous >= 0 else new
            column = previous
    return sorted((int(owner[c]), c) for c in range(m) if owner[c] >= 0)


def match_segments(old: DataFrame, new: DataFrame, factors: DataFrame) -> DataFrame:
    """Pair the segments of two clusterings by their centres, and count the users who stay.

    ``old`` and ``new`` are (user_id, cluster_id); centres of both are the mean
    ``factors`` (user_id, features) of their users.  Returns old_cluster,
    n_users, new_cluster (null without a match) and n_kept.  Only one centre per
    segment reaches the driver.
    """
    def centres(assigned: DataFrame) -> tuple[list[int], np.ndarray]:
        rows = (assigned.join(factors, ["user_id"]).select("cluster_id", F.posexplode("features").alias("i", "x"))
                .groupBy("cluster_id", "i").agg(F.avg("x").alias("x")).groupBy("cluster_id")
                .agg(F.sort_array(F.collect_list(F.struct("i", "x")))["x"].alias("centre")).orderBy("cluster_id").collect())
        return [r["cluster_id"] for r in rows], np.array([r["centre"] for r in rows], dtype=float)

    (old_ids, a), (new_ids, b) = centres(old), centres(new)
    pairs = []
    if old_ids and new_ids:
        pairs = cheapest_matching(np.sqrt(((a[:, None] - b[None]) ** 2).sum(axis=2)))
    matches = old.sparkSession.createDataFrame([(old_ids[i], new_ids[j]) for i, j in pairs],
                                               "old_cluster INT, new_cluster INT")
    moves = (old.select("user_id", F.col("cluster_id").alias("old_cluster"))
             .join(new.select("user_id", F.col("cluster_id").alias("now")), ["user_id"], "left")
             .join(F.broadcast(matches), ["old_cluster"], "left"))
    return moves.groupBy("old_cluster", "new_cluster").agg(
        F.count(F.lit(1)).alias("n_users"), F.count(F.when(F.col("now") == F.col("new_cluster"), 1)).alias("n_kept")
    ).select("old_cluster", "n_users", "new_cluster", "n_kept")


def separation(points: DataFrame, centres: list[list[float]]) -> tuple[int, float | None, float | None, float | None]:
    """Non-empty segments, largest share, cost and silhouette of the points (column features) at their nearest centre.

    Cost is the summed squared distance to the centres; the silhouette uses
    squared distances and is null with fewer than two segments.
    """
    if not centres:
        return 0, None, None, None
    labelled = points.select(array_to_vector("features").alias("features"), F.col("features").alias("x"),
                             nearest_centre("features", centres).alias("cluster_id")).persist()
    table = F.broadcast(centres_frame(points.sparkSession, centres))
    off = F.zip_with(F.col("x").cast("array<double>"), "center", lambda v, c: (v - c) * (v - c))
    distance = F.aggregate(off, F.lit(0.0), lambda total, v: total + v)
    sizes = (labelled.join(table, ["cluster_id"]).groupBy("cluster_id")
             .agg(F.count(F.lit(1)).alias("n"), F.sum(distance).alias("cost")).collect())
    silhouette = None
    if len(sizes) > 1:
        silhouette = ClusteringEvaluator(predictionCol="cluster_id").evaluate(labelled)
    labelled.unpersist()
    n = sum(r["n"] for r in sizes)
    return len(sizes), max(r["n"] for r in sizes) / n, sum(r["cost"] for r in sizes), silhouette
