"""Top-N serving: each user's best-scoring items that they have not rated.

Exact top-N scores every user against every item, but the pairs never become
rows.  Users and items are dealt into blocks by hash; each pair of blocks is
one task, which scores a slice of users at a time with matrix products in
single precision, masks the items they have rated and scores exactly what may
be among each user's best N.  The winners of all item blocks are then ranked
per user.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reelscope.session import ship_with_tasks

# Users and items travel once per block of the other side, so blocks are as large as a task can hold.
USERS_PER_BLOCK = 131_072
ITEMS_PER_BLOCK = 262_144
# Where there are fewer users, blocks shrink to this size to keep all cores busy.
LEAST_USERS_PER_BLOCK = 4096
# Items scored at once, and items that share one highest score when the best are looked for.
ITEMS_AT_ONCE = 8192
ITEMS_PER_GROUP = 64
# Scores held at once in a task.
MAX_CELLS = 4_000_000
TIE_SCALE = 1e12


def seen_places(seen: pd.Series, ids: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and item place of everything seen, sorted by place; ids are sorted and place tells where each one is."""
    lists = [() if one is None else one for one in seen]
    rows = np.repeat(np.arange(len(lists)), [len(one) for one in lists])
    if not len(rows):
        return rows, rows
    found = np.concatenate([one for one in lists if len(one)])
    at = np.minimum(np.searchsorted(ids, found), len(ids) - 1)
    known = ids[at] == found
    rows, at = rows[known], place[at[known]]
    order = np.argsort(at, kind="stable")
    return rows[order], at[order]


def candidates(users: np.ndarray, items: np.ndarray, seen: tuple[np.ndarray, np.ndarray],
               n: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and item place of all pairs that can be among a user's best n; items are sorted by falling length.

    Scores are taken in single precision, and whatever lies within its error
    of the n-th best stays.  No score exceeds the product of both lengths, so
    users leave as soon as the items still to come are too short for them.
    """
    lengths, item_lengths = np.linalg.norm(users, axis=1), np.linalg.norm(items, axis=1)
    slack = lengths * item_lengths[0] * (users.shape[1] + 4) * 2.0 ** -22 + 2 / TIE_SCALE
    least = np.full(len(users), -np.inf)
    small_users, small_items = users.astype(np.float32), items.astype(np.float32)
    rows, places = [], []
    for first in range(0, len(items), ITEMS_AT_ONCE):
        active = np.flatnonzero(lengths * item_lengths[first] >= least - slack)
        if not len(active):
            break
        part = small_items[first:first + ITEMS_AT_ONCE]
        groups = -(-len(part) // ITEMS_PER_GROUP)
        scores = np.empty((len(active), groups * ITEMS_PER_GROUP), dtype=np.float32)
        np.matmul(small_users[active], part.T, out=scores[:, :len(part)])
        scores[:, len(part):] = -np.inf
        a, b = np.searchsorted(seen[1], [first, first + len(part)])
        to_active = np.full(len(users), -1)
        to_active[active] = np.arange(len(active))
        row, place = to_active[seen[0][a:b]], seen[1][a:b] - first
        scores[row[row >= 0], place[row >= 0]] = -np.inf
        # Items of a group lie apart, so that whole stretches of groups are compared at once.
        grouped = scores.reshape(len(active), ITEMS_PER_GROUP, groups)
        highest = grouped.max(axis=1)
        if groups >= n:
            # n groups reach this score, hence n items do.
            least[active] = np.maximum(least[active], np.partition(highest, -n, axis=1)[:, -n])
        bound = (least - slack)[active]
        row, group = np.nonzero((highest >= bound[:, None]) & (highest > -np.inf))
        near = grouped[row, :, group]
        at, place = np.nonzero((near >= bound[row, None]) & (near > -np.inf))
        rows.append(active[row[at]])
        places.append(first + place * groups + group[at])
    return np.concatenate(rows), np.concatenate(places)


def best_of_block(users: pd.DataFrame, items: pd.DataFrame, n: int, max_cells: int = MAX_CELLS) -> pd.DataFrame:
    """user_id, item_id, score and tied (the score on the scale that ties are judged by) of each user's best n."""
    items = items.sort_values("item_id")
    ids = items["item_id"].to_numpy()
    factors = np.stack(items["features"].map(np.asarray)).astype(float)
    by_length = np.argsort(-np.linalg.norm(factors, axis=1), kind="stable")
    place = np.empty(len(ids), dtype=np.int64)
    place[by_length] = np.arange(len(ids))
    factors, placed_ids = factors[by_length], ids[by_length]
    step, parts = max(1, max_cells // min(len(ids), ITEMS_AT_ONCE)), []
    for first in range(0, len(users), step):
        part = users.iloc[first:first + step]
        vectors = np.stack(part["features"].map(np.asarray)).astype(float)
        rows, at = candidates(vectors, factors, seen_places(part["seen"], ids, place), n)
        scores = np.einsum("ij,ij->i", vectors[rows], factors[at])
        tied = np.round(scores * TIE_SCALE)
        order = np.lexsort((placed_ids[at], -tied, rows))
        rows, at, scores, tied = rows[order], at[order], scores[order], tied[order]
        best = np.arange(len(rows)) - np.searchsorted(rows, rows) < n
        parts.append(pd.DataFrame({"user_id": part["user_id"].to_numpy()[rows[best]], "item_id": placed_ids[at[best]],
                                   "score": scores[best], "tied": tied[best]}))
    return pd.concat(parts)


def recommend_unseen(user_vectors: DataFrame, item_vectors: DataFrame, rated: DataFrame, n: int = 10,
                     score_type: str = "double", items_per_block: int = ITEMS_PER_BLOCK,
                     max_cells: int = MAX_CELLS) -> DataFrame:
    """user_id, rank, item_id, score: each user's top n unrated candidate items.

    ``user_vectors`` is (user_id, features), ``item_vectors`` the candidate
    items (item_id, features), ``rated`` the (user_id, item_id) rows to
    exclude.  Ties in score (within 1e-12) go to the lower item id.
    """
    n_users = user_vectors.count()
    busy = min(2 * user_vectors.sparkSession.sparkContext.defaultParallelism, -(-n_users // LEAST_USERS_PER_BLOCK))
    user_blocks = max(1, busy, -(-n_users // USERS_PER_BLOCK))
    item_blocks = max(1, -(-item_vectors.count() // items_per_block))

    def share(key: str, blocks: int):
        return F.pmod(F.xxhash64(key), F.lit(blocks))

    def every(blocks: int):
        return F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(blocks - 1).cast("bigint")))

    # A user meets an item block with only the rated items that lie in it.
    seen = (rated.select("user_id", "item_id", share("item_id", item_blocks).alias("item_block"))
            .groupBy("user_id", "item_block").agg(F.collect_set("item_id").alias("seen")))
    users = (user_vectors.select("user_id", "features", share("user_id", user_blocks).alias("user_block"),
                                 every(item_blocks).alias("item_block"))
             .join(seen, ["user_id", "item_block"], "left"))
    # New names for the columns keep users and items apart when both come from one table.
    items = item_vectors.select(F.col("item_id").alias("item_id"), F.col("features").alias("features"),
                                share("item_id", item_blocks).alias("item_block"),
                                every(user_blocks).alias("user_block"))

    def score(some_users: pd.DataFrame, some_items: pd.DataFrame) -> pd.DataFrame:
        if some_users.empty or some_items.empty:
            return pd.DataFrame({"user_id": [], "item_id": [], "score": [], "tied": []})
        return best_of_block(some_users, some_items, n, max_cells)

    blocks = ["user_block", "item_block"]
    best = users.groupBy(*blocks).cogroup(items.groupBy(*blocks)).applyInPandas(
        score, "user_id BIGINT, item_id BIGINT, score DOUBLE, tied DOUBLE")
    w = Window.partitionBy("user_id").orderBy(F.desc("tied"), "item_id")
    return (best.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
            .select("user_id", F.col("rank").cast("int"), "item_id", F.col("score").cast(score_type)))


def nearest_neighbours(vectors: DataFrame, n: int = 10) -> DataFrame:
    """item_id, rank, neighbour_id, similarity: each item's n most cosine-similar other items.

    Vectors are scaled to unit length in Spark (zero vectors have no
    direction and drop out), then scored blockwise like top-N serving, with
    each item excluding itself.
    """
    norm = F.sqrt(F.aggregate(F.col("features"), F.lit(0.0).cast("double"),
                              lambda acc, v: acc + v.cast("double") * v.cast("double")))
    unit = (vectors.select("item_id", F.col("features").cast("array<double>").alias("features"), norm.alias("_n"))
            .filter(F.col("_n") > 0)
            .select("item_id", F.transform("features", lambda v: v / F.col("_n")).alias("features")))
    as_users = unit.withColumnRenamed("item_id", "user_id")
    itself = unit.select(F.col("item_id").alias("user_id"), "item_id")
    top = recommend_unseen(as_users, unit, itself, n=n)
    return top.select(F.col("user_id").alias("item_id"), "rank", F.col("item_id").alias("neighbour_id"),
                      F.col("score").alias("similarity"))


ship_with_tasks(__name__)
