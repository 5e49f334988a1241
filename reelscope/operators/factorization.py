"""Explicit-feedback matrix factorisation and scoring.

``fit_als`` wraps MLlib's blocked ALS (the ALS-WR objective: squared error
plus lambda * (n_u |x_u|^2 + n_i |y_i|^2), no bias terms).  Scoring, cold-start
handling and metrics work on plain factor tables, so they can be checked with
any factors, learned or given.

``alternating_least_squares`` runs the same sweeps from given item factors.
Each half-sweep aggregates the normal equations per user (or item) as plain
column sums -- map-side combined, so a hot user costs no more than its share
of the input -- and solves the small rank x rank systems with a batched
pandas UDF.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.functions.vectors import dot
from reelscope.session import checkpoint_root, ship_with_tasks, scratch, write_table

DEFAULT_SEED = 1765677
DEFAULT_REG = 0.1
DEFAULT_ITER = 10


def als_input(train: DataFrame) -> DataFrame:
    """Training rows with 32-bit ids, as MLlib ALS requires.

    The ANSI cast fails loudly on an id that does not fit.  ALS shuffles the
    rows into its own user and item blocks, so no layout is imposed here; the
    study reads training rows from a persisted table, so their order, and with
    it the fit for a given seed, is stable.
    """
    return train.select(F.col("user_id").cast("int").alias("user_id"),
                        F.col("item_id").cast("int").alias("item_id"),
                        F.col("rating").cast("float").alias("rating"))


def default_blocks(spark) -> int:
    """ALS blocks per side: MLlib's default of 10, or one per core on larger clusters."""
    return max(10, spark.sparkContext.defaultParallelism)


def fit_als(train: DataFrame, rank: int = 10, max_iter: int = DEFAULT_ITER, reg: float = DEFAULT_REG,
            seed: int = DEFAULT_SEED, blocks: int | None = None, checkpoint_interval: int = 1) -> ALSModel:
    """Fit explicit ALS; factor lineage is checkpointed to the shared checkpoint folder.

    MLlib deletes the shuffle files of earlier iterations at each checkpoint
    only, so with one per iteration the disk holds those of one iteration.
    """
    spark = train.sparkSession
    checkpoint_root(spark)
    n_blocks = blocks or default_blocks(spark)
    als = ALS(rank=rank, maxIter=max_iter, regParam=reg, seed=seed, implicitPrefs=False,
              nonnegative=False, userCol="user_id", itemCol="item_id", ratingCol="rating",
              coldStartStrategy="drop", numUserBlocks=n_blocks, numItemBlocks=n_blocks,
              checkpointInterval=checkpoint_interval)
    return als.fit(als_input(train))


def factor_table(model: ALSModel) -> DataFrame:
    """side ('user' or 'item'), id, features for every trained user and item."""
    users = model.userFactors.select(F.lit("user").alias("side"), F.col("id").cast("bigint").alias("id"),
                                     "features")
    items = model.itemFactors.select(F.lit("item").alias("side"), F.col("id").cast("bigint").alias("id"),
                                     "features")
    return users.unionByName(items)


def user_factors(model: ALSModel) -> DataFrame:
    """An MLlib model's user factors as (user_id, features)."""
    return model.userFactors.select(F.col("id").cast("bigint").alias("user_id"), "features")


def item_factors(model: ALSModel) -> DataFrame:
    """An MLlib model's item factors as (item_id, features)."""
    return model.itemFactors.select(F.col("id").cast("bigint").alias("item_id"), "features")


def score_pairs(pairs: DataFrame, users: DataFrame, items: DataFrame,
                out: str = "prediction", out_type: str = "double", rank: int | None = None) -> DataFrame:
    """Dot product of the user and item factors for each pair; pairs lacking either drop out.

    ``users`` is (user_id, features), ``items`` is (item_id, features).  The
    prediction is not clipped to the rating scale.
    """
    u = users.select("user_id", F.col("features").alias("_uf"))
    i = items.select("item_id", F.col("features").alias("_if"))
    scored = pairs.join(u, ["user_id"], "inner").join(i, ["item_id"], "inner")
    return scored.withColumn(out, dot(F.col("_uf"), F.col("_if"), rank).cast(out_type)).drop("_uf", "_if")


def predict(model: ALSModel, rows: DataFrame) -> DataFrame:
    """Score rows with a fitted model; rows with an unseen user or item drop out."""
    scored = score_pairs(rows, user_factors(model), item_factors(model), out_type="float", rank=model.rank)
    return scored.select(*rows.columns, "prediction")


# --------------------------------------------------------------------------
# Alternating least squares on DataFrames (skew-safe)
# --------------------------------------------------------------------------

def heavy_keys(ratings: DataFrame, key: str, share: int) -> DataFrame:
    """Keys with more than ``share`` rows, and the ``parts`` to spread their rows over.

    At most (all rows / share) keys qualify, so the table stays small at every size.
    """
    counts = (ratings.groupBy(key).agg(F.ceil(F.count(F.lit(1)) / share).cast("int").alias("parts"))
              .filter("parts > 1"))
    return ratings.sparkSession.createDataFrame(counts.collect(), counts.schema)


def spread_heavy_keys(ratings: DataFrame, n_parts: int) -> tuple[DataFrame, dict[str, DataFrame]]:
    """(user_id, item_id, rating) with user_id_part and item_id_part, and the heavy keys per column.

    A key with more rows than an even partition would hold is spread over as
    many parts as it takes to bring each down to that size.
    """
    share = max(1, -(-ratings.count() // n_parts))
    heavy = {key: heavy_keys(ratings, key, share) for key in ("user_id", "item_id")}
    spread = ratings.select("user_id", "item_id", F.col("rating").cast("double"))
    for key, found in heavy.items():
        part = F.pmod(F.xxhash64("user_id", "item_id", "rating"), F.coalesce("parts", F.lit(1)))
        spread = (spread.join(F.broadcast(found), [key], "left")
                  .withColumn(f"{key}_part", part.cast("int")).drop("parts"))
    return spread, heavy


def _list_array(flat: np.ndarray, width: int) -> pa.Array:
    offsets = np.arange(0, len(flat) + 1, width, dtype=np.int32) if width else np.zeros(1, dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat, type=pa.float64()))


def _runs(keys: np.ndarray, salts: np.ndarray | None = None) -> np.ndarray:
    change = keys[1:] != keys[:-1]
    if salts is not None:
        change |= salts[1:] != salts[:-1]
    return np.concatenate(([0], np.flatnonzero(change) + 1))


def _partial_normal_equations(rank: int):
    """Per run of equal (key, salt) in a sorted batch: row count, Gram matrix and y * rating sums."""
    def run(batches):
        for batch in batches:
            if batch.num_rows == 0:
                continue
            keys = batch.column("_k").to_numpy()
            salts = batch.column("_s").to_numpy()
            y = batch.column("_y").flatten().to_numpy().reshape(-1, rank)
            r = batch.column("rating").to_numpy()
            starts = _runs(keys, salts)
            ends = np.append(starts[1:], len(keys))
            gram = np.empty((len(starts), rank * rank))
            for g, (a, b) in enumerate(zip(starts, ends)):
                block = y[a:b]
                gram[g] = (block.T @ block).ravel()
            rhs = np.add.reduceat(y * r[:, None], starts, axis=0)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[starts]), pa.array((ends - starts).astype(np.int64)),
                 _list_array(gram.ravel(), rank * rank), _list_array(rhs.ravel(), rank)],
                names=["_k", "n", "gram", "rhs"])
    return run


def _solve_runs(rank: int, reg: float):
    """Sum the partial equations of each key (rows sorted by key) and solve them in one batch."""
    def solve(keys, n, gram, rhs):
        starts = _runs(keys)
        g = np.add.reduceat(gram, starts, axis=0).reshape(-1, rank, rank)
        b = np.add.reduceat(rhs, starts, axis=0)
        counts = np.add.reduceat(n.astype(float), starts)
        g[:, np.arange(rank), np.arange(rank)] += reg * counts[:, None]
        x = np.linalg.solve(g, b[:, :, None])[:, :, 0]
        return pa.RecordBatch.from_arrays(
            [pa.array(keys[starts]), pa.array(counts.astype(np.int64)), _list_array(x.ravel(), rank)],
            names=["id", "n_ratings", "features"])

    def run(batches):
        carry = None
        for batch in batches:
            if batch.num_rows == 0:
                continue
            part = (batch.column("_k").to_numpy(), batch.column("n").to_numpy(),
                    batch.column("gram").flatten().to_numpy().reshape(-1, rank * rank),
                    batch.column("rhs").flatten().to_numpy().reshape(-1, rank))
            if carry is not None:
                part = tuple(np.concatenate([c, p]) for c, p in zip(carry, part))
            keys = part[0]
            # The last key may continue in the next batch; hold it back.
            cut = int(np.searchsorted(keys, keys[-1], side="left"))
            carry = tuple(a[cut:] for a in part)
            if cut > 0:
                yield solve(*(a[:cut] for a in part))
        if carry is not None and len(carry[0]):
            yield solve(*carry)
    return run


def solve_side(ratings: DataFrame, fixed: DataFrame, key: str, other: str, rank: int, heavy: DataFrame,
               reg: float = DEFAULT_REG) -> DataFrame:
    """id, n_ratings and new factors of every ``key``, given fixed factors (id, features) of ``other``.

    Minimises sum (r - x . y)^2 + reg * n * |x|^2 per key, where n is the
    key's row count: (sum y y^T + reg n I) x = sum r y.  ``ratings`` and
    ``heavy`` (the heavy keys of ``other``) come from ``spread_heavy_keys``:
    factors of a heavy key are copied to each of its parts to meet the ratings
    there, and each part's Gram matrix and right-hand side are summed in numpy
    before the few sums per key are combined and solved in a second, small
    shuffle.  So no task holds all rows of a heavy user or item.
    """
    n_parts = int(ratings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    copies = F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)).alias(f"{other}_part")
    factors = (fixed.select(F.col("id").alias(other), F.col("features").cast("array<double>").alias("_y"))
               .join(F.broadcast(heavy), [other], "left").select(other, "_y", copies))
    joined = ratings.join(factors, [other, f"{other}_part"], "inner")
    rows = (joined.select(F.col(key).cast("bigint").alias("_k"), F.col(f"{key}_part").alias("_s"), "rating", "_y")
            .repartition(n_parts, "_k", "_s").sortWithinPartitions("_k", "_s"))
    partial = rows.mapInArrow(_partial_normal_equations(rank),
                              "_k BIGINT, n BIGINT, gram ARRAY<DOUBLE>, rhs ARRAY<DOUBLE>")
    combined = partial.repartition(n_parts, "_k").sortWithinPartitions("_k")
    return combined.mapInArrow(_solve_runs(rank, reg), "id BIGINT, n_ratings BIGINT, features ARRAY<DOUBLE>")


def fold_in_users(ratings: DataFrame, items: DataFrame, rank: int, reg: float = DEFAULT_REG) -> DataFrame:
    """user_id, n_used and features of users a fitted model does not know, from their own ratings.

    ``items`` is the model's (item_id, features), left as it is.  Ratings of
    other movies are not used; users without a usable rating get no row.
    """
    n_parts = int(ratings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread, heavy = spread_heavy_keys(ratings, n_parts)
    solved = solve_side(spread, items.withColumnRenamed("item_id", "id"), "user_id", "item_id", rank,
                        heavy["item_id"], reg)
    return solved.select(F.col("id").alias("user_id"), F.col("n_ratings").alias("n_used"), "features")


def alternating_least_squares(ratings: DataFrame, initial_items: DataFrame, rank: int,
                              reg: float = DEFAULT_REG, sweeps: int = DEFAULT_ITER, n_parts: int | None = None):
    """Run ``sweeps`` of users-then-items updates from the given item factors.

    ``ratings`` is (user_id, item_id, rating), each row one observation;
    ``initial_items`` is (id, features).  Each half-sweep's factors are
    written as a table under the checkpoint folder and read back, so lineage
    stays short, each step is computed once, and a lost executor recomputes
    one step only.  Keys with more than a ``n_parts``-th of all rows (by
    default, an even shuffle partition) are spread.  Returns (user factors,
    item factors) as (id, features).
    """
    spark = ratings.sparkSession
    root = scratch(spark, "als")
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    spread, heavy = spread_heavy_keys(ratings, n_parts or partitions)
    # Two kept copies of the ratings, hash-partitioned on each join key, so each
    # half-sweep moves only the (smaller) factor table to meet them.
    by_item = spread.repartition(partitions, "item_id", "item_id_part").persist()
    by_user = spread.repartition(partitions, "user_id", "user_id_part").persist()
    items = initial_items.select("id", F.col("features").cast("array<double>"))
    users = None
    try:
        for sweep in range(sweeps):
            users = write_table(solve_side(by_item, items, "user_id", "item_id", rank, heavy["item_id"], reg)
                                .select("id", "features"), f"{root}/users-{sweep}")
            items = write_table(solve_side(by_user, users, "item_id", "user_id", rank, heavy["user_id"], reg)
                                .select("id", "features"), f"{root}/items-{sweep}")
    finally:
        by_item.unpersist()
        by_user.unpersist()
    return users, items


# --------------------------------------------------------------------------
# Factor models, whichever way they were fitted
# --------------------------------------------------------------------------


@dataclass
class FactorModel:
    """Learned factors: users (user_id, features), items (item_id, features)."""

    users: DataFrame
    items: DataFrame
    rank: int


def fit_factors(train: DataFrame, rank: int = 10, max_iter: int = DEFAULT_ITER, reg: float = DEFAULT_REG,
                seed: int = DEFAULT_SEED) -> FactorModel:
    """Fit explicit ALS with MLlib and return its factors as tables; without training rows these are empty."""
    if train.isEmpty():
        none = train.sparkSession.createDataFrame([], "user_id BIGINT, item_id BIGINT, features ARRAY<FLOAT>")
        return FactorModel(none.select("user_id", "features"), none.select("item_id", "features"), rank)
    model = fit_als(train, rank=rank, max_iter=max_iter, reg=reg, seed=seed)
    return FactorModel(user_factors(model), item_factors(model), rank)


def model_factor_table(model: FactorModel) -> DataFrame:
    """side ('user' or 'item'), id, features."""
    return (model.users.select(F.lit("user").alias("side"), F.col("user_id").cast("bigint").alias("id"), "features")
            .unionByName(model.items.select(F.lit("item").alias("side"),
                                            F.col("item_id").cast("bigint").alias("id"), "features")))


def predict_with(model: FactorModel, rows: DataFrame) -> DataFrame:
    """Score rows with learned factors (float predictions); unseen users or items drop out."""
    scored = score_pairs(rows, model.users, model.items, out_type="float", rank=model.rank)
    return scored.select(*rows.columns, "prediction")


ship_with_tasks(__name__)
