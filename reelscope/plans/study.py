"""The rating study: time splits, model grid, user segments and genre profiles.

A ``Study`` binds one data folder to a workspace under the shared checkpoint
folder.  Every expensive step writes its result there (splits, fitted
models, grid rows, cluster assignments) and is read back on later use, so a
run that stops part-way resumes where it left off and the steps that share
an input (for example the rank-25 models used by both the grid and the
segmentation) compute it once.
"""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.functions.metrics import error_aggregates
from reelscope.operators import factorization as fz
from reelscope.operators import profiles, segments, splits
from reelscope.session import (fingerprint, free_shuffle_files, input_fingerprint, path_exists, read_small_text,
                               workspace, write_small_text)
from reelscope.sources.tables import read_movies, read_ratings, table_path, usable_ratings


@dataclass(frozen=True)
class ModelConfig:
    name: str
    rank: int
    max_iter: int = fz.DEFAULT_ITER
    reg: float = fz.DEFAULT_REG
    seed: int = fz.DEFAULT_SEED

    @property
    def key(self) -> str:
        """Names the tables kept for exactly these settings."""
        return f"{self.name}-{fingerprint(*asdict(self).values())}"


DEFAULT_CONFIGS = (ModelConfig("rank10", 10), ModelConfig("rank25", 25))
SEGMENT_CONFIG = "rank25"
N_CLUSTERS = 25
KMEANS_MAX_ITER = 20
KMEANS_TOL = 1e-4
KMEANS_INIT_STEPS = 2
TOP_SEGMENTS = 5
TOP_GENRES = 10
# Independent fits submitted at once; each fit's stages use only a few tasks.
FIT_PARALLELISM = 3
# From so many ratings on, one fit keeps the cluster busy, and fits run in turn so that the disk holds the files of one.
LARGE_LOG = 2_000_000

GRID_SCHEMA = "config STRING, train_ratio DOUBLE, n_scored BIGINT, rmse DOUBLE, mse DOUBLE, mae DOUBLE"

_STUDIES: dict[tuple, "Study"] = {}


def kept_model(train: DataFrame, cfg: ModelConfig, path: str) -> fz.FactorModel:
    """The factors of ``train`` under one config, kept as tables at ``path`` and fitted only if missing there."""
    spark = train.sparkSession
    if not all(path_exists(spark, f"{path}/{side}/_SUCCESS") for side in ("users", "items")):
        large = train.count() >= LARGE_LOG
        if large:
            # What earlier jobs left, such as scores by another model, would share the disk with this fit.
            free_shuffle_files(spark, wait=True)
        fitted = fz.fit_factors(train, rank=cfg.rank, max_iter=cfg.max_iter, reg=cfg.reg, seed=cfg.seed)
        as_float = F.col("features").cast("array<float>").alias("features")
        fitted.users.select("user_id", as_float).write.mode("overwrite").parquet(f"{path}/users")
        fitted.items.select("item_id", as_float).write.mode("overwrite").parquet(f"{path}/items")
        del fitted
        free_shuffle_files(spark, wait=large)
    read = spark.read
    return fz.FactorModel(read.schema("user_id BIGINT, features ARRAY<FLOAT>").parquet(f"{path}/users"),
                          read.schema("item_id BIGINT, features ARRAY<FLOAT>").parquet(f"{path}/items"),
                          cfg.rank)


class Study:
    """Lazily computed, persisted steps of the study over one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str, ratios=splits.DEFAULT_RATIOS,
                 configs=DEFAULT_CONFIGS, segment_config: str = SEGMENT_CONFIG,
                 n_clusters: int = N_CLUSTERS, seed: int = fz.DEFAULT_SEED):
        self.spark = spark
        self.data_dir = data_dir
        self.ratios = tuple(float(r) for r in ratios)
        self.configs = tuple(configs)
        self.segment_config = segment_config
        self.n_clusters = n_clusters
        self.seed = seed
        # Whatever a kept table depends on is part of its path: the input and ratios here, settings below.
        key = fingerprint(input_fingerprint(spark, table_path(data_dir, "ratings")), self.ratios)
        self.root = workspace(spark, "study", key)
        self._cuts = None

    @classmethod
    def of(cls, spark: SparkSession, data_dir: str) -> "Study":
        """The default study of a data folder, shared within one Spark application while its ratings stay the same."""
        key = (spark.sparkContext.applicationId, input_fingerprint(spark, table_path(data_dir, "ratings")))
        if key not in _STUDIES:
            _STUDIES[key] = cls(spark, data_dir)
        return _STUDIES[key]

    # ------------------------------------------------------------- inputs
    def ratings(self) -> DataFrame:
        return read_ratings(self.spark, self.data_dir)

    def valid(self) -> DataFrame:
        return usable_ratings(self.ratings())

    def movies(self) -> DataFrame:
        return read_movies(self.spark, self.data_dir)

    # ------------------------------------------------------------- splits
    def cuts(self) -> list[splits.Cut]:
        """Where each ratio cuts the log; located once and kept as a small JSON file."""
        if self._cuts is None:
            path = f"{self.root}/cuts.json"
            text = read_small_text(self.spark, path)
            if text is not None:
                by_ratio = {c["ratio"]: c for c in json.loads(text)}
                self._cuts = [splits.Cut(**{**by_ratio[r], "key": tuple(by_ratio[r]["key"])})
                              for r in self.ratios]
            else:
                found = splits.locate_cuts(self.valid(), self.ratios)
                write_small_text(self.spark, path, json.dumps([asdict(c) for c in found]))
                self._cuts = found
        return self._cuts

    def n_valid(self) -> int:
        return self.cuts()[0].n_rows

    def splits(self) -> DataFrame:
        """All train and test sets, persisted as a table partitioned by ratio and subset."""
        path = f"{self.root}/splits"
        if not path_exists(self.spark, path + "/_SUCCESS"):
            splits.write_splits(self.valid(), self.cuts(), path)
        return splits.read_splits(self.spark, path)

    def train(self, ratio: float) -> DataFrame:
        return splits.subset(self.splits(), ratio, "train")

    def test(self, ratio: float) -> DataFrame:
        return splits.subset(self.splits(), ratio, "test")

    def scorable(self, ratio: float) -> DataFrame:
        return splits.scorable(self.test(ratio), self.train(ratio))

    # ------------------------------------------------------------- models
    def prepare_fits(self) -> None:
        """Write the shared inputs of the fits before fits run concurrently."""
        self.splits()

    def fits_at_once(self) -> int:
        """How many independent fits to run at the same time."""
        return FIT_PARALLELISM if self.n_valid() < LARGE_LOG else 1

    def config(self, name: str) -> ModelConfig:
        return next(c for c in self.configs if c.name == name)

    def model(self, config: str | ModelConfig, ratio: float) -> fz.FactorModel:
        """The learned factors of one config and ratio, fitted once and kept as tables."""
        cfg = config if isinstance(config, ModelConfig) else self.config(config)
        return kept_model(self.train(ratio), cfg, f"{self.root}/models/{cfg.key}/ratio={ratio}")

    def predictions(self, config: str | ModelConfig, ratio: float) -> DataFrame:
        """Test rows with their predicted rating; users and movies without factors drop out of the scoring join."""
        return fz.predict_with(self.model(config, ratio), self.test(ratio))

    def grid(self) -> DataFrame:
        """Held-out errors per config and ratio; finished rows are kept across runs.

        The fits are independent, so up to ``fits_at_once`` of them run at
        once, like a parallel model search.
        """
        base = f"{self.root}/grid"
        self.prepare_fits()

        def row_path(cfg: ModelConfig, r: float) -> str:
            return f"{base}/settings={cfg.key}/config={cfg.name}/train_ratio={r}"

        def grid_row(cfg: ModelConfig, r: float) -> None:
            path = row_path(cfg, r)
            if path_exists(self.spark, path + "/_SUCCESS"):
                return
            row = self.predictions(cfg.name, r).agg(*error_aggregates())
            row.coalesce(1).write.mode("overwrite").parquet(path)

        tasks = [(cfg, r) for cfg in self.configs for r in self.ratios]
        with ThreadPoolExecutor(max_workers=self.fits_at_once()) as pool:
            for done in [pool.submit(grid_row, cfg, r) for cfg, r in tasks]:
                done.result()
        return (self.spark.read.schema(GRID_SCHEMA).option("basePath", base)
                .parquet(*[row_path(cfg, r) for cfg, r in tasks])
                .select("config", "train_ratio", "n_scored", "rmse", "mse", "mae"))

    # ------------------------------------------------------------- segments
    @property
    def segment_key(self) -> str:
        """Names the tables kept for exactly these clustering settings."""
        return fingerprint(self.config(self.segment_config).key, self.n_clusters, self.seed, KMEANS_MAX_ITER,
                           KMEANS_TOL, KMEANS_INIT_STEPS)

    def user_factors(self, ratio: float) -> DataFrame:
        return self.model(self.segment_config, ratio).users

    def kmeans(self, ratio: float, k: int | None = None) -> KMeansModel:
        """The k-means model of one ratio's user factors, fitted once and saved."""
        k = k or self.n_clusters
        path = f"{self.root}/kmeans/{self.segment_key}/ratio={ratio}/k={k}"
        if path_exists(self.spark, path + "/metadata/_SUCCESS"):
            return KMeansModel.load(path)
        km = KMeans(k=k, seed=self.seed, maxIter=KMEANS_MAX_ITER, tol=KMEANS_TOL,
                    initMode="k-means||", initSteps=KMEANS_INIT_STEPS, featuresCol="features",
                    distanceMeasure="euclidean")
        # k-means passes over the points once per iteration; keep them in memory for the fit.
        points = self.user_factors(ratio).select(array_to_vector("features").alias("features")).persist()
        model = km.fit(points)
        points.unpersist()
        model.write().overwrite().save(path)
        return KMeansModel.load(path)

    def centres(self, ratio: float, k: int | None = None) -> list[list[float]]:
        """Cluster centres of one ratio: k (25 unless given), or the number of distinct points when fewer."""
        k = k or self.n_clusters
        vectors = self.user_factors(ratio).select("features")
        distinct = vectors.distinct().limit(k + 1).count()
        if distinct == 0:
            return []
        if distinct == 1:
            return [[float(v) for v in vectors.first()[0]]]
        model = self.kmeans(ratio, min(k, distinct))
        return [list(map(float, c)) for c in model.clusterCenters()]

    def centres_frame(self, ratio: float) -> DataFrame:
        return segments.centres_frame(self.spark, self.centres(ratio))

    def assignments(self) -> DataFrame:
        """train_ratio, user_id, cluster_id for every training user of every ratio."""
        path = f"{self.root}/assignments/{self.segment_key}"
        if not path_exists(self.spark, path + "/_SUCCESS"):
            self.prepare_fits()
            with ThreadPoolExecutor(max_workers=self.fits_at_once()) as pool:
                futures = {r: pool.submit(self.centres, r) for r in self.ratios}
                centres = {r: f.result() for r, f in futures.items()}
            parts = [self.spark.createDataFrame([], "train_ratio DOUBLE, user_id BIGINT, cluster_id INT")]
            for r in self.ratios:
                if not centres[r]:
                    continue
                a = segments.assign_nearest(self.user_factors(r), centres[r])
                parts.append(a.select(F.lit(r).alias("train_ratio"), "user_id", "cluster_id"))
            df = parts[0]
            for p in parts[1:]:
                df = df.unionByName(p)
            df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema("train_ratio DOUBLE, user_id BIGINT, cluster_id INT").parquet(path)

    def segment_sizes(self) -> DataFrame:
        return segments.cluster_sizes(self.assignments(), by=["train_ratio"])

    def top_segments(self, n: int = TOP_SEGMENTS) -> DataFrame:
        return segments.top_clusters(self.segment_sizes(), n, by=["train_ratio"])

    def all_train(self) -> DataFrame:
        """Training rows of every ratio, with train_ratio."""
        return self.splits().filter(F.col("subset") == "train").drop("subset")

    def genre_profile(self, top: int | None = TOP_GENRES) -> DataFrame:
        """Per ratio, the ranked genres the largest segment rates highly."""
        largest = segments.largest_cluster(self.segment_sizes(), by=["train_ratio"])
        members = segments.cluster_members(self.assignments(), largest, by=["train_ratio"])
        ranked = profiles.segment_profile(self.all_train(), members.select("train_ratio", "user_id"),
                                          self.movies(), by=["train_ratio"], top=top)
        return ranked.select("train_ratio", F.col("genre_rank").cast("int"), "genre", "genre_count")

    def genre_lift(self) -> DataFrame:
        """Per ratio, how much more the largest segment likes each genre than all training users do."""
        seg = self.genre_profile(top=None).select("train_ratio", "genre", "genre_count")
        liked = profiles.top_rated(profiles.item_means(self.all_train(), by=["train_ratio"]))
        overall = profiles.genre_counts(liked.join(self.movies().select("item_id", "genres"), ["item_id"]),
                                        by=["train_ratio"])
        return profiles.genre_lift(seg, overall, ["train_ratio"])

    def top_segment_profiles(self, ratio: float = 0.8, n: int = TOP_SEGMENTS,
                             top: int = TOP_GENRES) -> DataFrame:
        """The n largest segments of one ratio, each with its ranked genres."""
        tops = self.top_segments(n).filter(F.col("train_ratio") == F.lit(ratio))
        members = (self.assignments().filter(F.col("train_ratio") == F.lit(ratio))
                   .join(tops.select("cluster_id", "size_rank"), ["cluster_id"], "inner")
                   .select("user_id", "size_rank", "cluster_id"))
        ranked = profiles.segment_profile(self.train(ratio), members, self.movies(),
                                          by=["size_rank", "cluster_id"], top=top)
        return ranked.select("size_rank", "cluster_id", F.col("genre_rank").cast("int"), "genre",
                             "genre_count")
