"""Exact chronological train/test splits of the rating log.

The log is ordered by (ts, user_id, item_id, rating).  For a ratio r over N
usable rows, the training set is the first k = floor(N * r) rows (the product
taken in double precision and truncated), repeated rows kept as often as they
fall inside the cut.  The test set is the distinct rows after the cut whose
four values equal no training row, so train plus test can be fewer than N.

A plain ``orderBy().limit(k)`` funnels k rows through one task, and an
unpartitioned ``row_number()`` does the same for all N.  Instead the key K of
row k is located by histogram refinement: each round groups the candidate
rows into at most ``buckets`` value ranges of one key column (a small
aggregate with map-side combine), and only the small histogram reaches the
driver.  Once K is known, both sets are plain parallel filters:

* train = rows with key < K, plus ``k - #(key < K)`` copies of K itself
  (built from literals, so a hot repeated row never lands in one task);
* test = distinct rows with key > K.

Copies of K beyond the cut equal a training row, so they are rightly absent
from the test set.  Training sets of increasing ratios nest by construction.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelscope.session import scratch, write_small_text, write_table
from reelscope.sources.tables import RATING_COLUMNS

SPLIT_ORDER = ("ts", "user_id", "item_id", "rating")
DEFAULT_RATIOS = (0.4, 0.6, 0.8)
SPLITS_SCHEMA = (
    "user_id BIGINT, item_id BIGINT, rating DOUBLE, ts BIGINT, "
    "train_ratio DOUBLE, subset STRING"
)


def train_size(n_rows: int, ratio: float) -> int:
    """floor(n * ratio) with the product in double precision, as the split requires."""
    check_ratio(ratio)
    return int(math.floor(float(n_rows) * float(ratio)))


def check_ratio(ratio: float) -> None:
    if not 0.0 < float(ratio) < 1.0:
        raise ValueError(f"split ratio must lie strictly between 0 and 1, got {ratio!r}")


def cutoffs(valid: DataFrame, ratios=DEFAULT_RATIOS) -> DataFrame:
    """One row per ratio: n_rows = N and n_train = floor(N * ratio), computed in Spark."""
    for r in ratios:
        check_ratio(r)
    n = valid.agg(F.count(F.lit(1)).alias("n_rows"))
    ratio_rows = F.explode(F.array(*[F.lit(float(r)) for r in ratios])).alias("train_ratio")
    return n.select(ratio_rows, "n_rows").select(
        "train_ratio",
        F.col("n_rows").cast("bigint").alias("n_rows"),
        F.floor(F.col("n_rows").cast("double") * F.col("train_ratio")).cast("bigint").alias("n_train"),
    )


# --------------------------------------------------------------------------
# Locating the k-th row by histogram refinement
# --------------------------------------------------------------------------


@dataclass
class Cut:
    """Where a split ratio cuts the ordered log.

    ``key`` is the (ts, user_id, item_id, rating) of row k, ``n_before`` the
    number of rows strictly before that key and ``n_copies`` how many copies
    of the key fall inside the cut (k = n_before + n_copies).  k = 0 gives an
    empty key.
    """

    ratio: float
    n_rows: int
    k: int
    key: tuple = ()
    n_before: int = 0
    n_copies: int = 0

    @property
    def boundary_ts(self):
        return self.key[0] if self.key else None


@dataclass
class _Probe:
    target: int
    prefix: tuple
    lo: object
    hi: object
    count: int
    below: int = 0
    done: bool = False


def _is_float(df: DataFrame, col: str) -> bool:
    return isinstance(df.schema[col].dataType, (T.DoubleType, T.FloatType))


def _sort_value(v):
    # Spark orders NaN above every other double.
    if isinstance(v, float) and v != v:
        return (1, 0.0)
    return (0, v)


def _probe_filter(order, probe: _Probe) -> Column:
    depth = len(probe.prefix)
    conds = [F.col(c) == F.lit(v) for c, v in zip(order, probe.prefix)]
    if depth < len(order):
        c = F.col(order[depth])
        conds.append(c.between(F.lit(probe.lo), F.lit(probe.hi)))
    return reduce(lambda a, b: a & b, conds) if conds else F.lit(True)


def _bucket_expr(df, order, probe: _Probe, buckets: int) -> Column:
    col = order[len(probe.prefix)]
    c = F.col(col)
    if _is_float(df, col):
        if probe.lo == probe.hi:
            return F.lit(0).cast("long")
        width = (float(probe.hi) - float(probe.lo)) / buckets
        scaled = (c - F.lit(float(probe.lo))) / F.lit(width)
        return F.floor(F.least(F.greatest(scaled, F.lit(0.0)), F.lit(float(buckets)))).cast("long")
    span = int(probe.hi) - int(probe.lo) + 1
    if span <= buckets:
        return c - F.lit(int(probe.lo))
    width = -(-span // buckets)
    # floor(c / width) is non-decreasing in c, so buckets are contiguous value
    # ranges; each bucket's own min and max bound the next round, so rounding
    # in the division never loses rows, it can only merge neighbouring values.
    return F.floor(c / F.lit(width)).cast("long") - F.lit(int(probe.lo) // width)


SECONDS_PER_DAY = 86400


def locate_cuts(valid: DataFrame, ratios=DEFAULT_RATIOS, order=SPLIT_ORDER,
                buckets: int = 4096, collect_limit: int = 20000,
                first_width: int | None = SECONDS_PER_DAY) -> list[Cut]:
    """Find the key of row floor(N * r) for every ratio with a few small aggregates.

    The first round groups the leading column into fixed-width buckets (a
    day of timestamps, so the histogram is bounded by the calendar, not by
    the data) and yields N as well.  Each later round runs one job for all
    unresolved ratios: a histogram of the next key column over the rows
    still in question, carrying min and max of the column and of the
    following one.  When at most ``collect_limit`` rows remain for a ratio,
    those rows are fetched and finished locally.
    """
    order = tuple(order)
    for r in ratios:
        check_ratio(r)
    if first_width:
        first = F.floor(F.col(order[0]) / F.lit(int(first_width))).cast("long")
        hist = [dict(r.asDict()) for r in valid.groupBy(first.alias("bucket")).agg(
            F.count(F.lit(1)).alias("n"), F.min(order[0]).alias("vlo"), F.max(order[0]).alias("vhi"),
            F.min(order[1]).alias("wlo"), F.max(order[1]).alias("whi")).collect()]
        n = int(sum(h["n"] for h in hist))
    else:
        stats = valid.agg(F.count(F.lit(1)).alias("n"), F.min(order[0]).alias("lo"),
                          F.max(order[0]).alias("hi")).first()
        n = int(stats["n"])
    cuts = {float(r): Cut(float(r), n, train_size(n, r)) for r in ratios}
    probes: dict[float, _Probe] = {}
    for r, cut in cuts.items():
        if cut.k > 0:
            if first_width:
                probe = _Probe(cut.k, (), None, None, n)
                _descend(probe, sorted(hist, key=lambda h: h["bucket"]), len(order))
                probes[r] = probe
            else:
                probes[r] = _Probe(cut.k, (), stats["lo"], stats["hi"], n)

    while any(not p.done for p in probes.values()):
        open_probes = {r: p for r, p in probes.items() if not p.done}
        small = {r: p for r, p in open_probes.items() if p.count <= collect_limit}
        large = {r: p for r, p in open_probes.items() if p.count > collect_limit}
        if small:
            _finish_small(valid, order, small)
        if large:
            _refine(valid, order, large, buckets)

    for r, p in probes.items():
        cut = cuts[r]
        cut.key = tuple(p.prefix)
        cut.n_before = p.below
        cut.n_copies = p.target
    return [cuts[float(r)] for r in ratios]


def _descend(p: _Probe, rows: list, depth_total: int) -> None:
    """Move a probe into the histogram bucket (rows sorted by bucket) that holds its target row."""
    seen = 0
    for row in rows:
        if seen + row["n"] >= p.target:
            p.below += seen
            p.target -= seen
            p.count = int(row["n"])
            if row["vlo"] == row["vhi"]:
                p.prefix = p.prefix + (row["vlo"],)
                if len(p.prefix) == depth_total:
                    p.done = True
                else:
                    p.lo, p.hi = row["wlo"], row["whi"]
            else:
                p.lo, p.hi = row["vlo"], row["vhi"]
            return
        seen += row["n"]
    raise RuntimeError("split histogram lost rows; input changed while splitting?")


def _in_region(order, probe: _Probe, key: tuple) -> bool:
    depth = len(probe.prefix)
    if key[:depth] != tuple(probe.prefix):
        return False
    if depth == len(order):
        return True
    v = _sort_value(key[depth])
    return _sort_value(probe.lo) <= v <= _sort_value(probe.hi)


def _finish_small(valid: DataFrame, order, probes: dict[float, _Probe]) -> None:
    """Fetch the few rows left in every small region with one job and finish locally."""
    group = list(probes.values())
    wanted = reduce(lambda a, b: a | b, [_probe_filter(order, p) for p in group])
    rows = [tuple(r) for r in valid.filter(wanted).select(*order).collect()]
    for p in group:
        keys = sorted((k for k in rows if _in_region(order, p, k)),
                      key=lambda t: tuple(_sort_value(v) for v in t))
        key = keys[p.target - 1]
        first = next(i for i, k in enumerate(keys) if k == key)
        p.below += first
        p.target -= first
        p.prefix = key
        p.done = True


def _refine(valid: DataFrame, order, probes: dict[float, _Probe], buckets: int) -> None:
    """One histogram job for every distinct region still in question."""
    regions: dict[tuple, list[_Probe]] = {}
    for p in probes.values():
        regions.setdefault((p.prefix, p.lo, p.hi), []).append(p)
    heads = [group[0] for group in regions.values()]
    by_depth: dict[int, list[int]] = {}
    for i, p in enumerate(heads):
        by_depth.setdefault(len(p.prefix), []).append(i)
    for depth, idx in by_depth.items():
        col = order[depth]
        nxt = order[depth + 1] if depth + 1 < len(order) else col
        tags = [F.when(_probe_filter(order, heads[i]),
                       F.struct(F.lit(i).alias("region"),
                                _bucket_expr(valid, order, heads[i], buckets).alias("bucket")))
                for i in idx]
        tagged = valid.select(
            F.explode(F.filter(F.array(*tags), lambda x: x.isNotNull())).alias("t"),
            F.col(col).alias("v"), F.col(nxt).alias("w"))
        hist = (tagged.groupBy("t.region", "t.bucket")
                .agg(F.count(F.lit(1)).alias("n"), F.min("v").alias("vlo"), F.max("v").alias("vhi"),
                     F.min("w").alias("wlo"), F.max("w").alias("whi"))
                .collect())
        per_region: dict[int, list] = {}
        for row in hist:
            per_region.setdefault(row["region"], []).append(row)
        for i in idx:
            rows = sorted(per_region.get(i, []), key=lambda r: r["bucket"])
            for p in regions[(heads[i].prefix, heads[i].lo, heads[i].hi)]:
                _descend(p, rows, len(order))


# --------------------------------------------------------------------------
# Train and test sets
# --------------------------------------------------------------------------


def _lex_compare(order, key, strict_less: bool) -> Column:
    """Rows whose key is strictly before (or strictly after) ``key``."""
    expr = None
    for c, v in reversed(list(zip(order, key))):
        col, lit = F.col(c), F.lit(v)
        head = (col < lit) if strict_less else (col > lit)
        expr = head if expr is None else head | ((col == lit) & expr)
    first = F.col(order[0])
    # A separate range conjunct on the leading column reaches the parquet scan.
    bound = first <= F.lit(key[0]) if strict_less else first >= F.lit(key[0])
    return bound & expr


def train_set(valid: DataFrame, cut: Cut, order=SPLIT_ORDER) -> DataFrame:
    """The first k rows of the ordered log, repeats kept."""
    cols = list(RATING_COLUMNS)
    if cut.k == 0:
        return valid.select(*cols).limit(0)
    before = valid.filter(_lex_compare(order, cut.key, True)).select(*cols)
    key = dict(zip(order, cut.key))
    spark = valid.sparkSession
    copies = spark.range(cut.n_copies).select(
        *[F.lit(key[c]).cast(valid.schema[c].dataType).alias(c) for c in cols])
    return before.unionByName(copies)


def test_set(valid: DataFrame, cut: Cut, order=SPLIT_ORDER) -> DataFrame:
    """Distinct rows after the cut that equal no training row."""
    cols = list(RATING_COLUMNS)
    after = valid if cut.k == 0 else valid.filter(_lex_compare(order, cut.key, False))
    # Dealt out first: few rows repeat, so a task would otherwise hold nearly all rows that it reads in a hash table.
    return after.select(*cols).repartition(*cols).distinct()


def labelled_splits(valid: DataFrame, cuts: list[Cut], order=SPLIT_ORDER) -> DataFrame:
    """All splits in long form: the rating columns plus train_ratio and subset.

    Every test set is a suffix of the same order, so one distinct over the
    rows after the earliest cut serves them all: each distinct row is tagged
    with the ratios whose test set it belongs to, and the tags are exploded.
    One shuffle instead of one per ratio.
    """
    cols = list(RATING_COLUMNS)
    parts = [train_set(valid, cut, order).select(*cols, F.lit(cut.ratio).alias("train_ratio"),
                                                  F.lit("train").alias("subset"))
             for cut in cuts]
    earliest = min(cuts, key=lambda c: c.k)
    after_earliest = test_set(valid, earliest, order)
    tags = [F.when(F.lit(True) if c.k == 0 else _lex_compare(order, c.key, False), F.lit(c.ratio))
            for c in cuts]
    tests = after_earliest.select(
        *cols, F.explode(F.filter(F.array(*tags), lambda x: x.isNotNull())).alias("train_ratio")
    ).select(*cols, "train_ratio", F.lit("test").alias("subset"))
    return reduce(DataFrame.unionByName, [*parts, tests])


def temporal_splits(valid: DataFrame, ratios=DEFAULT_RATIOS) -> DataFrame:
    """Locate the cuts and return the labelled splits (lazy apart from the locating)."""
    return labelled_splits(valid, locate_cuts(valid, ratios))


def write_splits(valid: DataFrame, cuts: list[Cut], path: str, order=SPLIT_ORDER) -> None:
    """Write the train and test set of every cut as the table that ``read_splits`` reads.

    Each set goes straight to its own partition, so no task sorts rows by
    partition.  Test sets are suffixes of the same order: later ones are taken
    from the first, which alone needs a shuffle.
    """
    def keep(rows: DataFrame, cut: Cut, name: str) -> DataFrame:
        return write_table(rows, f"{path}/train_ratio={cut.ratio}/subset={name}")

    first, *later = sorted(cuts, key=lambda c: c.k)
    tests = keep(test_set(valid, first, order), first, "test")
    for cut in later:
        keep(tests.filter(_lex_compare(order, cut.key, False)) if cut.k else tests, cut, "test")
    for cut in cuts:
        keep(train_set(valid, cut, order), cut, "train")
    write_small_text(valid.sparkSession, f"{path}/_SUCCESS", "")


def read_splits(spark: SparkSession, path: str) -> DataFrame:
    """Read a persisted split table; train_ratio and subset are partition columns."""
    return spark.read.schema(SPLITS_SCHEMA).parquet(path)


def subset(splits: DataFrame, ratio: float, name: str) -> DataFrame:
    """One subset of a labelled split table, as plain rating rows."""
    return (splits.filter((F.col("train_ratio") == F.lit(float(ratio))) & (F.col("subset") == name))
            .select(*RATING_COLUMNS))


# --------------------------------------------------------------------------
# Reports over splits
# --------------------------------------------------------------------------


def split_fractions(splits: DataFrame, n_rows: int, ratios=DEFAULT_RATIOS) -> DataFrame:
    """Row count and share of the input per ratio and subset; empty subsets count 0."""
    subsets = splits.sparkSession.createDataFrame(
        [(float(r), s) for r in ratios for s in ("train", "test")], "train_ratio DOUBLE, subset STRING")
    counts = splits.groupBy("train_ratio", "subset").agg(F.count(F.lit(1)).alias("n"))
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    return (subsets.join(counts, ["train_ratio", "subset"], "left")
            .select("train_ratio", "subset", n.alias("n_rows"), (n / F.lit(float(max(n_rows, 1)))).alias("fraction")))


def split_boundary(splits: DataFrame, cuts: list[Cut]) -> DataFrame:
    """Boundary ts per ratio and how many train and test rows share it.

    The boundaries are known, so the rows at them are selected with a
    predicate that prunes to each ratio's partition and reaches the scan.
    """
    spark = splits.sparkSession
    bounds = spark.createDataFrame(
        [(c.ratio, c.boundary_ts) for c in cuts], "train_ratio DOUBLE, boundary_ts BIGINT")
    located = [c for c in cuts if c.boundary_ts is not None]
    if located:
        at_boundary = reduce(lambda a, b: a | b, [
            (F.col("train_ratio") == F.lit(c.ratio)) & (F.col("ts") == F.lit(c.boundary_ts)) for c in located])
        at = (splits.filter(at_boundary).groupBy("train_ratio")
              .agg(F.count(F.when(F.col("subset") == "train", 1)).alias("n_train"),
                   F.count(F.when(F.col("subset") == "test", 1)).alias("n_test")))
    else:
        at = spark.createDataFrame([], "train_ratio DOUBLE, n_train BIGINT, n_test BIGINT")
    known = F.col("boundary_ts").isNotNull()
    return (bounds.join(at, ["train_ratio"], "left")
            .select("train_ratio", "boundary_ts",
                    F.when(known, F.coalesce(F.col("n_train"), F.lit(0))).cast("bigint").alias("n_train_at_boundary"),
                    F.when(known, F.coalesce(F.col("n_test"), F.lit(0))).cast("bigint").alias("n_test_at_boundary")))


def scorable(test: DataFrame, train: DataFrame) -> DataFrame:
    """Test rows whose user and item both occur in train (the rows a factor model can score)."""
    users = train.select("user_id").distinct()
    items = train.select("item_id").distinct()
    kept = test.join(users, ["user_id"], "left_semi").join(items, ["item_id"], "left_semi")
    return kept.select(*test.columns)


def cold_start_counts(test: DataFrame, train: DataFrame) -> DataFrame:
    """n_test, n_scorable, n_new_user, n_new_item for one split."""
    users = train.select("user_id").distinct().withColumn("_known_user", F.lit(True))
    items = train.select("item_id").distinct().withColumn("_known_item", F.lit(True))
    flagged = test.join(users, ["user_id"], "left").join(items, ["item_id"], "left")
    known_u = F.col("_known_user").isNotNull()
    known_i = F.col("_known_item").isNotNull()
    return flagged.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_test"),
        F.count(F.when(known_u & known_i, 1)).cast("bigint").alias("n_scorable"),
        F.count(F.when(~known_u, 1)).cast("bigint").alias("n_new_user"),
        F.count(F.when(~known_i, 1)).cast("bigint").alias("n_new_item"),
    )


# --------------------------------------------------------------------------
# Ordered numbering
# --------------------------------------------------------------------------


def chronological_order(valid: DataFrame, order=SPLIT_ORDER, partitions: int | None = None) -> DataFrame:
    """Number every row 1..N in split order without a single-task sort.

    Rows are range-partitioned on the full key and sorted inside each
    partition; the position inside a partition comes from
    ``monotonically_increasing_id`` and each partition's offset from a prefix
    sum over the (small) per-partition counts.  The indexed rows are written
    once as a table under the checkpoint folder, so both passes read the same
    partitioning and lineage is cut.
    """
    spark = valid.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    local = (valid.repartitionByRange(n_parts, *order).sortWithinPartitions(*order)
             .withColumn("_pid", F.spark_partition_id())
             .withColumn("_mid", F.monotonically_increasing_id()))
    local = write_table(local, scratch(spark, "order"))
    sizes = local.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    from pyspark.sql.window import Window
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", "_first",
                           F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))
    return (local.join(F.broadcast(offsets), ["_pid"])
            .select((F.col("_offset") + F.col("_mid") - F.col("_first") + 1).cast("bigint").alias("seq"),
                    *RATING_COLUMNS))


def first_rows(valid: DataFrame, n: int = 20, order=SPLIT_ORDER) -> DataFrame:
    """The first n rows in split order with row_rank 1..n (a top-k, not a full sort)."""
    from pyspark.sql.window import Window
    head = valid.orderBy(*order).limit(n)
    return head.select(F.row_number().over(Window.orderBy(*order)).alias("row_rank"), *RATING_COLUMNS)
