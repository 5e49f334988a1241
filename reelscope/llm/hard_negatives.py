"""Mining hard negatives: rows of another label that score nearly as high as an anchor's positives.

Candidates are stored as blocks of neighbours along a Hilbert curve, one label
each, with a zone map: the least and greatest value of every dimension.
Interval arithmetic over a zone map bounds what any row of the block can score
with an anchor.  Only blocks whose bounds reach into one of an anchor's score
windows are read for it, best bound first, and ever fewer as its finds improve.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelscope.llm.storage import keep
from reelscope.llm.vector_search import whole_numbers
from reelscope.session import ship_with_tasks

ship_with_tasks(__name__)

CURVE_BITS = 3
BLOCK_ROWS = 128
ROWS_PER_STRETCH = 8192
# Anchors of neighbouring stretches of the curve search together.
STRETCHES_PER_GROUP = 32
# Zone maps, or blocks, that meet one group of anchors in one task.
BLOCKS_PER_TASK = 512
# Blocks scored at once; bounds are compared again before each such step.
BLOCKS_PER_STEP = 8
BLOCKS = ("block long, dims int, label string, lo array<double>, hi array<double>, ids array<long>, "
          "anchor array<boolean>, vectors binary")


def hilbert_keys(x: np.ndarray, largest: float, bits: int = CURVE_BITS) -> list[bytes]:
    """Position along a Hilbert curve of each row's cell; byte strings that sort like the curve runs."""
    n_cells = 1 << bits
    cells = np.clip((x / max(largest, 1e-300) + 1) * (n_cells / 2), 0, n_cells - 1).astype(np.int64).T.copy()
    # From the coarsest bit down, each cell's axes are turned the way the curve enters it.
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for axis in cells:
            upper = (axis >> bit & 1).astype(bool)
            exchanged = np.where(upper, 0, (cells[0] ^ axis) & low)
            cells[0] ^= np.where(upper, low, exchanged)
            axis ^= exchanged
    for i in range(1, len(cells)):
        cells[i] ^= cells[i - 1]
    turned = np.zeros(cells.shape[1], dtype=np.int64)
    for bit in range(bits - 1, 0, -1):
        turned ^= np.where(cells[-1] >> bit & 1, (1 << bit) - 1, 0)
    cells ^= turned
    planes = np.concatenate([cells >> bit & 1 for bit in range(bits - 1, -1, -1)])
    return [row.tobytes() for row in np.packbits(planes.T.astype(np.uint8), axis=1)]


def to_blocks(rows: DataFrame, largest: float, n_rows: int) -> DataFrame:
    """Candidates in curve order, BLOCK_ROWS to a row, each block of one label with its zone map."""
    def key(vectors: pd.Series) -> pd.Series:
        found = pd.Series(index=vectors.index, dtype=object)
        for _, same in vectors.groupby(vectors.map(len)):
            found[same.index] = hilbert_keys(np.stack(same), largest)
        return found

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        made = TaskContext.get().partitionId() << 32
        for batch in batches:
            blocks = []
            for (dims, label), same in batch.groupby(["dims", "label"], sort=False):
                for at in range(0, len(same), BLOCK_ROWS):
                    part = same.iloc[at:at + BLOCK_ROWS]
                    x = np.stack(part["x"])
                    blocks.append((made, dims, label, x.min(axis=0), x.max(axis=0), part["vec_id"].to_numpy(),
                                   part["is_anchor"].to_numpy(), x.tobytes()))
                    made += 1
            yield pd.DataFrame(blocks, columns=["block", "dims", "label", "lo", "hi", "ids", "anchor", "vectors"])

    order = ["dims", "label", "place", "vec_id"]
    placed = rows.withColumn("place", F.pandas_udf("binary")(key)("x"))
    return (placed.repartitionByRange(-(-n_rows // ROWS_PER_STRETCH) or 1, *order).sortWithinPartitions(*order)
            .drop("place").mapInPandas(cut, BLOCKS))


class BestInWindows:
    """The k best finds of each window: highest score, then smallest id."""

    def __init__(self, n: int, k: int):
        self.k, self.worst = k, np.full(n, -np.inf)
        self.found = np.empty(0, np.int64), np.empty(0), np.empty(0, np.int64)

    def offer(self, window: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        window, scores, ids = map(np.concatenate, zip(self.found, (window, scores, ids)))
        order = np.lexsort((ids, -scores, window))
        window = window[order]
        nth = np.arange(len(order)) - np.searchsorted(window, window)
        best = order[nth < self.k]
        last = nth == self.k - 1
        self.worst[window[last]] = scores[order[last]]
        self.found = window[nth < self.k], scores[best], ids[best]


def bounds(anchors: np.ndarray, lo: np.ndarray, hi: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest score of each anchor with any row between lo and hi of each block."""
    up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
    return up @ lo.T + down @ hi.T, up @ hi.T + down @ lo.T


def reaches(low: np.ndarray, high: np.ndarray, lows: np.ndarray, highs: np.ndarray) -> np.ndarray:
    """Whether each block's bounds overlap the span of each anchor's windows."""
    return (high >= lows.min(axis=1)[:, None]) & (low <= highs.max(axis=1)[:, None])


def windows_of(anchors: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Vectors, and lower and upper ends of the windows of each anchor; missing windows hold nothing."""
    width = int(anchors["lows"].map(len).max())
    lows, highs = np.full((len(anchors), width), np.inf), np.full((len(anchors), width), -np.inf)
    for i, (low, high) in enumerate(zip(anchors["lows"], anchors["highs"])):
        lows[i, :len(low)], highs[i, :len(high)] = low, high
    return np.stack([np.frombuffer(x) for x in anchors["x"]]), lows, highs


def blocks_to_read(anchors: DataFrame, blocks: DataFrame, same_label: bool) -> DataFrame:
    """Pairs (dims, team, block) of anchor groups and the blocks that can hold a find for one of them, with its bound."""
    def choose(asked: pd.DataFrame, zones: pd.DataFrame) -> pd.DataFrame:
        if not len(asked) or not len(zones):
            return pd.DataFrame(columns=["dims", "team", "block", "bound"])
        x, lows, highs = windows_of(asked)
        low, high = bounds(x, np.stack(zones["lo"]), np.stack(zones["hi"]))
        allowed = (asked["label"].to_numpy()[:, None] == zones["label"].to_numpy()) == same_label
        high = np.where(reaches(low, high, lows, highs) & allowed, high, -np.inf).max(axis=0)
        found = zones[["dims", "block"]].assign(team=asked["team"].iloc[0], bound=high)
        return found[high > -np.inf][["dims", "team", "block", "bound"]]

    zones = blocks.select("block", "dims", "label", "lo", "hi")
    shares = max(1, zones.count() // BLOCKS_PER_TASK)
    teams = anchors.select("dims", F.col("team").alias("team")).distinct()
    share = F.pmod(F.xxhash64("block"), F.lit(shares)).alias("share")
    left = anchors.withColumn("share", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shares - 1).cast("long"))))
    # Every group of anchors looks at all zone maps of its dimensions, which are a small part of the blocks.
    right = zones.join(teams, "dims").select("*", share)
    key = ["dims", "team", "share"]
    return left.groupBy(*key).cogroup(right.groupBy(*key)).applyInPandas(
        choose, "dims int, team long, block long, bound double")


def best_in_windows(anchors: DataFrame, blocks: DataFrame, k: int, same_label: bool) -> DataFrame:
    """anchor_id, nth (window), vec_id and score of the k best rows in each window of each anchor.

    anchors has anchor_id, dims, label, team, x (bytes of doubles), lows and highs.
    """
    def search(asked: pd.DataFrame, read: pd.DataFrame) -> pd.DataFrame:
        columns = ["anchor_id", "nth", "vec_id", "score"]
        if not len(asked) or not len(read):
            return pd.DataFrame(columns=columns)
        x, lows, highs = windows_of(asked)
        n, width = lows.shape
        ids, labels = asked["anchor_id"].to_numpy(), asked["label"].to_numpy()
        best = BestInWindows(n * width, k)
        read = read.sort_values("bound", ascending=False, kind="stable")
        for at in range(0, len(read), BLOCKS_PER_STEP):
            step = read.iloc[at:at + BLOCKS_PER_STEP]
            least = np.maximum(lows, best.worst.reshape(n, width))
            low, high = bounds(x, np.stack(step["lo"]), np.stack(step["hi"]))
            allowed = (labels[:, None] == step["label"].to_numpy()) == same_label
            useful = reaches(low, high, least, highs) & allowed
            rows, part = np.flatnonzero(useful.any(axis=1)), np.flatnonzero(useful.any(axis=0))
            if not len(rows):
                continue
            step = step.iloc[part]
            found_ids = np.concatenate(step["ids"].to_list())
            found_labels = np.repeat(step["label"].to_numpy(), step["ids"].map(len))
            vectors = np.frombuffer(b"".join(step["vectors"])).reshape(-1, x.shape[1])
            scores = x[rows] @ vectors.T
            fits = ((labels[rows, None] == found_labels) == same_label) & (ids[rows, None] != found_ids)
            for nth in range(width):
                i, j = np.nonzero(fits & (scores >= least[rows, nth, None]) & (scores <= highs[rows, nth, None]))
                best.offer(rows[i] * width + nth, scores[i, j], found_ids[j])
        window, scores, found = best.found
        return pd.DataFrame({"anchor_id": ids[window // width], "nth": window % width, "vec_id": found,
                             "score": scores.astype(np.int64)})[columns]

    wanted = keep(blocks_to_read(anchors, blocks, same_label), "blocks_to_read")
    teams = wanted.groupBy("dims", "team").agg(F.ceil(F.count("*") / BLOCKS_PER_TASK).alias("shares"))
    key = ["dims", "team", "share"]
    asked = anchors.join(teams, ["dims", "team"]).withColumn(
        "share", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shares") - 1)))
    read = wanted.join(teams.select("dims", "team", "shares"), ["dims", "team"]).select(
        *[F.col(c).alias(c) for c in wanted.columns], F.pmod(F.xxhash64("block"), "shares").alias("share")).join(
        blocks.drop("dims", "anchor"), "block")
    found = asked.groupBy(*key).cogroup(read.groupBy(*key)).applyInPandas(
        search, "anchor_id long, nth int, vec_id long, score long")
    order = Window.partitionBy("anchor_id", "nth").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def anchors_in(blocks: DataFrame, k: int) -> DataFrame:
    """The anchors, each with one window from its k-th best score within its own block up."""
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for r in batch.itertuples():
                x, ids = np.frombuffer(r.vectors).reshape(-1, r.dims), np.asarray(r.ids)
                for i in np.flatnonzero(r.anchor):
                    scores = np.sort((x @ x[i])[ids != ids[i]])
                    floor = scores[-k] if len(scores) >= k else -np.inf
                    rows.append((ids[i], r.dims, r.label, (r.block >> 32) // STRETCHES_PER_GROUP, x[i].tobytes(), floor))
            yield pd.DataFrame(rows, columns=["anchor_id", "dims", "label", "team", "x", "floor"])

    found = blocks.filter(F.exists("anchor", lambda a: a)).select("block", "dims", "label", "ids", "anchor", "vectors")
    one = F.min(F.struct("dims", "label", "x", "team", "floor")).alias("a")
    return (found.mapInPandas(find, "anchor_id long, dims int, label string, team long, x binary, floor double")
            .groupBy("anchor_id").agg(one).select(
                "anchor_id", "a.dims", "a.label", "a.team", "a.x", F.array("a.floor").alias("lows"),
                F.array(F.lit(float("inf"))).alias("highs")))


def candidate_blocks(vectors: DataFrame, is_anchor: Column) -> DataFrame:
    """All usable rows of vectors as stored blocks."""
    usable = keep(vectors.select("vec_id", F.col("label").cast("string").alias("label"),
                                 whole_numbers(F.col("embedding")).alias("x"),
                                 F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
                  .filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("x") > 0))
                  .withColumn("dims", F.size("x")), "vectors")
    n, largest = usable.agg(F.count("*"), F.max(F.array_max(F.transform("x", lambda v: F.abs(v))))).first()
    return keep(to_blocks(usable, largest or 0.0, n), "vector_blocks")


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, n_positives: int = 5, n_negatives: int = 5,
                        least_percent: int = 80) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    vectors has vec_id, label and embedding; components become floor(256 * x)
    and scores are inner products of those whole numbers, exact below 2**53.
    Anchors are the rows for which is_anchor holds.  An anchor's positives are
    its n_positives best other rows of the same label.  The negatives of a
    positive are the n_negatives best rows of other labels that score from
    least_percent % of the positive's score up to that score.

    Ties go to the smaller vec_id.  Rows without vec_id or label, and vectors
    that are null, empty or hold null or non-finite components, take no part;
    vectors meet only those of their own length.  Repeated rows answer as
    separate candidates of one id, never to an anchor of that id.  Anchors
    with too few rows get those there are; an empty table gives no rows.
    """
    blocks = candidate_blocks(vectors, is_anchor)
    anchors = keep(anchors_in(blocks, n_positives), "anchors")
    positives = keep(best_in_windows(anchors, blocks, n_positives, True).select(
        "anchor_id", F.col("rank").alias("nth"), F.col("vec_id").alias("positive_id"),
        F.col("score").alias("positive_score")), "positives")

    # A negative score has no window: its lower end lies above it.
    windows = positives.filter("positive_score >= 0").groupBy("anchor_id").agg(
        F.sort_array(F.collect_list(F.struct("nth", "positive_score"))).alias("p"))
    asked = anchors.drop("lows", "highs").join(windows, "anchor_id").select(
        "anchor_id", "dims", "label", "team", "x",
        F.transform("p", lambda p: F.ceil(p["positive_score"] * least_percent / 100).cast("double")).alias("lows"),
        F.transform("p", lambda p: p["positive_score"].cast("double")).alias("highs"))
    negatives = best_in_windows(keep(asked, "anchor_windows"), blocks, n_negatives, False).select(
        "anchor_id", (F.col("nth") + 1).alias("nth"), "rank", F.col("vec_id").alias("negative_id"),
        F.col("score").alias("negative_score"))
    return negatives.join(positives, ["anchor_id", "nth"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
