"""Mixing sources to target weights by weighted fair queueing.

Each source is a queue of its documents in shuffled order.  A document's
virtual finish time is the words its source has sent up to its end, divided by
the source's target; taking documents in the order of finish time until the
total budget is spent takes each source close to its target.  Where a long
document did not fit any more, shorter ones behind it fill what is left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelscope.llm.running_totals import running_total
from reelscope.llm.storage import materialise

MAX_REPEATS = 3
ROWS_PER_SEGMENT = 512
WORD = r"[^\x20\x09-\x0D]+"


def capped_targets(sizes: dict, weights: dict, max_repeats: int = MAX_REPEATS) -> dict:
    """Share the total of all sizes by weight, no source above max_repeats times its size.

    What a capped source cannot take is shared again among the others.
    """
    targets, left, free = {}, float(sum(sizes.values())), {s for s in sizes if sizes[s] > 0}
    targets.update({s: 0.0 for s in sizes if not sizes[s]})
    while free:
        unit = left / sum(weights[s] for s in free)
        full = {s for s in free if weights[s] * unit > max_repeats * sizes[s]}
        if not full:
            return targets | {s: weights[s] * unit for s in free}
        targets |= {s: float(max_repeats * sizes[s]) for s in full}
        left -= sum(targets[s] for s in full)
        free -= full
    return targets


def cycled_weights(sources: list, weights: tuple = (5, 2, 1)) -> dict:
    """Weights dealt to the sources in code-point order, null last, repeating."""
    ordered = sorted(sources, key=lambda s: (s is None, s or ""))
    return {s: weights[i % len(weights)] for i, s in enumerate(ordered)}


def with_gaps(mixed: DataFrame, max_repeats: int) -> DataFrame:
    """Documents that may be taken once more, with gap, the words that their source lacks."""
    gaps = mixed.groupBy("queue").agg((F.first("target") - F.sum(F.col("size") * F.col("repeats"))).alias("gap"))
    return mixed.join(F.broadcast(gaps), "queue").filter((F.col("size") > 0) & (F.col("repeats") < max_repeats))


def fillers(mixed: DataFrame, max_repeats: int, segments: int) -> DataFrame:
    """How often more (extra) each row is taken of those that fit their source's gap: least used first, in queue order."""
    copies = (with_gaps(mixed, max_repeats).filter("size <= gap")
              .withColumn("nth", F.explode(F.sequence(F.col("repeats").cast("int"), F.lit(max_repeats - 1)))))
    filled = running_total(copies, "size", ["queue"], F.col("nth") * segments + queue_share(segments),
                           ["nth", "place", "doc_id", "row"], "filled")
    return filled.filter("filled <= gap").groupBy("row").agg(F.count("*").alias("extra"))


def best_fits(mixed: DataFrame, max_repeats: int) -> DataFrame:
    """At most one row per source (row, extra = 1): the document that brings a source below its target closest to it."""
    miss = F.abs(F.col("gap") - F.col("size"))
    return (with_gaps(mixed, max_repeats).filter(miss < F.col("gap"))
            .groupBy("queue").agg(F.min(F.struct(miss.alias("miss"), "repeats", "place", "doc_id", "row")).alias("best"))
            .select("best.row", F.lit(1).alias("extra")))


def take_more(mixed: DataFrame, more: DataFrame) -> DataFrame:
    return materialise(mixed.join(more, ["row"], "left")
                       .withColumn("repeats", F.col("repeats") + F.coalesce("extra", F.lit(0))).drop("extra"))


def queue_share(segments: int) -> Column:
    """Which of about equally long stretches of its queue a document lies in."""
    return F.floor((F.col("place") / F.lit(2.0 ** 64) + 0.5) * segments)


def mix_sources(docs: DataFrame, weights: tuple = (5, 2, 1), max_repeats: int = MAX_REPEATS,
                seed: int = 0, row_key: str | None = None) -> DataFrame:
    """How often each document enters a mix about as large as all documents together.

    The cut keeps to the total of all sizes.  Where a source is left below its
    target, documents that fit are added until none does, and one more if that
    brings it closer.

    Returns doc_id, size (words), source, source_size, target (words wanted of
    its source), repeats (0 to max_repeats) and taken (size times repeats), and
    the column named by row_key, which tells rows of one doc_id apart.

    Uses doc_id, text and source.  Null texts have no words and are never
    taken; null is a source of its own; repeated rows queue one by one; an
    empty table gives no rows.  The order depends on doc_id and seed alone, so
    reruns agree.  One number per source passes through the driver.
    """
    spark = docs.sparkSession
    row = F.col(row_key) if row_key else F.monotonically_increasing_id()
    sized = materialise(docs.select(
        row.alias("row"), "doc_id", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"), "source"))
    by_source = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    sizes = {r["source"]: r["size"] for r in by_source}
    targets = capped_targets(sizes, cycled_weights(list(sizes), weights), max_repeats)
    budget = sum(sizes.values())
    segments = max(1, sum(r["n"] for r in by_source) // ROWS_PER_SEGMENT)
    plan = spark.createDataFrame(
        [(i, s, int(sizes[s]), float(targets[s])) for i, s in enumerate(sizes)],
        "queue int, source string, source_size long, target double")

    place = F.xxhash64("doc_id", F.lit(seed))
    queued = (sized.join(F.broadcast(plan), sized["source"].eqNullSafe(plan["source"])).drop(plan["source"])
              .withColumn("place", place))
    sent = running_total(queued, "size", ["queue"], queue_share(segments), ["place", "doc_id", "row"], "sent")

    copies = (sent.filter("size > 0").withColumn("round", F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1))))
              .withColumn("finish", (F.col("round") * F.col("source_size") + F.col("sent")) / F.col("target"))
              .select("row", "doc_id", "queue", "size", "place", "round", "finish"))
    ordered = running_total(copies, "size", [], F.floor(F.col("finish") * segments),
                            ["finish", "queue", "place", "doc_id", "row"], "mixed")
    repeats = (ordered.filter(F.col("mixed") <= budget).groupBy("row")
               .agg(F.count("*").alias("repeats")))
    mixed = materialise(sent.join(repeats, ["row"], "left").withColumn("repeats", F.coalesce("repeats", F.lit(0)))
                        .select("row", "doc_id", "queue", "size", "source", "source_size", "target", "place", "repeats"))
    # Each pass leaves a gap shorter than the document it stopped at, so few are needed.
    while (more := materialise(fillers(mixed, max_repeats, segments))).head(1):
        mixed = take_more(mixed, more)
    mixed = take_more(mixed, F.broadcast(best_fits(mixed, max_repeats)))
    return mixed.select("doc_id", "size", "source", "source_size", "target", "repeats",
                        (F.col("size") * F.col("repeats")).alias("taken"),
                        *([F.col("row").alias(row_key)] if row_key else []))
