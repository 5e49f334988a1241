"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.llm.storage import materialise


def connected_components(links: DataFrame) -> DataFrame:
    """node and root (the smallest node it is connected to) of every linked node but the roots.

    links has columns a and b.  Alternates two steps until nothing changes:
    each node first hands its larger neighbours, then its smaller ones, the
    smallest node it knows.  Only counts and a checksum reach the driver.
    """
    def smallest(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("a").agg(F.min("b").alias("m"))

    state = materialise(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .distinct())
    seen = None
    while True:
        mark = tuple(state.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
        if mark == seen:
            return state.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = mark
        both = state.unionByName(state.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = both.join(smallest(both), "a").filter("b > a").select(
            F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct()
        smaller = larger.join(smallest(larger), "a").select(
            F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b"))))
            .alias("e")).select("e.*")
        state = materialise(smaller.filter("a <> b").distinct())
