"""Grouping near-duplicate documents by SimHash fingerprints and BK-trees.

Equal fingerprints are one node.  Fingerprints within the radius differ in so
few of BLOCKS stretches of bits that some pair of stretches is equal in both,
so each pair of stretches deals the fingerprints into shards that hold every
link.  Each shard gets a BK-tree; large shards are cut and met piece by piece.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelscope.llm.components import connected_components
from reelscope.llm.storage import materialise
from reelscope.session import ship_with_tasks

ship_with_tasks(__name__)

SHINGLE_WORDS = 3
RADIUS = 3
# Most fingerprints of one shard that a task compares with each other, or with as many others.
SHARD_PIECE = 1024


def simhash(text: str, n: int = SHINGLE_WORDS) -> int:
    """Fingerprint of one text: a bit is set when over half of its shingles' hashes have it."""
    words = text.encode().lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(n)))) if len(words) > n else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), dtype="<u8")
    set_bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, n: int = SHINGLE_WORDS) -> Column:
    """Column of fingerprints as signed longs; null texts have none of the bits."""
    def prints(texts: pd.Series) -> pd.Series:
        found = np.array([simhash(t, n) if t else 0 for t in texts], dtype=np.uint64)
        return pd.Series(found.view(np.int64))

    return F.pandas_udf("long")(prints)(text)


class BKTree:
    """Integers under Hamming distance; children are keyed by their distance to the parent."""

    def __init__(self):
        self.root = None

    def add_and_find(self, value: int, radius: int) -> list[int]:
        """Values already in the tree within radius of this one, which is then added."""
        if self.root is None:
            self.root = (value, {})
            return []
        found, waiting = [], [self.root]
        while waiting:
            node, children = waiting.pop()
            distance = (node ^ value).bit_count()
            if distance <= radius:
                found.append(node)
            # By the triangle inequality nothing within the radius hangs on other edges.
            waiting += [child for edge, child in children.items() if abs(edge - distance) <= radius]
        node, children = self.root
        while (distance := (node ^ value).bit_count()) in children:
            node, children = children[distance]
        children[distance] = (value, {})
        return found


def shard_links(prints: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that connect what is within radius, each linked value with one root of its group."""
    tree, parent = BKTree(), {}

    def root(v: int) -> int:
        while parent[v] != v:
            parent[v] = v = parent[parent[v]]
        return v

    for value in np.unique(prints).view(np.uint64).tolist():
        parent[value] = value
        for near in tree.add_and_find(value, radius):
            parent[root(near)] = root(value)
    return [(v, root(v)) for v in parent if parent[v] != v]


def bit_blocks(radius: int) -> list[tuple[int, int]]:
    """(first bit, length) of radius + 2 stretches that make up 64 bits."""
    edges = [round(64 * i / (radius + 2)) for i in range(radius + 3)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def near_links(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints (column fp) within radius bits."""
    def block(first: int, length: int) -> Column:
        return F.shiftrightunsigned("fp", first).bitwiseAND((1 << length) - 1)

    pairs = combinations(bit_blocks(radius), 2)
    keys = F.array(*[F.struct(F.lit(i).alias("band"), F.shiftleft(block(*p), 32).bitwiseOR(block(*q)).alias("key"))
                     for i, (p, q) in enumerate(pairs)])
    sharded = prints.select("fp", F.explode(keys).alias("shard"))
    sizes = sharded.groupBy("shard").agg(F.count("*").alias("n")).filter("n > 1")
    pieces = F.ceil(F.col("n") / SHARD_PIECE).cast("int")
    own = F.pmod(F.xxhash64("fp"), F.col("pieces")).cast("int")
    # A cut shard sends each piece to meet every piece, itself included.
    met = (sharded.join(sizes, "shard").withColumn("pieces", pieces).withColumn("own", own)
           .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)))
           .select("shard.band", "shard.key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
                   "fp"))

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            batch = batch if held is None else pd.concat([held, batch], ignore_index=True)
            places = batch[["band", "key", "i", "j"]].to_numpy()
            starts = np.flatnonzero((places[1:] != places[:-1]).any(axis=1)) + 1
            prints = batch["fp"].to_numpy()
            held = batch.iloc[starts[-1] if len(starts) else 0:]
            yield linked(np.split(prints, starts)[:-1])
        if held is not None:
            yield linked([held["fp"].to_numpy()])

    def linked(shards: list[np.ndarray]) -> pd.DataFrame:
        links = [x for shard in shards for x in shard_links(shard, radius)]
        return pd.DataFrame(np.array(links, dtype=np.uint64).reshape(-1, 2).view(np.int64), columns=["a", "b"])

    return (met.repartition("band", "key", "i", "j").sortWithinPartitions("band", "key", "i", "j")
            .mapInPandas(link, "a long, b long"))


def near_duplicates(docs: DataFrame, n: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """doc_id, fingerprint (16 hexadecimal digits) and component_id of every document.

    Documents whose fingerprints differ in at most radius bits are linked;
    component_id is the smallest doc_id that links lead to.  Fingerprints are
    taken over n-word shingles of the text with A-Z in lower case.

    Uses doc_id and text; other columns are ignored.  Null, empty and blank
    texts have fingerprint zero and are linked like any other.  Repeated rows
    fall into one group; an empty table gives no rows.
    """
    printed = materialise(docs.select("doc_id", fingerprint(F.col("text"), n).alias("fp")))
    nodes = printed.groupBy("fp").agg(F.min("doc_id").alias("first_doc"))
    roots = connected_components(near_links(nodes, radius))
    rooted = nodes.join(roots, nodes["fp"] == roots["node"], "left").select(
        "fp", "first_doc", F.coalesce("root", "fp").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    named = rooted.join(smallest, "root").select("fp", "component_id")
    return printed.join(named, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
