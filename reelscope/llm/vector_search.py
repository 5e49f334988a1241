"""Exact search for the largest inner products with two cover trees.

Queries and candidates are both indexed.  No pair of vectors from two nodes
can score above the product of their centres plus what the covering radii
allow; node pairs below the worst k-th score of the query node are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelscope.session import ship_with_tasks

ship_with_tasks(__name__)

LEAF = 32
QUERY_LEAF = 4
# A node of candidates is divided only if its parts hold this many rows on average.
ROWS_PER_CHILD = 4
# Candidates scored at once with all queries of a group.
ROWS_PER_STEP = 1024
# Rows of one candidate tree and of one query tree; each pair of trees is one unit of work.
CANDIDATES_PER_TREE = 4096
QUERIES_PER_TREE = 512


class Node:
    """Rows first to last of the tree's order, all within radius of centre."""

    __slots__ = ("first", "last", "centre", "radius", "children", "centres", "radii", "norms")

    def __init__(self, first: int, last: int, centre: np.ndarray, radius: float):
        self.first, self.last, self.centre, self.radius = first, last, centre, radius
        self.children: list[Node] = []


def cover_tree(x: np.ndarray, leaf: int = 1, rows_per_child: int = 1) -> tuple[Node, np.ndarray]:
    """The root over all rows of x, and the order in which each node's rows are consecutive.

    A node's children cover its rows with at most half its radius, around rows
    that lie farther than that from each other.  Nodes of up to leaf rows, and
    those whose children would hold fewer than rows_per_child on average, have none.
    """
    order = np.arange(len(x))

    def distances(rows: np.ndarray, centre: np.ndarray) -> np.ndarray:
        return np.sqrt(((x[rows] - centre) ** 2).sum(axis=1))

    def grow(first: int, last: int, centre: np.ndarray, from_centre: np.ndarray) -> Node:
        node = Node(first, last, centre, float(from_centre.max(initial=0.0)))
        if last - first <= leaf or node.radius == 0:
            return node
        rows, near, at, parts = order[first:last].copy(), from_centre, first, []
        while len(rows):
            inside = near <= node.radius / 2
            taken = rows[inside]
            order[at:at + len(taken)] = taken
            parts.append((at, at + len(taken), centre, near[inside]))
            at += len(taken)
            rows = rows[~inside]
            if len(rows):
                centre = x[rows[0]]
                near = distances(rows, centre)
        if len(parts) * rows_per_child > last - first:
            # Rows spread evenly: parts of a row or two would only add bounds to compute.
            return node
        node.children = [grow(*part) for part in parts]
        node.centres = np.array([c.centre for c in node.children])
        node.radii = np.array([c.radius for c in node.children])
        node.norms = np.linalg.norm(node.centres, axis=1)
        return node

    return grow(0, len(x), x[0], distances(order, x[0])), order


class DualTreeSearch:
    """The k best candidates of each query; ties go to the smaller id."""

    def __init__(self, query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.k = k
        query_root, order = cover_tree(queries, QUERY_LEAF)
        self.query_ids, self.queries = query_ids[order], queries[order]
        root, order = cover_tree(vectors, LEAF, ROWS_PER_CHILD)
        self.ids, self.vectors = ids[order], vectors[order]
        self.scores = np.full((len(queries), k), -np.inf)
        self.found = np.full((len(queries), k), np.iinfo(np.int64).max)
        self.visit(query_root, root)

    def visit(self, q: Node, node: Node) -> None:
        if not node.children:
            for first in range(node.first, node.last, ROWS_PER_STEP):
                self.score(q, np.arange(first, min(first + ROWS_PER_STEP, node.last)))
            return
        # Narrow query groups first: the bounds of a wide one exclude nothing.
        if q.children:
            for child in q.children:
                self.visit(child, node)
            return
        norm = np.linalg.norm(q.centre)
        bounds = node.centres @ q.centre + q.radius * node.norms + node.radii * (norm + q.radius)
        bounds += 1e-9 * (np.abs(bounds) + (norm + q.radius) * (node.norms + node.radii)) + 1e-9
        leaves = []
        for i in np.argsort(-bounds):
            # An equal score can still win by its id, so only lower bounds are skipped.
            if bounds[i] < self.scores[q.first:q.last, -1].min():
                break
            child = node.children[i]
            if child.children:
                self.visit(q, child)
            else:
                leaves.append(np.arange(child.first, child.last))
                if sum(map(len, leaves)) >= 2 * LEAF:
                    self.score(q, np.concatenate(leaves))
                    leaves = []
        if leaves:
            self.score(q, np.concatenate(leaves))

    def score(self, q: Node, rows: np.ndarray) -> None:
        s = slice(q.first, q.last)
        ids = np.broadcast_to(self.ids[rows], (q.last - q.first, len(rows)))
        scores = np.where(ids == self.query_ids[s, None], -np.inf, self.queries[s] @ self.vectors[rows].T)
        scores = np.concatenate([self.scores[s], scores], axis=1)
        ids = np.concatenate([self.found[s], ids], axis=1)
        best = np.lexsort((ids, -scores), axis=1)[:, :self.k]
        self.scores[s] = np.take_along_axis(scores, best, axis=1)
        self.found[s] = np.take_along_axis(ids, best, axis=1)

    def rows(self) -> Iterator[tuple[int, int, int]]:
        for query_id, ids, scores in zip(self.query_ids, self.found, self.scores):
            for vec_id, score in zip(ids, scores):
                if score > -np.inf:
                    yield int(query_id), int(vec_id), int(score)


def whole_numbers(vector: Column, scale: int = 256) -> Column:
    """floor(scale * x) of each component, or null where the vector or a component is null or not finite."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double")))


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of each query's k best other rows.

    vectors has vec_id and embedding; components become floor(256 * x) and the
    score is the inner product of those whole numbers, exact below 2**53.
    Queries are the rows for which is_query holds; all rows are candidates.

    Ties go to the smaller vec_id.  Vectors that are null, or hold null or
    non-finite components, take no part, and neither do rows without vec_id;
    vectors meet only those of their own length.  A query with fewer than k
    candidates gets them all; an empty table gives no rows.  Repeated rows
    answer as separate candidates of one id, never to a query of that id.
    """
    usable = vectors.select("vec_id", whole_numbers(F.col("embedding")).alias("x"), is_query.alias("is_query")).filter(
        F.col("vec_id").isNotNull() & (F.size("x") > 0)).withColumn("dims", F.size("x"))
    queries = usable.filter("is_query").dropDuplicates(["vec_id"])
    n, n_queries = usable.count(), queries.count()
    trees, blocks = max(1, n // CANDIDATES_PER_TREE), max(1, n_queries // QUERIES_PER_TREE)

    def share(of: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(of))

    def every(of: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(of - 1).cast("long")))

    key = ["dims", "tree", "block"]
    left = queries.select("vec_id", "x", "dims", share(blocks).alias("block"), every(trees).alias("tree"))
    right = usable.select("vec_id", "x", "dims", share(trees).alias("tree"), every(blocks).alias("block"))

    def search(asked: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        rows = []
        if len(asked) and len(candidates):
            rows = DualTreeSearch(asked["vec_id"].to_numpy(), np.stack(asked["x"].map(np.asarray)),
                                  candidates["vec_id"].to_numpy(), np.stack(candidates["x"].map(np.asarray)), k).rows()
        return pd.DataFrame(rows, columns=["query_id", "vec_id", "score"])

    found = left.groupBy(*key).cogroup(right.groupBy(*key)).applyInPandas(
        search, "query_id long, vec_id long, score long")
    ranked = found.withColumn("rank", F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")))
    return ranked.filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
