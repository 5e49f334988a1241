"""Token counts of whole texts by byte-pair merging, without making token ids.

Each distinct piece of text is merged once and remembered: a heap holds its
mergeable neighbours, a linked list keeps neighbours reachable, and the count
is the number of initial symbols less the number of merges.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelscope.llm.vocabulary import PieceSplitter
from reelscope.session import ship_with_tasks

ship_with_tasks(__name__)

# Remembered pieces per task (about 100 bytes each); the table starts afresh when full.
MAX_REMEMBERED = 1_000_000


def byte_symbols() -> dict[int, str]:
    """The byte-level alphabet: visible Latin-1 characters stand for themselves, the rest follow 255."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = (b for b in range(256) if b not in visible)
    return {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(hidden)}


def count_merges(symbols: list[str | None], ranks: dict[tuple[str, str], int]) -> int:
    """Merges that byte-pair encoding applies to one piece; symbols is used up.

    The lowest rank merges first, the leftmost pair among equals.
    """
    n = len(symbols)
    heap = [(ranks[pair], i) for i, pair in enumerate(zip(symbols, symbols[1:])) if pair in ranks]
    if not heap:
        return 0
    heapq.heapify(heap)
    after = list(range(1, n + 1))
    before = list(range(-1, n))
    merges = 0
    while heap:
        rank, left = heapq.heappop(heap)
        right = after[left]
        # An entry is out of date when either of its symbols has changed since.
        if symbols[left] is None or right == n or ranks.get((symbols[left], symbols[right])) != rank:
            continue
        merged = symbols[left] = symbols[left] + symbols[right]
        symbols[right] = None
        merges += 1
        follows = after[left] = after[right]
        before[follows] = left
        if follows < n and (found := ranks.get((merged, symbols[follows]))) is not None:
            heapq.heappush(heap, (found, left))
        leads = before[left]
        if leads >= 0 and (found := ranks.get((symbols[leads], merged))) is not None:
            heapq.heappush(heap, (found, leads))
    return merges


class TokenCounter:
    """Counts the tokens of texts under one vocabulary."""

    def __init__(self, vocabulary: str):
        model = json.loads(vocabulary)["model"]
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        self.ranks = {(a, b): i for i, (a, b) in enumerate(pairs)}
        self.word_end = model["end_of_word_suffix"] or ""
        self.alphabet = byte_symbols()
        self.split = PieceSplitter(vocabulary)
        self.known = dict.fromkeys(self.split.specials, 1)

    def piece_tokens(self, piece: str) -> int:
        symbols = list(piece.encode().decode("latin-1").translate(self.alphabet))
        n = len(symbols)
        symbols[-1] += self.word_end
        return n - count_merges(symbols, self.ranks)

    def __call__(self, text: str) -> int:
        if len(self.known) > MAX_REMEMBERED:
            self.known = dict.fromkeys(self.split.specials, 1)
        known = self.known
        pieces = self.split(text)
        for piece in set(pieces).difference(known):
            known[piece] = self.piece_tokens(piece)
        return sum(map(known.__getitem__, pieces))


def token_count(text: Column, vocabulary: str) -> Column:
    """Column of token counts (long); null and empty texts count 0."""

    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = TokenCounter(vocabulary)
        for texts in batches:
            yield pd.Series([counter(t) if t else 0 for t in texts], dtype="int64")

    return F.pandas_udf("long")(count)(text)


def token_counts(docs: DataFrame, vocabulary: str, limit: int = 2048) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit (more than ``limit`` tokens) of every document.

    Uses doc_id and text; other columns are ignored.  Null texts count as
    empty, repeated rows are counted row by row, an empty table gives no rows.
    """
    counted = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id", F.octet_length("text").cast("long").alias("n_bytes"),
        token_count(F.col("text"), vocabulary).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
