"""Packing tokenised documents into training sequences of one fixed length.

Documents longer than a sequence are cut; the pieces are dealt into partitions
and packed best-fit decreasing.  Dual-feasible functions give each partition a
lower bound on its number of sequences.  A partition that meets its bound is
finished; the others pool their pieces and are packed again.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.llm.storage import materialise
from reelscope.session import ship_with_tasks

ship_with_tasks(__name__)

PIECES_PER_PARTITION = 2_000
# Each exchange packs larger partitions, in which gaps close more easily.
GROWTH = 4
# How often partitions with a gap exchange pieces before their last packing is accepted.
MAX_EXCHANGES = 4
# Words whose ids a task remembers (about 150 bytes each), and the most characters of one.
MAX_REMEMBERED = 1_000_000
LONGEST_REMEMBERED = 40
PIECE_SCHEMA = "doc_id long, copy long, piece int, start long, length long, ids_crc32 long"
PACKED = ("doc_id", "copy", "piece", "start", "length", "ids_crc32")


class TokenIds:
    """Little-endian 32-bit token ids of whole texts, remembered word by word.

    Holds for vocabularies whose tokens never reach across white space.
    """

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(vocabulary)
        self.known: dict[str, bytes] = {"": b""}

    def learn(self, words: list[str]) -> None:
        # One call for all words; where a token starts tells whose it is.
        encoded = self.library.encode(" ".join(words), add_special_tokens=False)
        ids = np.array(encoded.ids, dtype="<u4").tobytes()
        token_starts = np.fromiter(chain.from_iterable(encoded.offsets), np.int64)[::2]
        word_ends = np.cumsum([len(word) + 1 for word in words])
        start = 0
        for word, end in zip(words, (4 * np.searchsorted(token_starts, word_ends)).tolist()):
            self.known[word] = ids[start:end]
            start = end

    def __call__(self, text: str) -> bytes:
        if len(self.known) > MAX_REMEMBERED:
            self.known = {"": b""}
        words = text.replace("\n", " ").split(" ")
        new = list(set(words).difference(self.known))
        if new:
            self.learn(new)
        ids = b"".join(map(self.known.__getitem__, words))
        for word in new:
            # Longer stretches without a blank rarely come again.
            if len(word) > LONGEST_REMEMBERED:
                del self.known[word]
        return ids


def document_pieces(docs: DataFrame, vocabulary: str, capacity: int, end_id: int) -> DataFrame:
    """Every document's token ids plus end_id, cut into pieces of at most capacity ids.

    ``copy`` tells equal rows and repeats of one doc_id apart.  The row carries
    the ids' checksum, not the ids, which can be made again from the text.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        token_ids = TokenIds(vocabulary)
        for batch in batches:
            rows = []
            for doc_id, copy, text in zip(batch["doc_id"], batch["copy"], batch["text"]):
                ids = token_ids(text) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    rows.append((doc_id, copy, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            out = pd.DataFrame(rows, columns=list(PACKED))
            out["doc_id"] = out["doc_id"].astype("Int64")
            yield out

    named = docs.select(F.col("doc_id").cast("long"), F.monotonically_increasing_id().alias("copy"),
                        F.coalesce("text", F.lit("")).alias("text"))
    return named.mapInPandas(cut, PIECE_SCHEMA)


def sequences_needed(lengths: np.ndarray, capacity: int) -> int:
    """A number of sequences that no packing of these lengths can go below.

    The largest bound over two families of dual-feasible functions: one counts
    pieces over capacity - e as full and drops those under e, the other rounds
    each length to multiples of capacity / k.
    """
    if not len(lengths):
        return 0
    counts = np.bincount(lengths, minlength=capacity + 1).astype(np.int64)
    size = np.arange(capacity + 1, dtype=np.int64)
    number, total = np.cumsum(counts), np.cumsum(counts * size)
    e = np.arange(0, capacity // 2 + 1)
    above = number[-1] - number[capacity - e]
    between = total[capacity - e] - np.where(e > 0, total[np.maximum(e - 1, 0)], 0)
    best = int((above + -(-between // capacity)).max())
    for k in range(1, 33):
        # In units of capacity / k; exact multiples of capacity / (k + 1) stay as they are.
        scaled = (k + 1) * size
        whole = scaled % capacity == 0
        value = np.where(whole, k * size, (scaled // capacity) * capacity)
        best = max(best, int(-(-int((counts * value).sum()) // (k * capacity))))
    return best


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Bin and offset of each length, and the number of bins.

    Longest first, each into the fullest open bin that still holds it.  Open
    bins are kept by free room; a bit mask of the rooms in use finds the
    smallest one that fits.
    """
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, n_bins = 0, 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            at = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, at = capacity, n_bins
            n_bins += 1
        bins[i], offsets[i] = at, capacity - room
        room -= length
        if room:
            by_room[room].append(at)
            rooms |= 1 << room
    return bins, offsets, n_bins


def pack_partitions(pieces: DataFrame, capacity: int, partitions: int, exchange: int) -> DataFrame:
    """Deal the pieces into partitions by hash and pack each; ``certified`` marks those at their bound."""

    def pack(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["length", "doc_id", "copy", "piece"], ascending=[False, True, True, True])
        lengths = part["length"].to_numpy()
        bins, offsets, n_bins = best_fit_decreasing(lengths, capacity)
        return part.assign(bin=bins, offset=offsets, certified=n_bins == sequences_needed(lengths, capacity))

    dealt = pieces.select(*PACKED, F.pmod(F.xxhash64("copy", "piece", F.lit(exchange)), F.lit(partitions))
                          .cast("int").alias("part"))
    return dealt.groupBy("part").applyInPandas(
        pack, f"{PIECE_SCHEMA}, part int, bin long, offset long, certified boolean")


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Pack all documents, each followed by end_id, into sequences of at most capacity ids.

    Returns one row per piece: doc_id, piece (from 0), start (ids of the
    document before it), length, ids_crc32 (of the little-endian unsigned
    32-bit ids), sequence_id and offset (place in the sequence, without gaps).

    Uses doc_id and text.  A null or empty text is the end id alone; repeated
    rows are packed once each; an empty table gives no rows.  Equal lengths
    are placed in the order of doc_id.
    """
    waiting = materialise(document_pieces(docs, vocabulary, capacity, end_id))
    n_waiting, done = waiting.count(), []
    for exchange in range(MAX_EXCHANGES + 1):
        partitions = max(1, n_waiting // (PIECES_PER_PARTITION * GROWTH ** exchange))
        packed = materialise(pack_partitions(waiting, capacity, partitions, exchange)
                             .withColumn("exchange", F.lit(exchange)))
        open_pieces = packed.filter(~F.col("certified"))
        n_open = open_pieces.count()
        last = exchange == MAX_EXCHANGES or n_open == 0 or partitions == 1
        done.append(packed if last else packed.filter("certified"))
        if last:
            break
        waiting, n_waiting = open_pieces, n_open
    packed = reduce(DataFrame.unionByName, done)
    sequence_id = F.shiftleft(F.col("exchange").cast("long"), 58) + F.shiftleft(F.col("part").cast("long"), 32)
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32",
                         (sequence_id + F.col("bin")).alias("sequence_id"), "offset")
