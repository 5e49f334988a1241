"""Finding stretches of text that repeat themselves back to back, and collapsing them to one turn.

Squares (a stretch followed at once by its copy) are caught by dyadic blocks:
the text is cut into completed blocks of a power of two words, and each block
watches the words after it for its own return at the distances its size stands
for.  Every square of such a period covers a whole block.  From a return the
comparison goes on word by word to both sides; squares of one period that lie
in one repeating stretch merge into one run.

The watches of all blocks of one size advance together, as numpy vectors over
many texts at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.llm.word_stretches import StretchHashes, in_portions, joined_hashes
from reelscope.session import ship_with_tasks

ship_with_tasks(__name__)

MIN_LENGTH = 12
RUN_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def block_returns(hashes: np.ndarray, size: int, period: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where neighbouring blocks of size words come again at one distance from period to 2 * period - 1.

    hashes are those of size words from each place on.  Returns first place,
    end and distance of each such row of blocks.
    """
    n_blocks = -(-len(hashes) // size)
    padded = np.concatenate([hashes, np.zeros(2 * period + size, dtype=np.uint64)])
    watched = np.lib.stride_tricks.as_strided(
        padded[period:], (n_blocks, period), (size * padded.itemsize, padded.itemsize), writeable=False)
    distance, block = np.nonzero((watched == padded[:n_blocks * size:size, None]).T)
    starts_anew = np.ones(len(block), dtype=bool)
    starts_anew[1:] = (np.diff(distance) != 0) | (np.diff(block) != 1)
    first = np.flatnonzero(starts_anew)
    last = np.append(first[1:], len(block))[:len(first)] - 1
    return block[first] * size, (block[last] + 1) * size, distance[first] + period


def find_runs(word_hashes: np.ndarray, longest: int, min_length: int = MIN_LENGTH) -> np.ndarray:
    """Rows of (start, length, period), by start, then period, of all runs.

    A run has a smallest period, at least min_length words and two whole turns,
    and no neighbouring word that would carry it on.  No text has over longest
    words.
    """
    stretches = StretchHashes(word_hashes)
    found, period = np.empty((0, 3), dtype=np.int64), 1
    while 2 * period <= longest:
        # A run less one period is equal to itself one period on; that part must cover a block wherever it begins.
        periods = np.arange(period, 2 * period)
        equal_part = int(np.maximum(min_length - periods, periods).min())
        power = ((equal_part + 1) // 2).bit_length() - 1
        a, b, q = block_returns(stretches.doubled(power), 1 << power, period)

        # Multiples of a short period return all over its run, which is known already.
        short = found[(found[:, 2] <= 1 << power) & (found[:, 1] >= 2 << power)]
        short = short[np.argsort(short[:, 0], kind="stable")]
        around = np.searchsorted(short[:, 0], a, side="right") - 1
        ends = np.append(short[:, 0] + short[:, 1], 0)
        new = b + q > ends[around]
        a, b, q = a[new], b[new], q[new]

        for half in range(power - 1, -1, -1):
            step, h = 1 << half, stretches.doubled(half)
            before = np.maximum(a - step, 0)
            a = np.where((a >= step) & (h[before] == h[np.minimum(before + q, len(h) - 1)]), before, a)
            fits = b + q < len(h)
            after = np.where(fits, b, 0)
            b = np.where(fits & (h[after] == h[np.where(fits, b + q, 1)]), b + step, b)
        length = b + q - a
        whole = length >= np.maximum(min_length, 2 * q)
        found = np.concatenate([found, np.stack([a, length, q], axis=1)[whole]])
        period *= 2
    # The same stretch found again under a multiple of its period comes later.
    found = found[np.sort(np.unique(found[:, :2], axis=0, return_index=True)[1])]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def periodic_runs(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """doc_id, n_words, runs and collapsed, the text without the repeats, of every document.

    runs lists start (word number from 0), length and period of each stretch
    of min_length words or more that repeats itself at least once, by start,
    then period.  collapsed joins by one blank the words that no run contains
    after its first turn.

    Uses doc_id and text; other columns are ignored.  Null, empty and blank
    texts have no words and no runs.  Repeated rows and null doc_ids are
    answered row by row; an empty table gives no rows.  Nothing is shuffled:
    each text is worked on where it is read.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in in_portions(batch.column("text").to_pylist()):
                hashes, starts, sizes = joined_hashes(texts)
                runs = find_runs(hashes, int(sizes.max()), min_length)
                text_of_run = np.searchsorted(starts, runs[:, 0], side="right") - 1
                edges = np.zeros(len(hashes) + 1, dtype=np.int64)
                np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
                np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
                stays = np.cumsum(edges) == 0
                collapsed = [b" ".join(words) for words in texts]
                for i in np.unique(text_of_run).tolist():
                    kept = np.flatnonzero(stays[starts[i]:starts[i] + sizes[i]]).tolist()
                    collapsed[i] = b" ".join(map(texts[i].__getitem__, kept))
                offsets = np.searchsorted(text_of_run, np.arange(len(texts) + 1)).astype(np.int32)
                columns = [runs[:, 0] - starts[text_of_run], runs[:, 1], runs[:, 2]]
                listed = pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(
                    [pa.array(c) for c in columns], fields=list(RUN_TYPE.value_type)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(texts)), pa.array(sizes), listed,
                     pa.array(collapsed, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "runs", "collapsed"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        search, f"doc_id {kind}, n_words long, runs array<struct<start: long, length: long, period: long>>, "
                "collapsed string")
