"""Hashes of stretches of words, taken over many texts at once in numpy."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import xxhash

from reelscope.session import ship_with_tasks

ship_with_tasks(__name__)

# About as many words are held and hashed together; a longer text is taken by itself.
WORDS_AT_ONCE = 500_000


def words_of(text: str | None) -> list[bytes]:
    """The stretches of a text between ASCII white space, as UTF-8."""
    return text.encode().split() if text else []


def in_portions(texts, limit: int = WORDS_AT_ONCE) -> Iterator[tuple[int, list[list[bytes]]]]:
    """(number of the first text, word lists) of neighbouring texts with about limit words together."""
    first, held, n_words = 0, [], 0
    for text in texts:
        held.append(words_of(text))
        n_words += len(held[-1])
        if n_words >= limit:
            yield first, held
            first, held, n_words = first + len(held), [], 0
    if held:
        yield first, held


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of unsigned 64-bit numbers over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def joined_hashes(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words in a row, and the place and number of each text's words in it.

    A value of its own follows each text, so nothing that reaches past a text's
    end equals anything else.
    """
    sizes = np.array([len(words) for words in texts], dtype=np.int64)
    starts = np.concatenate([[0], np.cumsum(sizes + 1)])[:-1]
    hashes = np.empty(int(sizes.sum()) + len(texts), dtype=np.uint64)
    ends = starts + sizes
    hashes[ends] = mixed(np.arange(len(texts), dtype=np.uint64) + np.uint64(1 << 63))
    is_word = np.ones(len(hashes), dtype=bool)
    is_word[ends] = False
    hashes[is_word] = np.fromiter(map(xxhash.xxh64_intdigest, chain.from_iterable(texts)), np.uint64, int(sizes.sum()))
    return hashes, starts, sizes


class StretchHashes:
    """Hashes of any stretch; those of 2, 4, 8 ... words are built once, each from two of half its length."""

    def __init__(self, word_hashes: np.ndarray):
        self.levels = [mixed(word_hashes)]

    def doubled(self, power: int) -> np.ndarray:
        """Hash of the 2**power words from each place on that has so many after it."""
        while len(self.levels) <= power:
            half, size = self.levels[-1], 1 << (len(self.levels) - 1)
            self.levels.append(mixed(half[:-size] * np.uint64(3) + half[size:]) if len(half) > size else half[:0])
        return self.levels[power]

    def of_length(self, n: int) -> np.ndarray:
        """Hash of the n words from each place on that has so many after it."""
        power = n.bit_length() - 1
        half, rest = self.doubled(power), n - (1 << power)
        return mixed(half[:len(half) - rest] * np.uint64(5) + half[rest:] + np.uint64(n))

    def at(self, start: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Hash of length[i] words from start[i] on; equals of_length for the same words."""
        found = np.zeros(len(start), dtype=np.uint64)
        powers = np.frexp(length.astype(np.float64))[1] - 1
        for power in np.unique(powers).tolist():
            mine = powers == power
            half, a, n = self.doubled(power), start[mine], length[mine]
            found[mine] = mixed(half[a] * np.uint64(5) + half[a + n - (1 << power)] + n.astype(np.uint64))
        return found


def sliding(best, x: np.ndarray, size: int) -> np.ndarray:
    """best (np.minimum or np.maximum) of every size neighbours of x."""
    width = 1
    while 2 * width <= size:
        x = best(x[:-width], x[width:])
        width *= 2
    rest = size - width
    return best(x[:len(x) - rest], x[rest:]) if rest else x
