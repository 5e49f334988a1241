"""Hashed character n-grams of whole texts, in numpy."""

from __future__ import annotations

import numpy as np

from reelscope.session import ship_with_tasks

ship_with_tasks(__name__)

FACTORS = np.array([2654435761, 2246822519, 3266489917, 668265263], dtype=np.uint32)


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")


def ngram_buckets(codes: np.ndarray, n: int, bits: int) -> np.ndarray:
    """Bucket (0 to 2**bits - 1) of each run of n code points; empty for shorter texts."""
    size = len(codes) - n + 1
    if size <= 0:
        return np.empty(0, np.uint32)
    mixed = codes[:size] * FACTORS[0]
    for i in range(1, n):
        mixed = (mixed ^ (mixed >> np.uint32(15))) + codes[i:i + size] * FACTORS[i]
    return (mixed * FACTORS[0]) >> np.uint32(32 - bits)
