"""Dense-vector arithmetic on array columns.

Dot products are written as flat sums of element products when the length
is known, so they stay inside whole-stage code generation.  Nearest-centre
search compares every point with every centre; higher-order SQL lambdas run
interpreted and are two orders of magnitude slower for it, so it is an
Arrow-batched pandas UDF doing the arithmetic in numpy, with the (small,
checked) centre matrix captured in the closure.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from reelscope.session import ship_with_tasks

# Bound on batch rows x centres x dimensions held at once while comparing.
_CHUNK_CELLS = 4_000_000


def dot(a: Column, b: Column, size: int | None = None) -> Column:
    """Dot product of two numeric arrays, summed in double.

    With ``size`` the sum is a flat expression over elements 0..size-1 (code
    generated); without it a zip/aggregate over whatever length the arrays have.
    """
    if size is not None:
        terms = [a[j].cast("double") * b[j].cast("double") for j in range(size)]
        total = terms[0]
        for t in terms[1:]:
            total = total + t
        return total
    return F.aggregate(
        F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double")),
        F.lit(0.0).cast("double"),
        lambda acc, v: acc + v,
    )


def nearest_centre(features: Column | str, centres, tolerance: float = 0.0) -> Column:
    """0-based index of the nearest centre by Euclidean distance.

    Distances within ``tolerance`` of the minimum count as equal and the
    lowest index wins.
    """
    mat = np.asarray(centres, dtype=float)
    k, dim = mat.shape
    tol = float(tolerance)

    @F.pandas_udf("int")
    def nearest(vectors: pd.Series) -> pd.Series:
        if len(vectors) == 0:
            return pd.Series([], dtype="int32")
        x = np.stack(vectors.to_numpy()).astype(float)
        step = max(1, _CHUNK_CELLS // max(1, len(x) * dim))
        dist = np.empty((len(x), k))
        for lo in range(0, k, step):
            diff = x[:, None, :] - mat[None, lo:lo + step, :]
            dist[:, lo:lo + step] = np.sqrt((diff * diff).sum(axis=2))
        best = dist.min(axis=1, keepdims=True)
        return pd.Series((dist <= best + tol).argmax(axis=1).astype("int32"))

    col = F.col(features) if isinstance(features, str) else features
    return nearest(col.cast("array<double>"))


ship_with_tasks(__name__)
