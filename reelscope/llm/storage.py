"""Cutting lineage with tables and checkpoints in shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from reelscope.session import checkpoint_root, keep

__all__ = ["keep", "materialise"]


def materialise(df: DataFrame) -> DataFrame:
    """Compute df once and return it read from the shared checkpoint folder.

    Later steps neither recompute it nor depend on the executors that made it.
    Spark removes the files when the frame is no longer referenced and
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` is on.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()
