"""Which documents models learn from, and bounded samples of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column | str = "doc_id") -> Column:
    """True for the quarter of documents that no model learns from, so that it can be judged on them."""
    doc_id = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def sample_per_class(rows: DataFrame, label: str, per_class: int) -> DataFrame:
    """About per_class rows of each value of label, chosen by a hash of doc_id; all if there are fewer."""
    rate = F.least(F.lit(1.0), F.lit(float(per_class)) / F.count("*"))
    rates = rows.groupBy(label).agg(rate.alias("_rate"))
    unit = F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(1 << 30)) / float(1 << 30)
    return rows.join(F.broadcast(rates), label).filter(unit < F.col("_rate")).drop("_rate")
