"""Seeded hash splits and bounded training samples."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_fold(folds: int, fold: int, key: str = "doc_id") -> Column:
    """Whether a row belongs to one of ``folds`` folds, by the CRC-32 of its key as text."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % folds == fold, F.lit(False))


def hash_share(share: float | Column, seed: int, keys: Sequence[str] = ("doc_id",)) -> Column:
    """Whether a row is among a share of all rows, chosen by a hash of its keys.

    Where ids may repeat or be missing, name columns with the row's content as well.
    """
    return F.pmod(F.xxhash64(*keys, F.lit(seed)), F.lit(1 << 40)) / F.lit(float(1 << 40)) < share


def bounded_sample(rows: DataFrame, label: str, per_label: int, seed: int = 11, keys: Sequence[str] = ("doc_id",)) -> DataFrame:
    """About ``per_label`` rows of every label, or all if there are fewer, chosen by a hash of the keys.

    Labels are few; only their counts come to the driver, so the rows themselves are never shuffled. Null labels are dropped.
    """
    sizes = rows.where(F.col(label).isNotNull()).groupBy(label).count().collect()
    chosen = F.lit(False)
    for size in sizes:
        chosen = chosen | ((F.col(label) == F.lit(size[label])) & hash_share(per_label / size["count"], seed, keys))
    return rows.where(F.coalesce(chosen, F.lit(False)))
