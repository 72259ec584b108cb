"""Integer views of embedding columns."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(vector: str = "embedding") -> Column:
    """Whether the vector is there and every component is a finite number."""
    infinite = float("inf")
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < infinite)), F.lit(False))


def whole_components(vectors: pd.Series, width: int, scale: int = 256) -> np.ndarray:
    """``floor(scale * x)`` of every component, one row per vector; a vector shorter than ``width`` ends in zeros."""
    lengths = np.fromiter(map(len, vectors), dtype=np.int64, count=len(vectors))
    out = np.zeros((len(vectors), width), dtype=np.int64)
    if lengths.sum():
        flat = np.concatenate([np.asarray(v, dtype=np.float64) for v in vectors])
        out[np.arange(width) < lengths[:, None]] = np.floor(flat * scale).astype(np.int64)
    return out
