"""Array columns of numbers as NumPy matrices, and which of them can be used."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_usable(vector: str) -> Column:
    """Whether the vector holds numbers only: it isn't NULL or empty, nor is any entry NULL, NaN or infinite."""
    bad = F.exists(vector, lambda c: c.isNull() | F.isnan(c.cast("double")) | F.abs(c.cast("double")).eqNullSafe(F.lit(float("inf"))))
    return F.coalesce((F.size(vector) > 0) & ~bad, F.lit(False))


def as_integers(vector: str, scale: int, shift: int = 0) -> Column:
    """Each entry times ``scale``, rounded down, plus ``shift``."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * F.lit(float(scale))).cast("long") + F.lit(shift).cast("long"))


def matrix(column: pa.Array, width: int | None = None) -> np.ndarray:
    """The vectors as rows, filled up with zeros to ``width`` (by default that of the longest)."""
    values = column.flatten().to_numpy(zero_copy_only=False)
    lengths = pc.list_value_length(column).to_numpy(zero_copy_only=False).astype(np.int64)
    width = int(lengths.max(initial=0)) if width is None else width
    if (lengths == width).all():
        return values.reshape(len(column), width)
    rows = np.zeros((len(column), width), values.dtype)
    rows[np.arange(width) < lengths[:, None]] = values
    return rows
