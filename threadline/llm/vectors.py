"""Arrow columns of vectors as matrices, and which vectors are usable."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def finite(vector: Column) -> Column:
    """Whether a vector has components, none of them null, NaN or infinite."""
    bound = float("inf")
    good = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (x.cast("double") < bound) & (x.cast("double") > -bound))
    return F.coalesce(good & (F.size(vector) > 0), F.lit(False))


def matrix(column: pa.Array) -> np.ndarray:
    """Rows of equal length from a list column without nulls."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
