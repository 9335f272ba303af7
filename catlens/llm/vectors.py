"""What jobs on vector columns share."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """True for vectors that are neither null nor zero and hold only finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def by_size(vectors: DataFrame, column: str) -> list[DataFrame]:
    """The usable rows, one table for each length of their vectors; one empty table if there are none.

    Only vectors of equal length can be compared. Data from one model have one length.
    """
    good = vectors.where(usable(F.col(column)))
    sizes = [r[0] for r in good.select(F.size(column)).distinct().orderBy(F.size(column)).collect()]
    return [good.where(F.size(column) == size) for size in sizes or [0]]


def sample(vectors: DataFrame, column: str, most: int) -> np.ndarray:
    """At most ``most`` vectors as rows, the same for the same table."""
    rows = vectors.select(column).orderBy(F.xxhash64(column)).limit(most).toPandas()[column]
    return np.stack([np.asarray(x, float) for x in rows]) if len(rows) else np.zeros((0, 1))


def matrix(column: pa.Array) -> np.ndarray:
    """An Arrow column of equally long lists as rows of doubles."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    return flat.reshape(len(column), -1) if len(column) else np.zeros((0, 1))
