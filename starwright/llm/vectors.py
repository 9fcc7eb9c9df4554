"""Embeddings as integers, for exact arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SCALE = 256
# Larger components would take sums of products beyond 64 bits.
MOST = 1 << 22


def quantised(vector: Column) -> Column:
    """floor(256 * x) of each component; null if one is null, not finite or ``MOST`` or more in size."""
    usable = vector.isNotNull() & F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < MOST, F.lit(False)))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE)))
