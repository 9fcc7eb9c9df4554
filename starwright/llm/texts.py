"""Column functions over whole texts, run as Arrow UDFs in bounded slices."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql.functions import arrow_udf

# Bytes of text that one call of a column function works on. A longer single
# text is a slice of its own: texts are never cut.
SLICE_BYTES = 2 << 20


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[list[bytes]]:
    """The column's texts as UTF-8 bytes (null: empty), in lists of about ``limit`` bytes."""
    found: list[bytes] = []
    size = 0
    for text in column.cast(pa.large_binary()).to_pylist():
        value = text or b""
        if found and size + len(value) > limit:
            yield found
            found, size = [], 0
        found.append(value)
        size += len(value)
    if found:
        yield found


def per_text(start: Callable[[], Callable[[list[bytes]], pa.Array]], returns: str) -> Callable:
    """A column function of a text column.

    ``start`` runs once in each task and returns the function that turns a
    list of texts into an array of the same length, of Spark type ``returns``.
    """

    def apply(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        function = start()
        for column in columns:
            parts = [function(texts) for texts in slices(column)]
            yield pa.concat_arrays(parts) if parts else function([])

    # The signature tells Spark that this is an iterator function.
    apply.__annotations__ = {"columns": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return arrow_udf(apply, returns)


def struct_of(**columns: pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays([pa.array(x) for x in columns.values()], names=list(columns))
