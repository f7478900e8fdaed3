"""Tables of embeddings in tasks: usable rows, whole-number components and sums over all rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Whole-number components end here, at 16,384 in units of 1/256, so that sums of squares fit 64 bits.
LARGEST = 1 << 22


def usable(vectors: DataFrame) -> DataFrame:
    """The rows with a vector of finite components, all of the table's most common length.

    NULL and empty vectors go, and so do those with a NULL, NaN or infinite
    component.  Of equally common lengths the larger counts.
    """
    finite = vectors.filter("size(embedding) > 0 AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('Infinity'))")
    length = finite.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return finite.filter(F.size("embedding") == (length.length if length else 0))


def matrix(column: pa.Array) -> np.ndarray:
    """A column of arrays of equal length as rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def whole_numbers(embeddings: np.ndarray) -> np.ndarray:
    """Each component ``x`` as ``floor(256 * x)``, within ``LARGEST``."""
    return np.clip(np.floor(embeddings.astype(np.float64) * 256), -LARGEST, LARGEST).astype(np.int64)


def total(vectors: DataFrame, contribution: Callable[[np.ndarray], np.ndarray], shape: tuple[int, ...], dtype: type) -> np.ndarray:
    """The sum over all rows of an array of fixed ``shape`` that ``contribution`` computes from a matrix of some rows.

    ``vectors`` has one column, an array.  Tasks add up their batches, and Spark
    adds up the tasks, so only one such array reaches the driver, whatever the
    number of rows.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(shape, dtype)
        for batch in batches:
            if len(batch):
                held += contribution(matrix(batch.column(0)))
        at = np.flatnonzero(held)
        yield pa.RecordBatch.from_pydict({"slot": at, "value": held.ravel()[at]})

    out = np.zeros(shape, dtype)
    sums = vectors.mapInArrow(add, f"slot long, value {'long' if dtype is int else 'double'}").groupBy("slot").agg(F.sum("value"))
    for slot, value in sums.collect():
        out.flat[slot] = value
    return out
