"""Usable rows of a table of vectors, and exact whole-number vectors made from them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Larger components would not fit a 64-bit number once scaled.
LARGEST = float(2**40)


def common_length(vectors: DataFrame, column: str) -> int:
    """The length that most vectors have (ties go to the longer); 0 without any."""
    lengths = vectors.groupBy(F.size(column).alias("length")).count()
    most = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    return most.length if most else 0


def whole_vectors(vectors: DataFrame, scale: int, origin: int = 0, column: str = "embedding") -> DataFrame:
    """Append ``x``, the array of longs floor(scale * component) + origin.

    Rows are left out whose vector is null or empty, holds a null or non-finite component or
    one beyond 2**40, or has another length than most (ties go to the longer). A column ``x``
    of the input is replaced."""
    value = F.col(column).cast("array<double>")
    fine = F.forall(value, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) <= LARGEST))
    rows = vectors.filter(F.col(column).isNotNull() & (F.size(column) > 0)).filter(fine)
    whole = F.transform(value, lambda c: F.floor(c * scale) + F.lit(origin).cast("long"))
    return rows.filter(F.size(column) == common_length(rows, column)).withColumn("x", whole)


def matrix(batch: pa.RecordBatch, column: str = "x") -> np.ndarray:
    """The vectors of a batch, all of one length, as the rows of a matrix."""
    return batch.column(column).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
