"""One row per key by an explicit order (SQL's DISTINCT ON), skew-safe.

The choice is a ``min`` over a sort-key struct, so it runs as a partial aggregation: a key
holding a third of all rows is reduced on the map side before the shuffle, instead of
being sorted whole by one window task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.session import materialize

# An order item: (column, "asc" | "desc", "first" | "last" for NULLs).
OrderItem = tuple[str, str, str]


def _ascending_form(df: DataFrame, name: str, direction: str) -> Column:
    col = F.col(name)
    if direction == "asc":
        return col
    dtype = df.schema[name].dataType
    if isinstance(dtype, T.TimestampType | T.TimestampNTZType):
        return -F.unix_micros(col)
    if isinstance(dtype, T.DateType):
        return -F.unix_date(col)
    if isinstance(dtype, T.BooleanType):
        return ~col
    if isinstance(dtype, T.NumericType):
        return -col
    raise TypeError(f"descending order on {dtype} is not supported: {name}")


def sort_key(df: DataFrame, order: Sequence[OrderItem]) -> Column:
    """A struct whose ascending order is the requested order, NULL placement included."""
    parts = []
    for i, (name, direction, nulls) in enumerate(order):
        is_null = F.col(name).isNull()
        parts.append((is_null if nulls == "last" else ~is_null).alias(f"n{i}"))
        parts.append(_ascending_form(df, name, direction).alias(f"v{i}"))
    return F.struct(*parts)


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[OrderItem]) -> DataFrame:
    """Keep the first row per ``keys`` under ``order``; all columns are kept."""
    rest = [c for c in df.columns if c not in keys]
    picked = F.min_by(F.struct(*[F.col(c) for c in rest]), sort_key(df, order)).alias("_row")
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col(f"_row.{c}").alias(c) for c in rest])


def first_by(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row per ``keys`` under sort expressions ``order`` (Column sort
    orders such as ``F.col('t').asc_nulls_last()``), as a top-1 window per key.

    Spark plans this as a ``WindowGroupLimit`` before the shuffle, so each map task keeps
    one candidate per key and a hot key is reduced before it is exchanged.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") == 1).drop("__rn")


def number_rows(df: DataFrame, order: Sequence[Column], name: str = "row_number") -> DataFrame:
    """Append the place of every row, from 1, in the order of the whole table.

    Rows are dealt to tasks by ranges of the order and sorted there; a range's first number
    follows from the sizes of the ranges before it. Only these sizes meet in one task, so the
    table may be of any size. ``order`` should tell all rows apart."""
    place = F.monotonically_increasing_id()  # the task's number in the upper bits, then the row's
    rows = materialize(df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_place", place))
    task = F.shiftright("_place", 33)
    sizes = rows.groupBy(task.alias("_task")).agg(F.count("*").alias("_size"))
    earlier = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_task", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_start"))
    number = F.col("_start") + F.col("_place").bitwiseAND((1 << 33) - 1) + 1
    return rows.join(F.broadcast(starts), task == F.col("_task")).select(*df.columns, number.alias(name))
