"""Table updates as DataFrame -> DataFrame steps: each returns the table's next state.

Parquet files cannot be updated in place, so an update is the next state of the rows it is
given (or the rows to add); :mod:`quarry.sources.stored` gives it the partitions concerned and
writes those that come out changed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.time import instant
from quarry.operators.quality import assert_same_schema


def append(target: DataFrame, rows: DataFrame) -> DataFrame:
    """Plain insert; refuses rows whose schema differs from the table's."""
    assert_same_schema(target.schema, rows.schema)
    return target.unionByName(rows)


def insert_new(target: DataFrame | None, rows: DataFrame, keys: Sequence[str], first: Sequence[Column]) -> DataFrame:
    """Rows whose key is not yet in ``target``; among new rows sharing a key the first by
    ``first`` wins. Returns only the rows to append (insert-only tables never rewrite)."""
    from quarry.operators.keys import first_by

    fresh = first_by(rows, keys, first)
    if target is not None:
        fresh = fresh.join(target.select(*keys), list(keys), "left_anti")
    return fresh


def upsert(target: DataFrame | None, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Next state after updating matched keys with ``rows`` (NULL overwrites) and inserting
    the rest. ``rows`` must be unique by ``keys``."""
    if target is None:
        return rows
    kept = target.join(rows.select(*keys), list(keys), "left_anti")
    return kept.unionByName(rows.select(*target.columns))


def replace_slice(target: DataFrame | None, rows: DataFrame, where: Column) -> DataFrame:
    """Next state with the rows matching ``where`` replaced by ``rows``."""
    if target is None:
        return rows
    return target.filter(~F.coalesce(where, F.lit(False))).unionByName(rows.select(*target.columns))


def mark_rows(
    target: DataFrame,
    matches: DataFrame,
    keys: Sequence[str],
    set_values: dict[str, Column],
    otherwise: dict[str, Column] | None = None,
) -> DataFrame:
    """Set columns on rows whose key is in ``matches`` (and optionally reset them on the
    others). ``matches`` is reduced to distinct keys before the join, so it never
    multiplies rows."""
    flag = "__matched"
    hits = matches.select(*keys).distinct().withColumn(flag, F.lit(True))
    joined = target.join(hits, list(keys), "left")
    hit = F.coalesce(F.col(flag), F.lit(False))
    cols = []
    for name in target.columns:
        if name in set_values:
            alt = (otherwise or {}).get(name, F.col(name))
            cols.append(F.when(hit, set_values[name]).otherwise(alt).alias(name))
        elif otherwise and name in otherwise:
            cols.append(F.when(hit, F.col(name)).otherwise(otherwise[name]).alias(name))
        else:
            cols.append(F.col(name))
    return joined.select(*cols)


def expire(target: DataFrame, ts: str, as_of: Column | str, days: int = 7) -> DataFrame:
    """Rows kept after deleting those strictly older than ``as_of`` minus ``days``; a row
    exactly at the cut and a row without a time stay."""
    cut = instant(as_of) - F.make_dt_interval(days=F.lit(days))
    return target.filter(F.col(ts).isNull() | (F.col(ts) >= cut))
