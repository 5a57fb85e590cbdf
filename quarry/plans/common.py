"""Shared pieces of the jobs: the fixed evaluation instant and table loading."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from quarry.session import prepare
from quarry.sources.tables import read_table

# The instant every job evaluates "now" against, so that re-runs give the same rows.
AS_OF = "2024-04-01 00:00:00"


def load(
    spark: SparkSession,
    root: str,
    name: str,
    columns: Sequence[str] | None = None,
    where: Column | None = None,
) -> DataFrame:
    """Read one landed table from ``root`` with the session settings the jobs need."""
    prepare(spark)
    return read_table(spark, root, name, columns, where)
