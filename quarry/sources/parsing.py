"""Parsing landed JSON text once per row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_parsed(df: DataFrame, col: str, alias: str) -> DataFrame:
    """Adds ``col`` parsed once into VARIANT (NULL for invalid JSON) as ``alias``.

    The parse is produced by a one-element ``explode``: filters on fields read from the
    document cannot be pushed below a generator, so Spark parses each text once instead
    of once per predicate and once more for the projection."""
    return df.select("*", F.explode(F.array(F.try_parse_json(F.col(col)))).alias(alias))
