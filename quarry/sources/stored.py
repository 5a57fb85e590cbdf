"""Tables that jobs keep: Parquet folders that grow by appends and change by partition.

Rows that are looked up or updated by key lie in partitions by the hash of their first key
column, so an update reads the partitions of its own keys and overwrites only those whose rows
have changed. A run on known input writes nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import tables
from quarry.operators.quality import assert_same_schema
from quarry.session import materialize

PART = "part"


class StoredTables:
    """The tables under one root folder; ``parts`` is the number of partitions of keyed ones
    and must stay as it was when they were first written."""

    def __init__(self, spark: SparkSession, root: str, parts: int = 16):
        self.spark, self.root, self.parts = spark, root.rstrip("/"), parts

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _stored(self, name: str) -> DataFrame | None:
        try:
            return self.spark.read.parquet(self.path(name))
        except AnalysisException as error:
            # A partitioned table without rows has no files to read a schema from.
            if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                return None
            raise

    def read(self, name: str, like: DataFrame | None = None) -> DataFrame | None:
        """All rows of a table. Of one that has never had any: no rows with the columns of
        ``like``, or None without it."""
        stored = self._stored(name)
        if stored is None:
            return None if like is None else like.limit(0)
        return stored.drop(PART)

    def append(self, name: str, rows: DataFrame, key: str | None = None) -> None:
        """Add rows, which must have the table's columns; ``key`` is the first key column of a
        table that is updated by key."""
        stored = self.read(name)
        if stored is not None:
            assert_same_schema(stored.schema, rows.schema)
        if key is None:
            rows.write.mode("append").parquet(self.path(name))
        else:
            self._write(name, materialize(self._dealt(rows, [key])), "append")

    def replace(self, name: str, rows: DataFrame) -> None:
        """Give a table without keys new contents, which may come from its old ones."""
        materialize(rows).write.mode("overwrite").parquet(self.path(name))

    def insert_new(self, name: str, rows: DataFrame, keys: Sequence[str], first: Sequence[Column]) -> DataFrame:
        """Append the rows whose key is not stored yet, the first by ``first`` of each key, and
        return them. Only partitions that these keys fall into are searched."""
        rows = materialize(self._dealt(rows, keys))
        stored = self._parts_of(name, rows)
        if stored is not None:
            assert_same_schema(stored.schema, rows.schema)
        fresh = materialize(tables.insert_new(stored, rows, keys, first))
        self._write(name, fresh, "append")
        return fresh.drop(PART)

    def upsert(self, name: str, rows: DataFrame, keys: Sequence[str]) -> None:
        """Update the rows of known keys (NULL overwrites) and add the others. ``rows`` must be
        unique by ``keys``."""
        rows = materialize(self._dealt(rows, keys))
        stored = self._parts_of(name, rows)
        if stored is None:
            self._write(name, rows, "append")
        else:
            self._overwrite(name, stored, tables.upsert(stored, rows, keys))

    def update(self, name: str, change: Callable[[DataFrame], DataFrame]) -> None:
        """Change columns of a keyed table's rows; ``change`` must keep all rows and keys."""
        stored = self._stored(name)
        if stored is not None:
            self._overwrite(name, stored, change(stored))

    def _dealt(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        return rows.withColumn(PART, F.pmod(F.xxhash64(keys[0]), F.lit(self.parts)).cast("int"))

    def _parts_of(self, name: str, rows: DataFrame) -> DataFrame | None:
        stored = self._stored(name)
        found = [r[PART] for r in rows.select(PART).distinct().collect()]
        return None if stored is None else stored.filter(F.col(PART).isin(found))

    def _overwrite(self, name: str, before: DataFrame, after: DataFrame) -> None:
        """Write the partitions in which ``after`` has other rows than ``before``."""
        after = materialize(after.select(*before.columns))

        def sums(rows: DataFrame, sign: int) -> DataFrame:
            # Hashing skips NULLs, so where they are counts too.
            digest = F.xxhash64(*rows.columns, *[F.isnull(c) for c in rows.columns]).cast("decimal(38,0)")
            return rows.groupBy(PART).agg((F.sum(digest) * sign).alias("digest"))

        both = sums(before, -1).unionByName(sums(after, 1)).groupBy(PART).agg(F.sum("digest").alias("digest"))
        changed = [r[PART] for r in both.filter("digest <> 0").collect()]
        if changed:
            self._write(name, after.filter(F.col(PART).isin(changed)), "overwrite")

    def _write(self, name: str, rows: DataFrame, mode: str) -> None:
        writer = rows.repartition(PART).write.mode(mode).option("partitionOverwriteMode", "dynamic")
        if not rows.isEmpty():
            writer.partitionBy(PART).parquet(self.path(name))
