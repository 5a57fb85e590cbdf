"""Scan of a landed table: Parquet with column pruning and pushed filters."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    """Path of a landed table: ``<root>/<name>.parquet``."""
    return os.path.join(root, f"{name}.parquet")


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder on whichever file system Spark reads it from."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(hadoop_path).isDirectory()


def read_table(
    spark: SparkSession,
    root: str,
    name: str,
    columns: Sequence[str] | None = None,
    where: Column | None = None,
) -> DataFrame:
    """Read one table from ``root``; select ``columns`` and apply ``where`` so that both reach
    the Parquet scan (ReadSchema / PushedFilters)."""
    df = spark.read.parquet(table_path(root, name))
    if columns is not None:
        df = df.select(*columns)
    if where is not None:
        df = df.filter(where)
    return df
