"""Batch-id-partitioned logs written from ``foreachBatch`` and stream launching."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.session import materialize

BATCH = "batch_id"


def append_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Writes one micro-batch's rows under ``path/batch_id=N``, replacing that partition
    only: replaying a batch rewrites the same rows instead of adding them twice."""
    (
        df.withColumn(BATCH, F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH)
        .parquet(path)
    )


def read_log(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All batches of a log (empty with ``schema`` when nothing was written yet)."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return spark.createDataFrame([], T.StructType([*schema.fields, T.StructField(BATCH, T.LongType())]))
    return spark.read.parquet(path)


def run_available(
    spark: SparkSession,
    source: DataFrame,
    handle: Callable[[DataFrame, int], None],
    checkpoint: str,
    name: str,
) -> None:
    """Processes everything available now in micro-batches, then stops. Progress is in
    ``checkpoint``, so a rerun resumes after the last committed batch."""
    query = (
        source.writeStream.queryName(name)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .foreachBatch(handle)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_source(
    spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int | None = None, file_glob: str | None = None
) -> DataFrame:
    """Parquet files of a folder read as a stream; ``file_glob`` narrows it to matching
    file names (a landed table kept as one file among others in a folder)."""
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if file_glob is not None:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(path)


def state_paths(base: str) -> dict[str, str]:
    """Folders of one stream's state: checkpoint, logs, consumed ids, history."""
    return {k: os.path.join(base, k) for k in ("checkpoint", "log", "consumed", "history", "trades", "signals")}


def current_rows(spark: SparkSession, state_dir: str, name: str, log_path: str, schema: T.StructType) -> DataFrame:
    """A log's rows as of now: its latest compaction (if any) plus the batches logged
    after it. Older batch partitions are pruned by ``batch_id``, not read."""
    log = read_log(spark, log_path, schema)
    compacted = read_log(spark, os.path.join(state_dir, "compacted", name), schema)
    cut = compacted.agg(F.max(BATCH)).first()[0]
    if cut is None:
        return log
    return compacted.filter(F.col(BATCH) == cut).unionByName(log.filter(F.col(BATCH) > cut))


def compact(
    spark: SparkSession,
    state_dir: str,
    name: str,
    log_path: str,
    schema: T.StructType,
    reduce: Callable[[DataFrame], DataFrame],
) -> int | None:
    """Writes ``reduce`` of the log's current rows as its next compaction, a partition named
    for the last batch it covers, and returns that batch id (None for an empty log).
    ``reduce`` gets the rows with their ``batch_id`` and must give rows a later batch
    can be merged into exactly as into the full log (one winner per key, or the latest
    rows per key)."""
    rows = current_rows(spark, state_dir, name, log_path, schema)
    cut = rows.agg(F.max(BATCH)).first()[0]
    if cut is None:
        return None
    # Written elsewhere first: a compaction without later batches replaces the one it reads.
    reduced = materialize(reduce(rows).drop(BATCH))
    append_batch(reduced, os.path.join(state_dir, "compacted", name), cut)
    return cut
