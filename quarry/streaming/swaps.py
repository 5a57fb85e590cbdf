"""Streaming swap cleaning: deliveries -> clean swaps unique by signature over all history.

Each micro-batch's deliveries are reduced to their best delivery per signature and
appended to a candidate log; the clean table is the first delivery per signature over
the whole log (earliest received, then smaller id). A redelivery that arrives before the
original is therefore superseded when the original lands in a later batch, and any split
into micro-batches gives the table the batch job gives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators.swaps import first_delivery_per_signature
from quarry.sources import webhooks
from quarry.streaming.common import (
    BATCH,
    append_batch,
    compact,
    current_rows,
    run_available,
    state_paths,
    stream_source,
)

CANDIDATE_COLUMNS = ["signature", "received_at", "raw_id", *[c for c in webhooks.SWAP_COLUMNS if c not in ("signature", "raw_id")]]


def batch_candidates(deliveries: DataFrame) -> DataFrame:
    """Best delivery per signature within one batch of deliveries."""
    return first_delivery_per_signature(webhooks.delivery_swaps(deliveries)).select(*CANDIDATE_COLUMNS)


def clean_view(log: DataFrame) -> DataFrame:
    """The clean swap table over a candidate log."""
    return first_delivery_per_signature(log.drop(BATCH).select(*CANDIDATE_COLUMNS)).select(*webhooks.SWAP_COLUMNS)


def process_deliveries(spark: SparkSession, source: DataFrame, state_dir: str, name: str = "swaps") -> DataFrame:
    """Runs the stream over everything available and returns the clean table."""
    paths = state_paths(state_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch_candidates(batch), paths["log"], batch_id)

    run_available(spark, source, handle, paths["checkpoint"], name)
    empty = batch_candidates(spark.createDataFrame([], source.schema)).schema
    return clean_view(current_rows(spark, state_dir, "candidates", paths["log"], empty))


def compact_candidates(spark: SparkSession, state_dir: str, schema) -> int | None:
    """Reduces the candidate log to one winning delivery per signature."""
    empty = batch_candidates(spark.createDataFrame([], schema)).schema
    return compact(
        spark,
        state_dir,
        "candidates",
        state_paths(state_dir)["log"],
        empty,
        lambda rows: first_delivery_per_signature(rows.select(*CANDIDATE_COLUMNS)).select(*CANDIDATE_COLUMNS),

    )


def stream_deliveries(spark: SparkSession, path: str, schema, state_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Streams the Parquet deliveries under ``path`` into the clean swap table."""
    return process_deliveries(spark, stream_source(spark, path, schema, files_per_batch), state_dir)
