"""Streaming versioning of listing snapshots into an append-only history.

Per micro-batch: snapshots already consumed are skipped (a replay applies nothing
twice); the batch's listing records, in (timestamp, id) order, are compared with the
latest stored version of each key; new and changed records are appended as versions;
the batch's snapshot ids are recorded as consumed, whether or not they yielded rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators import procurement as ops
from quarry.operators.keys import first_by
from quarry.sources.html import parse_pages
from quarry.streaming.common import BATCH, append_batch, read_log, run_available, state_paths

HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("business_key", T.StringType()),
        T.StructField("listing", T.StringType()),
        T.StructField("source_bronze_id", T.LongType()),
        T.StructField("source_timestamp", T.TimestampType()),
        T.StructField("fields", T.ArrayType(T.StringType())),
        T.StructField("change", T.StringType()),
    ]
)
CONSUMED_SCHEMA = T.StructType([T.StructField("id", T.LongType())])
KINDS = {
    "contracts": (ops.CONTRACT_HEADERS, "contract_code", "Contract Title", ops.CONTRACT_FIELDS),
    "solicitations": (ops.SOLICITATION_HEADERS, "solicitation_id", "Title", ops.SOLICITATION_FIELDS),
}


def batch_versions(snapshots: DataFrame, history: DataFrame, origin: str) -> DataFrame:
    """Versions that one batch of snapshots appends to ``history``."""
    keys = ["id", "timestamp", "listing"]
    pages = parse_pages(snapshots.select(*keys, F.col("value.raw_html").alias("html")), "html", keys, ("tables",))
    rows = ops.table_rows(pages, keys)
    latest = first_by(
        history, ["listing", "business_key"], [F.col("source_timestamp").desc(), F.col("source_bronze_id").desc()]
    )
    out = None
    for listing, (headers, key, title, fields) in KINDS.items():
        records = ops.listing_records(rows.filter(F.col("listing") == listing), headers, key, title, origin, keys)
        batch = records.select(
            F.col(key).alias("business_key"),
            F.lit(listing).alias("listing"),
            F.col("id").alias("source_bronze_id"),
            F.col("timestamp").alias("source_timestamp"),
            F.array(*[F.col(f) for f in fields]).alias("fields"),
            F.lit(False).alias("_prior"),
        )
        prior = latest.filter(F.col("listing") == listing).select(
            "business_key", "listing", "source_bronze_id", "source_timestamp", "fields", F.lit(True).alias("_prior")
        )
        both = prior.unionByName(batch)
        # Prior versions sort first, so each key's first batch record compares with the
        # key's latest stored version.
        cols = {f: F.col("fields")[i] for i, f in enumerate(fields)}
        judged = ops.version_changes(
            both.withColumns(cols), "business_key", fields, [F.col("_prior").desc(), "source_timestamp", "source_bronze_id"]
        )
        kept = judged.filter(~F.col("_prior") & (F.col("change") != "skipped")).select(*HISTORY_SCHEMA.fieldNames())
        out = kept if out is None else out.unionByName(kept)
    return out


def process_snapshots(spark: SparkSession, source: DataFrame, state_dir: str, origin: str, name: str = "versions") -> DataFrame:
    """Runs the stream over everything available; returns the whole history."""
    paths = state_paths(state_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Only earlier batches count: a replay of this batch must redo its own work, not
        # treat its partly written output as already applied.
        apply_batch(spark, batch, state_dir, origin, batch_id)

    run_available(spark, source, handle, paths["checkpoint"], name)
    return read_log(spark, paths["history"], HISTORY_SCHEMA).drop(BATCH)


def apply_batch(spark: SparkSession, snapshots: DataFrame, state_dir: str, origin: str, batch_id: int) -> None:
    """Applies one batch of snapshots as the stream would (also used to replay a batch)."""
    paths = state_paths(state_dir)
    earlier = F.col(BATCH) < F.lit(batch_id)
    consumed = read_log(spark, paths["consumed"], CONSUMED_SCHEMA).filter(earlier).select("id")
    fresh = snapshots.join(consumed, "id", "left_anti")
    history = read_log(spark, paths["history"], HISTORY_SCHEMA).filter(earlier).drop(BATCH)
    append_batch(batch_versions(fresh, history, origin), paths["history"], batch_id)
    append_batch(fresh.select("id"), paths["consumed"], batch_id)
