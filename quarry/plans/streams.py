"""Streaming jobs over landed tables: each runs its stream over everything available,
with progress and state in a fresh folder under the session's checkpoint directory,
and returns the table the stream maintains."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from quarry.plans import pnl as pnl_sql
from quarry.plans import swaps as swaps_sql
from quarry.plans.common import AS_OF, load
from quarry.plans.procurement import ORIGIN
from quarry.plans.signals import _dimensions
from quarry.session import prepare, scratch_path
from quarry.sources.tables import is_folder, table_path
from quarry.streaming import pnl as pnl_stream
from quarry.streaming import signals as signal_stream
from quarry.streaming import swaps as swap_stream
from quarry.streaming import versions as version_stream
from quarry.streaming.common import stream_source


def _source(spark: SparkSession, root: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    prepare(spark)
    path = table_path(root, name)
    schema = spark.read.parquet(path).schema
    if is_folder(spark, path):
        return stream_source(spark, path, schema, files_per_batch)
    return stream_source(spark, root, schema, files_per_batch, file_glob=os.path.basename(path))


def stream_swaps(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries read as a stream into the clean swap table."""
    return swap_stream.process_deliveries(spark, _source(spark, root, "hook_deliveries"), scratch_path(spark, "stream_swaps"))


def stream_versions(spark: SparkSession, root: str, origin: str = ORIGIN) -> DataFrame:
    """Listing snapshots read as a stream into the version history."""
    history = version_stream.process_snapshots(
        spark, _source(spark, root, "listing_snapshots"), scratch_path(spark, "stream_versions"), origin
    )
    return history.select("business_key", "listing", "source_bronze_id", "change")


def stream_wallet_pnl(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Wallet trades read as a stream into the PnL table."""
    rows = pnl_stream.process_trades(spark, _source(spark, root, "wallet_trades"), scratch_path(spark, "stream_pnl"), as_of)
    return rows.select(
        "wallet_address", "token_address", "time_period", "realized_pnl", "unrealized_pnl", "total_pnl", "win_rate", "trade_count"
    )


def stream_signals(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries read as a stream into signals emitted under the cooldown."""
    signal_log = load(spark, root, "signal_log", ["token_address", "detected_at"])
    return signal_stream.process_deliveries(
        spark, _source(spark, root, "hook_deliveries"), _dimensions(spark, root), signal_log, scratch_path(spark, "stream_signals")
    )


# DuckDB statements: after all input is consumed, a stream's table equals its batch job.

STREAM_SWAPS_SQL = swaps_sql.WEBHOOK_SWAPS_JOB_SQL

STREAM_WALLET_PNL_SQL = f"""
SELECT wallet_address, token_address, time_period, realized_pnl, unrealized_pnl, total_pnl, win_rate, trade_count
FROM ({pnl_sql.WALLET_PNL_JOB_SQL})
"""
