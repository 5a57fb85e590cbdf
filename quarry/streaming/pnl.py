"""Streaming wallet PnL: wallets with new trades are recomputed from their whole history.

Each micro-batch appends its trade rows to a trade log, then recomputes every wallet
that got a trade in the batch from all its logged trades, so a late trade (old
timestamp, new arrival) lands in the right place of the FIFO order. The PnL table is,
per wallet, the rows of its latest recomputation; other wallets keep their rows.
:func:`compact_state` reduces both logs so that later batches and reads skip the old
batch partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import pnl as ops
from quarry.operators.keys import first_by
from quarry.plans.pnl import pnl_rows
from quarry.session import materialize
from quarry.streaming.common import BATCH, append_batch, compact, current_rows, run_available, state_paths

TRADES = "trades"
PNL = "pnl"
TRADE_KEY = ["wallet_address", "token_address", "transaction_hash"]
COLUMNS = [*ops.TRADE_COLUMNS, "processed_at"]


def latest_rows(log: DataFrame) -> DataFrame:
    """Per wallet, the rows of its latest recomputation. The latest batch per wallet is
    an aggregate (combined on the map side), joined back on (wallet, batch): a wallet
    recomputed in many batches never lands whole in one task."""
    last = log.groupBy("wallet_address").agg(F.max(BATCH).alias(BATCH))
    return log.join(last, ["wallet_address", BATCH], "left_semi").drop(BATCH)


def pnl_table(spark: SparkSession, state_dir: str) -> DataFrame:
    """The PnL table the stream maintains."""
    path = state_paths(state_dir)["log"]
    schema = spark.read.parquet(path).drop(BATCH).schema
    return latest_rows(current_rows(spark, state_dir, PNL, path, schema))


def process_trades(spark: SparkSession, source: DataFrame, state_dir: str, as_of: str, name: str = "wallet_pnl") -> DataFrame:
    """Runs the PnL stream over everything available; returns the PnL table."""
    paths = state_paths(state_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch.select(*COLUMNS), paths["trades"], batch_id)
        logged = current_rows(spark, state_dir, TRADES, paths["trades"], batch.select(*COLUMNS).schema)
        # The changed wallets' whole history: the batch itself, and what was logged of them before.
        new = logged.filter((F.col(BATCH) == batch_id) & F.col("wallet_address").isNotNull())
        before = logged.filter(F.col(BATCH) != batch_id)
        if not before.isEmpty():
            before = materialize(before.join(new.select("wallet_address").distinct(), "wallet_address", "left_semi"))
            new = new.unionByName(before)
        append_batch(pnl_rows(spark, new.drop(BATCH), as_of, copies=True), paths["log"], batch_id)

    run_available(spark, source, handle, paths["checkpoint"], name)
    return pnl_table(spark, state_dir)


def compact_state(spark: SparkSession, state_dir: str) -> None:
    """Reduces the trade log to one row per trade key (the first stored) and the PnL log
    to each wallet's latest recomputation."""
    paths = state_paths(state_dir)
    trades_schema = spark.read.parquet(paths["trades"]).drop(BATCH).schema
    compact(
        spark,
        state_dir,
        TRADES,
        paths["trades"],
        trades_schema,
        lambda rows: first_by(
            rows.drop(BATCH), TRADE_KEY, [F.col("created_at").asc_nulls_last(), F.col("processed_at").asc_nulls_last()]
        ),
    )
    pnl_schema = spark.read.parquet(paths["log"]).drop(BATCH).schema
    compact(spark, state_dir, PNL, paths["log"], pnl_schema, latest_rows)
