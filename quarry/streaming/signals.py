"""Streaming signals: each micro-batch of deliveries refreshes the window of recent clean
swaps, recomputes the active-token mart and emits signals under the cooldown; the
signal history (the stored log plus every signal this stream emitted) is the state.
``as_of`` is the latest delivery time in the batch, so a replay emits the same signals.

The window of the ``n`` most recent clean swaps is kept as state, so a batch costs a
scan of the candidate log for its own signatures, not a re-aggregation of all history:
a batch candidate enters the window only if no earlier delivery of its signature is
logged, and the window is the top ``n`` of (previous window + those candidates).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators import signals as ops
from quarry.operators.swaps import first_delivery_per_signature, recent_swaps
from quarry.session import materialize
from quarry.streaming.common import BATCH, append_batch, read_log, run_available, state_paths
from quarry.streaming.swaps import CANDIDATE_COLUMNS, batch_candidates

OUTBOX_SCHEMA = T.StructType(
    [
        T.StructField("token_address", T.StringType()),
        T.StructField("signal_type", T.StringType()),
        T.StructField("confidence", T.IntegerType()),
        T.StructField("wallet_count", T.LongType()),
        T.StructField("detected_at", T.TimestampType()),
        T.StructField("message", T.StringType()),
    ]
)


def surviving_candidates(candidates: DataFrame, logged: DataFrame) -> DataFrame:
    """Candidates with no earlier delivery of their signature in ``logged``."""
    keys = candidates.select("signature")
    earlier = (
        logged.join(keys, "signature", "left_semi")
        .groupBy("signature")
        .agg(F.min(F.struct("received_at", "raw_id")).alias("_prev"))
    )
    cand = F.struct("received_at", "raw_id")
    return candidates.join(earlier, "signature", "left").filter(F.col("_prev").isNull() | (cand < F.col("_prev"))).drop("_prev")


def process_deliveries(
    spark: SparkSession,
    source: DataFrame,
    dims: dict[str, DataFrame],
    signal_log: DataFrame,
    state_dir: str,
    n: int = 1000,
    name: str = "signals",
) -> DataFrame:
    """Runs the signals stream over everything available; returns the emitted signals."""
    paths = state_paths(state_dir)
    recent_path = paths["history"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        candidates = materialize(batch_candidates(batch))
        count = candidates.count()
        as_of = batch.agg(F.max("received_at")).first()[0]
        logged = read_log(spark, paths["log"], candidates.schema).filter(F.col(BATCH) < batch_id).drop(BATCH)
        fresh = surviving_candidates(candidates, logged)
        # The window as of the previous batch (a replay must not start from its own output).
        window = read_log(spark, recent_path, candidates.schema).filter(F.col(BATCH) < F.lit(batch_id))
        last = window.agg(F.max(BATCH)).first()[0]
        previous = window.filter(F.col(BATCH) == last).drop(BATCH) if last is not None else None
        pool = fresh if previous is None else previous.select(*CANDIDATE_COLUMNS).unionByName(fresh)
        recent = recent_swaps(first_delivery_per_signature(pool).select(*CANDIDATE_COLUMNS), n)
        append_batch(candidates, paths["log"], batch_id)
        append_batch(recent, recent_path, batch_id)
        if as_of is None:
            return
        swaps = read_log(spark, recent_path, candidates.schema).filter(F.col(BATCH) == batch_id).drop(BATCH)
        mart = ops.active_tokens(swaps, **dims, as_of=F.lit(as_of), n=n)
        emitted = read_log(spark, paths["signals"], OUTBOX_SCHEMA).filter(F.col(BATCH) != batch_id)
        history = signal_log.select("token_address", "detected_at").unionByName(emitted.select("token_address", "detected_at"))
        append_batch(ops.emit_signals(mart, history, F.lit(as_of)), paths["signals"], batch_id)

    run_available(spark, source, handle, paths["checkpoint"], name)
    return read_log(spark, paths["signals"], OUTBOX_SCHEMA).drop(BATCH)
