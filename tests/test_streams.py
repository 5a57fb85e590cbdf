"""Streams equal their batch jobs under any split into micro-batches and a restart."""

from __future__ import annotations

import glob
import os
import shutil

from pyspark.sql import functions as F

from quarry.plans import pnl, procurement, swaps
from quarry.streaming import pnl as pnl_stream
from quarry.streaming import swaps as swap_stream
from quarry.streaming import versions as version_stream
from quarry.streaming.common import stream_source


def _split(df, key, parts, folder):
    """Writes ``df`` as ``parts`` files, part i holding rows with key mod parts == i."""
    staged = os.path.join(folder, "staged")
    for i in range(parts):
        df.filter(F.pmod(F.col(key), F.lit(parts)) == i).coalesce(1).write.parquet(os.path.join(staged, str(i)))
    files = sorted(glob.glob(os.path.join(staged, "*", "*.parquet")))
    return files


def _land(files, folder):
    """Copies files into the landing folder, each with a later modification time than
    the last: the file source orders new files by that time."""
    os.makedirs(folder, exist_ok=True)
    for f in files:
        n = len(os.listdir(folder))
        target = os.path.join(folder, f"{n:05d}.parquet")
        shutil.copy(f, target)
        os.utime(target, (1_700_000_000 + n, 1_700_000_000 + n))


def test_swap_stream_equals_batch_with_restart(spark, sf001, scratch_dir):
    src = spark.read.parquet(os.path.join(sf001, "hook_deliveries.parquet"))
    files = _split(src, "id", 5, scratch_dir)
    landing = os.path.join(scratch_dir, "landing")
    state = os.path.join(scratch_dir, "state")
    _land(files[:2], landing)
    swap_stream.process_deliveries(spark, stream_source(spark, landing, src.schema, 1), state)
    _land(files[2:], landing)
    # a redelivered file: the same rows again must not change the table
    _land(files[:1], landing)
    out = swap_stream.process_deliveries(spark, stream_source(spark, landing, src.schema, 1), state)
    expected = swaps.webhook_swaps_job(spark, sf001)
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, expected.collect()))


def test_version_stream_equals_batch(spark, sf001, scratch_dir):
    src = spark.read.parquet(os.path.join(sf001, "listing_snapshots.parquet"))
    ordered = src.orderBy("timestamp", "id").collect()
    landing = os.path.join(scratch_dir, "landing")
    state = os.path.join(scratch_dir, "state")
    for i, row in enumerate(ordered):
        spark.createDataFrame([row], src.schema).coalesce(1).write.parquet(os.path.join(scratch_dir, "one", str(i)))
    files = [glob.glob(os.path.join(scratch_dir, "one", str(i), "*.parquet"))[0] for i in range(len(ordered))]
    _land(files, landing)
    _land(files[:1], landing)  # a snapshot delivered twice is applied once
    hist = version_stream.process_snapshots(
        spark, stream_source(spark, landing, src.schema, 1), state, procurement.ORIGIN
    ).select("business_key", "listing", "source_bronze_id", "change")
    contracts = procurement.contract_versions_job(spark, sf001).selectExpr(
        "contract_code as business_key", "'contracts' as listing", "source_bronze_id", "change"
    )
    sols = procurement.solicitation_versions_job(spark, sf001).selectExpr(
        "solicitation_id as business_key", "'solicitations' as listing", "source_bronze_id", "change"
    )
    assert sorted(map(tuple, hist.collect())) == sorted(map(tuple, contracts.unionByName(sols).collect()))


def test_pnl_stream_equals_batch(spark, sf001, scratch_dir):
    src = spark.read.parquet(os.path.join(sf001, "wallet_trades.parquet"))
    # late rows: the split is by hash, so old trades keep arriving in later batches
    keyed = src.withColumn("_k", F.abs(F.hash("transaction_hash")))
    files = _split(keyed.drop("_k").withColumn("_k", F.abs(F.hash("transaction_hash"))), "_k", 3, scratch_dir)
    landing = os.path.join(scratch_dir, "landing")
    _land(files, landing)
    schema = spark.read.parquet(landing).schema
    rows = pnl_stream.process_trades(
        spark, stream_source(spark, landing, schema, 1), os.path.join(scratch_dir, "state"), "2024-04-01 00:00:00"
    ).collect()
    batch = pnl.wallet_pnl_job(spark, sf001).collect()
    got = {(r.wallet_address, r.token_address, r.time_period): r for r in rows}
    want = {(r.wallet_address, r.token_address, r.time_period): r for r in batch}
    assert set(got) == set(want)
    for k, r in want.items():
        assert abs(got[k].realized_pnl - r.realized_pnl) < 1e-6
        assert got[k].trade_count == r.trade_count


def test_signal_stream_window_equals_batch_mart(spark, sf001, scratch_dir):
    """After every batch the kept window equals the n most recent clean swaps of all
    deliveries so far; at the end it is the batch job's window."""
    from quarry.operators.swaps import recent_swaps
    from quarry.plans.signals import _dimensions
    from quarry.streaming import signals as signal_stream

    src = spark.read.parquet(os.path.join(sf001, "hook_deliveries.parquet"))
    files = _split(src, "id", 4, scratch_dir)
    landing = os.path.join(scratch_dir, "landing")
    _land(files, landing)
    state = os.path.join(scratch_dir, "state")
    log = spark.read.parquet(os.path.join(sf001, "signal_log.parquet")).select("token_address", "detected_at")
    signal_stream.process_deliveries(spark, stream_source(spark, landing, src.schema, 1), _dimensions(spark, sf001), log, state, n=200)
    window = spark.read.parquet(os.path.join(state, "history"))
    last = window.agg(F.max("batch_id")).first()[0]
    got = window.filter(F.col("batch_id") == last).select("signature", "raw_id").collect()
    want = recent_swaps(swaps.webhook_swaps_job(spark, sf001), 200).select("signature", "raw_id").collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, want))


def test_compacted_streams_equal_batch(spark, sf001, scratch_dir):
    """Compacting between runs changes nothing: later batches merge into the compacted
    state exactly as into the full logs."""
    hooks = spark.read.parquet(os.path.join(sf001, "hook_deliveries.parquet"))
    files = _split(hooks, "id", 4, os.path.join(scratch_dir, "h"))
    landing = os.path.join(scratch_dir, "hooks")
    state = os.path.join(scratch_dir, "swap_state")
    _land(files[:2], landing)
    swap_stream.process_deliveries(spark, stream_source(spark, landing, hooks.schema, 1), state)
    swap_stream.compact_candidates(spark, state, hooks.schema)
    _land(files[2:], landing)
    out = swap_stream.process_deliveries(spark, stream_source(spark, landing, hooks.schema, 1), state)
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, swaps.webhook_swaps_job(spark, sf001).collect()))

    trades = spark.read.parquet(os.path.join(sf001, "wallet_trades.parquet"))
    keyed = trades.withColumn("_k", F.abs(F.hash("transaction_hash")))
    files = _split(keyed, "_k", 3, os.path.join(scratch_dir, "t"))
    landing = os.path.join(scratch_dir, "trades")
    state = os.path.join(scratch_dir, "pnl_state")
    _land(files[:1], landing)
    schema = spark.read.parquet(landing).schema
    pnl_stream.process_trades(spark, stream_source(spark, landing, schema, 1), state, "2024-04-01 00:00:00")
    pnl_stream.compact_state(spark, state)
    _land(files[1:], landing)
    rows = pnl_stream.process_trades(spark, stream_source(spark, landing, schema, 1), state, "2024-04-01 00:00:00").collect()
    want = {(r.wallet_address, r.token_address, r.time_period): r for r in pnl.wallet_pnl_job(spark, sf001).collect()}
    got = {(r.wallet_address, r.token_address, r.time_period): r for r in rows}
    assert set(got) == set(want)
    for k, r in want.items():
        assert abs(got[k].realized_pnl - r.realized_pnl) < 1e-6 and got[k].trade_count == r.trade_count


def test_version_batch_replay_is_idempotent(spark, sf001, scratch_dir):
    """A batch applied again (as after a failure once its output was partly written)
    gives the same history, not an emptied one."""
    src = spark.read.parquet(os.path.join(sf001, "listing_snapshots.parquet")).orderBy("timestamp", "id")
    rows = src.collect()
    state = os.path.join(scratch_dir, "state")
    for i, row in enumerate(rows):
        version_stream.apply_batch(spark, spark.createDataFrame([row], src.schema), state, procurement.ORIGIN, i)
    first = sorted(map(tuple, spark.read.parquet(os.path.join(state, "history")).collect()), key=repr)
    version_stream.apply_batch(spark, spark.createDataFrame([rows[-1]], src.schema), state, procurement.ORIGIN, len(rows) - 1)
    again = sorted(map(tuple, spark.read.parquet(os.path.join(state, "history")).collect()), key=repr)
    assert again == first and len(first) > 0
