"""Stored-table jobs: a rerun on the same input leaves every table as it was."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from quarry.plans import procurement, responses, runs, swaps
from quarry.sources.stored import StoredTables


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_swap_and_signal_jobs_are_idempotent(spark, sf0001, scratch_dir):
    store = StoredTables(spark, os.path.join(scratch_dir, "store"))
    runs.run_swap_job(spark, sf0001, store)
    first = _rows(store.read("clean_swaps"))
    acks = _rows(store.read("acknowledged"))
    assert first == _rows(swaps.webhook_swaps_job(spark, sf0001))
    assert acks == _rows(swaps.acknowledge_webhooks(spark, sf0001))
    staging = store.read("staging")
    assert staging.filter(F.col("created_at") < F.lit("2024-03-25").cast("timestamp")).count() == 0
    runs.run_swap_job(spark, sf0001, store)
    assert _rows(store.read("clean_swaps")) == first
    assert _rows(store.read("acknowledged")) == acks

    emitted = runs.run_signal_job(spark, sf0001, store).count()
    log_rows = _rows(store.read("signal_log"))
    assert runs.run_signal_job(spark, sf0001, store).count() == 0
    assert _rows(store.read("signal_log")) == log_rows
    assert store.read("outbox").count() == emitted


def test_pnl_and_ranking_jobs(spark, sf0001, scratch_dir):
    store = StoredTables(spark, os.path.join(scratch_dir, "store"))
    pnl = _rows(runs.run_pnl_job(spark, sf0001, store))
    assert store.read("wallet_trades").filter(~F.col("processed_for_pnl")).count() == 0
    assert _rows(runs.run_pnl_job(spark, sf0001, store)) == pnl
    ranked = _rows(runs.run_top_traders_job(store))
    assert _rows(runs.run_top_traders_job(store)) == ranked
    flags = store.read("wallet_pnl").filter("top_trader").select("wallet_address").distinct().count()
    assert flags == len(ranked)
    assert runs.run_watchlist_job(store).filter(~F.col("added_to_webhook")).count() == 0


def test_versions_job_applies_each_snapshot_once(spark, sf001, scratch_dir):
    store = StoredTables(spark, os.path.join(scratch_dir, "store"))
    counts = runs.run_versions_job(spark, sf001, store, "contracts")
    assert counts.get("new", 0) > 0
    history = _rows(store.read("contracts_versions"))
    assert history == _rows(procurement.contract_versions_job(spark, sf001))
    assert runs.run_versions_job(spark, sf001, store, "contracts") == {}
    assert _rows(store.read("contracts_versions")) == history
    gold = runs.run_details_job(spark, sf001, store, "contracts")
    assert _rows(gold.drop("last_refreshed")) == _rows(procurement.contract_details_job(spark, sf001).drop("last_refreshed"))
    assert store.read("contracts_versions").filter("processed").count() > 0


def test_indicator_and_screen_jobs(spark, sf0001, scratch_dir):
    store = StoredTables(spark, os.path.join(scratch_dir, "store"))
    s1 = runs.run_sentiment_job(spark, sf0001, store).first()
    assert runs.run_sentiment_job(spark, sf0001, store).first() == s1
    c1 = _rows(runs.run_derivatives_job(spark, sf0001, store))
    assert _rows(runs.run_derivatives_job(spark, sf0001, store)) == c1
    tracked = runs.run_token_screen_job(spark, sf0001, store).count()
    snaps = store.read("token_snapshots")
    assert snaps.filter("tracked").count() >= tracked
    runs.run_swap_job(spark, sf0001, store)
    out = runs.run_sheet_exports(spark, sf0001, store, os.path.join(scratch_dir, "sheets"))
    assert len(out) == 5
    swaps_csv = spark.read.option("header", True).csv(out[0])
    assert swaps_csv.columns == store.read("clean_swaps").columns
    assert swaps_csv.count() == min(1000, store.read("clean_swaps").count())


def test_ingest_jobs_read_every_response_once(spark, sf0001, scratch_dir):
    store = StoredTables(spark, os.path.join(scratch_dir, "store"))
    assert runs.run_holder_job(spark, sf0001, store).filter("fetched_txns is null").count() > 0
    assert runs.run_holder_job(spark, sf0001, store).count() == 0
    report = runs.run_token_list_job(spark, sf0001, store)
    listed = responses.token_list_job(spark, sf0001)
    assert report["accepted"] + report["quarantined"] == listed.count()
    assert store.read("token_quarantine").count() == listed.filter("size(violations) > 0").count() == report["quarantined"]
    assert set(runs.run_token_list_job(spark, sf0001, store).values()) == {0}
    assert store.read("token_snapshots").count() == report["accepted"]

    runs.run_token_dimensions_job(spark, sf0001, store)
    before = {name: _rows(store.read(name)) for name in ("token_profiles", "token_origins", "token_security")}
    assert runs.run_token_dimensions_job(spark, sf0001, store)["metadata"]["updated"] > 0
    assert {name: _rows(store.read(name)) for name in before} == before


def test_trade_history_job_adds_only_unseen_trades(spark, sf0001, scratch_dir):
    store = StoredTables(spark, os.path.join(scratch_dir, "store"))
    added = runs.run_trade_history_job(spark, sf0001, store)
    assert _rows(added.select(*responses.TRADE_KEY)) == _rows(responses.trade_history_job(spark, sf0001).select(*responses.TRADE_KEY))
    assert added.count() > 0 and added.filter("processing_status <> 'pending'").count() == 0
    left = store.read("token_holders").filter("fetched_txns is null").select("wallet_address")
    assert left.join(responses.answered_wallets(spark, sf0001), "wallet_address").count() == 0
    assert store.read("token_holders").count() == spark.read.parquet(f"{sf0001}/token_holders.parquet").count()
    assert runs.run_trade_history_job(spark, sf0001, store).count() == 0


def test_only_changed_partitions_are_written(spark, scratch_dir):
    store = StoredTables(spark, scratch_dir)

    def files():
        return set(glob.glob(os.path.join(store.path("items"), "part=*", "*.parquet")))

    rows = spark.createDataFrame([(i, "old", None) for i in range(200)], "id long, name string, note string")
    store.upsert("items", rows, ["id"])
    first = files()
    store.upsert("items", rows, ["id"])
    assert files() == first
    store.upsert("items", spark.createDataFrame([(7, None, "new"), (900, "added", None)], rows.schema), ["id"])
    assert 1 <= len(first - files()) <= 2
    assert store.insert_new("items", rows, ["id"], [F.col("name")]).count() == 0
    got = {r.id: (r.name, r.note) for r in store.read("items").collect()}
    assert got == {i: ("old", None) for i in range(200)} | {7: (None, "new"), 900: ("added", None)}
    assert store.read("missing") is None


def test_procurement_exports_hold_all_records(spark, sf0001, scratch_dir):
    store = StoredTables(spark, os.path.join(scratch_dir, "store"))
    for listing in ("contracts", "solicitations"):
        runs.run_versions_job(spark, sf0001, store, listing)
        runs.run_details_job(spark, sf0001, store, listing)
    out = runs.run_procurement_exports(store, os.path.join(scratch_dir, "sheets"))
    exported = procurement.procurement_exports_job(spark, sf0001)
    for path, listing in zip(out, ("contracts", "solicitations"), strict=True):
        sheet = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(path)
        assert sheet.count() == exported.filter(F.col("extract") == listing).count() > 0
