"""Jobs that update stored tables with the same operators as the report queries. Rerunning a
job on the same input leaves every table as it was: each step is an upsert, an insert of
unseen keys, an append of unread input or a replacement."""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quarry.functions.time import instant
from quarry.operators import holders as holder_ops
from quarry.operators import indicators as ind
from quarry.operators import pnl as pnl_ops
from quarry.operators import procurement as proc_ops
from quarry.operators import screening
from quarry.operators import signals as sig
from quarry.operators.export import extract, render_cells
from quarry.operators.keys import first_by
from quarry.operators.quality import violations
from quarry.operators.ranking import pnl_invariant_violations, rank_traders
from quarry.operators.swaps import acknowledge, first_delivery_per_signature
from quarry.operators.tables import expire, mark_rows, replace_slice, upsert
from quarry.plans import indicators, procurement, responses, swaps
from quarry.plans.common import AS_OF, load
from quarry.plans.pnl import pnl_rows
from quarry.plans.quality import trade_rules
from quarry.plans.signals import _dimensions
from quarry.session import materialize
from quarry.sources import vendor, webhooks
from quarry.sources.html import parse_pages
from quarry.sources.stored import StoredTables

log = logging.getLogger(__name__)


def run_swap_job(spark: SparkSession, root: str, store: StoredTables, as_of: str = AS_OF, retention_days: int = 7) -> dict:
    """Deliveries -> staging (upsert by raw id) -> clean swaps (insert unseen signatures,
    schema checked) -> acknowledgements -> staging retention."""
    hooks = swaps.deliveries(spark, root)
    staged_now = webhooks.stage_webhooks(hooks, only_unprocessed=False)
    staging = materialize(upsert(store.read("staging"), staged_now, ["raw_id"]))

    extracted = webhooks.extract_swaps(staging.withColumnRenamed("created_at", "received_at"), keep=("received_at",))
    winners = first_delivery_per_signature(extracted).select(*webhooks.SWAP_COLUMNS)
    store.insert_new("clean_swaps", winners, ["signature"], [F.col("signature")])
    clean = store.read("clean_swaps", winners)

    acks = acknowledge(hooks, staging.select(F.col("raw_id").alias("id")), clean.select(F.col("raw_id").alias("id")), as_of)
    store.upsert("acknowledged", acks, ["id"])
    store.replace("staging", expire(staging, "created_at", as_of, retention_days))
    return {"clean_swaps": clean.count(), "acknowledged": store.read("acknowledged", acks).count()}


def run_signal_job(spark: SparkSession, root: str, store: StoredTables, as_of: str = AS_OF) -> DataFrame:
    """Mart replaced whole; signals under the cooldown appended to the signal log and
    their messages to the outbox."""
    clean = store.read("clean_swaps")
    store.replace("active_tokens", sig.active_tokens(clean, **_dimensions(spark, root), as_of=as_of))
    mart = store.read("active_tokens")
    columns = ["token_address", "detected_at", "signal_type", "confidence"]
    if store.read("signal_log") is None:
        store.append("signal_log", load(spark, root, "signal_log", columns))
    history = store.read("signal_log")
    already = history.filter(F.col("detected_at") == instant(as_of)).select("token_address")
    emitted = materialize(sig.emit_signals(mart, history, as_of).join(already, "token_address", "left_anti"))
    store.append("signal_log", emitted.select(*columns))
    store.append("outbox", emitted.select("token_address", "detected_at", "message"))
    return emitted


def run_pnl_job(spark: SparkSession, root: str, store: StoredTables, as_of: str = AS_OF) -> DataFrame:
    """Unseen trades inserted; PnL of every wallet with unprocessed trades recomputed
    from its whole history and upserted; used trades marked; invariant checked."""
    landed = load(spark, root, "wallet_trades")
    keys = ["wallet_address", "token_address", "transaction_hash"]
    store.insert_new("wallet_trades", landed, keys, [F.col("created_at").asc_nulls_last(), F.col("processed_at").asc_nulls_last()])
    trades = store.read("wallet_trades", landed)
    due = materialize(trades.filter(~F.coalesce(F.col("processed_for_pnl"), F.lit(False))).select("wallet_address").distinct())
    history = materialize(pnl_ops.dedupe_trades(trades.join(due, "wallet_address", "left_semi")))
    rows = materialize(pnl_rows(spark, history, as_of))
    bad = pnl_invariant_violations(rows)
    if bad.limit(1).count() > 0:
        raise ValueError("PnL rows break total = realized + unrealized")
    store.upsert("wallet_pnl", rows, ["wallet_address", "token_address", "time_period"])
    done = {"processed_for_pnl": F.lit(True), "processed_at": instant(as_of), "processing_status": F.lit("completed")}
    store.update("wallet_trades", lambda table: mark_rows(table, due, ["wallet_address"], done))
    return store.read("wallet_pnl", rows)


def run_top_traders_job(store: StoredTables, as_of: str = AS_OF, limit: int = 100) -> DataFrame:
    """The period's ranking replaced; ranked wallets flagged, all others unflagged."""
    pnl = store.read("wallet_pnl")
    ranked = rank_traders(
        pnl.filter((F.col("token_address") == pnl_ops.ALL_TOKENS) & (F.col("time_period") == "all")), as_of, limit=limit
    )
    store.replace("top_traders", replace_slice(store.read("top_traders"), ranked, F.col("time_period") == "all"))
    ranked = store.read("top_traders")
    flags = {"top_trader": F.lit(True)}, {"top_trader": F.lit(False)}
    store.update("wallet_pnl", lambda table: mark_rows(table, ranked, ["wallet_address"], *flags))
    return ranked


def run_watchlist_job(store: StoredTables, as_of: str = AS_OF, limit: int = 1000) -> DataFrame:
    """Profitable, active wallets listed and their added-to-webhook flag persisted."""
    now = instant(as_of)
    pnl = store.read("wallet_pnl").withColumn("created_at", now)
    since = F.date_sub(F.to_date(now), 30).cast("timestamp")
    listed = (
        pnl.filter(
            (F.col("created_at") >= since)
            & (F.col("total_pnl") > 0)
            & (F.col("trade_frequency_daily") > 0.25)
            & (F.col("trade_frequency_daily") < 10)
            & (F.col("win_rate") > 0.5)
        )
        .groupBy("wallet_address")
        .agg(F.max("created_at").alias("_at"))
        .orderBy(F.col("_at").desc(), "wallet_address")
        .limit(limit)
        .select("wallet_address", F.lit(True).alias("added_to_webhook"), now.alias("added_at"))
    )
    store.upsert("watchlist", listed, ["wallet_address"])
    return store.read("watchlist", listed)


def run_token_screen_job(spark: SparkSession, root: str, store: StoredTables, as_of: str = AS_OF) -> DataFrame:
    """Candidates screened, admitted rows appended to the tracked tokens, every
    candidate row marked processed (tracked only if admitted)."""
    if store.read("token_snapshots") is None:
        store.append("token_snapshots", load(spark, root, "token_snapshots"), "token_address")
    snaps = store.read("token_snapshots")
    candidates = materialize(screening.momentum_candidates(snaps, store.read("tracked_tokens"), as_of))
    now = instant(as_of)
    admitted = materialize(screening.track_tokens(candidates).withColumn("created_at", now))
    store.append("tracked_tokens", admitted)
    keys = ["token_address", "created_at"]
    done = {"processed_at": now, "updated_at": now, "processing_status": F.lit("completed")}
    admitted_keys = admitted.select("token_address", F.col("snapshot_created_at").alias("created_at"))
    store.update(
        "token_snapshots",
        lambda table: mark_rows(mark_rows(table, candidates, keys, done), admitted_keys, keys, {"tracked": F.lit(True)}),
    )
    return store.read("tracked_tokens")


def run_sentiment_job(spark: SparkSession, root: str, store: StoredTables) -> DataFrame:
    """Unseen days inserted; a summary of the stored series logged and returned."""
    points = ind.first_point_per_day(ind.classify_sentiment(indicators.sentiment_series(spark, root)))
    points = points.select("timestamp", "value", "classification", "api_url")
    store.insert_new("fear_greed", points, ["timestamp"], [F.col("timestamp")])
    summary = ind.sentiment_summary(store.read("fear_greed", points))
    log.info("sentiment series: %s", summary.first())
    return summary


def run_derivatives_job(spark: SparkSession, root: str, store: StoredTables) -> DataFrame:
    """Unseen (timestamp, exchange) rows inserted; funding warnings logged; coverage
    of the stored table returned."""
    valid = ind.validate_derivatives(indicators.align_derivatives(spark, root, stored=False))
    warned = valid.filter("funding_warning").count()
    if warned:
        log.warning("%d aligned rows have funding beyond the limit", warned)
    rows = first_by(valid, ["timestamp", "exchange"], [F.col("run_id")]).select("timestamp", "exchange", *ind.METRICS)
    store.insert_new("derivatives", rows, ["timestamp", "exchange"], [F.col("timestamp")])
    return ind.metric_coverage(store.read("derivatives", rows))


def run_versions_job(spark: SparkSession, root: str, store: StoredTables, listing: str) -> dict:
    """Unconsumed snapshots applied in time order: versions appended, snapshot ids
    recorded as consumed, counts of new, updated and skipped rows reported."""
    kind = procurement.KINDS[listing]
    consumed = store.read(f"{listing}_consumed")
    snaps = load(spark, root, "listing_snapshots").filter(F.col("listing") == listing)
    if consumed is not None:
        snaps = snaps.join(consumed, "id", "left_anti")
    keys = ["id", "timestamp", "listing"]
    pages = parse_pages(snaps.select(*keys, F.col("value.raw_html").alias("html")), "html", keys, ("tables",))
    records = proc_ops.listing_records(proc_ops.table_rows(pages, keys), kind["headers"], kind["key"], kind["title"], procurement.ORIGIN, keys)
    history = store.read(f"{listing}_versions")
    prior = None
    if history is not None:
        latest = first_by(history, [kind["key"]], [F.col("source_timestamp").desc(), F.col("source_bronze_id").desc()])
        prior = latest.select(kind["key"], F.col("source_bronze_id").alias("id"), F.col("source_timestamp").alias("timestamp"), *kind["fields"])
    batch = records.select(kind["key"], "id", "timestamp", *kind["fields"]).withColumn("_prior", F.lit(False))
    both = batch if prior is None else prior.withColumn("_prior", F.lit(True)).unionByName(batch)
    judged = proc_ops.version_changes(both, kind["key"], kind["fields"], [F.col("_prior").desc(), "timestamp", "id"]).filter(~F.col("_prior"))
    judged = materialize(judged)
    counts = {r["change"]: r["count"] for r in judged.groupBy("change").count().collect()}
    appended = judged.filter(F.col("change") != "skipped").select(
        kind["key"], F.col("id").alias("source_bronze_id"), F.col("timestamp").alias("source_timestamp"), *kind["fields"], "change", F.lit(False).alias("processed")
    )
    store.append(f"{listing}_versions", appended, kind["key"])
    store.append(f"{listing}_consumed", snaps.select("id"))
    log.info("%s versions: %s", listing, counts)
    return counts


def run_details_job(spark: SparkSession, root: str, store: StoredTables, listing: str, as_of: str = AS_OF) -> DataFrame:
    """Records of due contracts or solicitations upserted (NULL overwrites) from their newest
    pages; the source versions marked processed."""
    key = procurement.KINDS[listing]["key"]
    record_id = "contract_id" if listing == "contracts" else key
    versions, gold = store.read(f"{listing}_versions"), store.read(f"{listing}_gold")
    fresh = None if gold is None else gold.select(F.col(record_id).alias("business_key"), "last_refreshed")
    queue = proc_ops.detail_queue(versions, key, fresh, as_of, None)
    due = materialize(queue.select(F.col(key).alias("business_key"), key, "source_bronze_id", "detail_url"))
    records = procurement.RECORDS[listing](procurement.newest_pages(spark, root, listing, due), as_of)
    store.upsert(f"{listing}_gold", records, [record_id])
    done = {"processed": F.lit(True)}
    store.update(f"{listing}_versions", lambda table: mark_rows(table, due, [key, "source_bronze_id"], done))
    return store.read(f"{listing}_gold", records)


def run_procurement_exports(store: StoredTables, out_dir: str) -> list[str]:
    """One header-plus-rows CSV extract of all stored contracts, and one of all solicitations,
    each a folder of files in row order."""
    written = []
    for listing, record_id in (("contracts", "contract_id"), ("solicitations", "solicitation_id")):
        records = store.read(f"{listing}_gold")
        if records is None:
            continue
        cells = render_cells(records).repartitionByRange(record_id).sortWithinPartitions(record_id)
        path = os.path.join(out_dir, listing)
        cells.write.mode("overwrite").option("header", True).option("escape", '"').csv(path)
        written.append(path)
    return written


def run_holder_job(spark: SparkSession, root: str, store: StoredTables) -> DataFrame:
    """Each token's newest complete holder list stored, unless it is already, and the time of
    the list noted as the token's refresh time. Returns the rows added."""
    newest = materialize(holder_ops.newest_holders(responses.holder_pages(spark, root)).drop("supply"))
    keys = ["token_address", "wallet_address", "created_at"]
    added = store.insert_new("token_holders", newest, keys, [F.col("wallet_address")])
    lists = newest.groupBy("token_address").agg(F.max("created_at").alias("latest_whales"))
    store.upsert("holder_refreshes", lists, ["token_address"])
    return added


def run_token_list_job(spark: SparkSession, root: str, store: StoredTables) -> dict:
    """Unread token list pages split into pending snapshot rows and quarantined ones, both
    appended. Returns how many items there were of each kind, those without an address too."""
    pages = load(spark, root, "vendor_responses").filter(F.col("endpoint") == "token_list")
    read = store.read("token_list_read", pages.select("response_id"))
    pages = materialize(pages.join(read, "response_id", "left_anti"))
    counts = Observation("token list")
    judged = materialize(vendor.judged_tokens(pages, counts))
    fits = F.size("violations") == 0
    store.append("token_quarantine", judged.filter(~fits))
    accepted = vendor.pending(judged.filter(fits).drop("response_id", "position", "violations"))
    store.append("token_snapshots", accepted, "token_address")
    store.append("token_list_read", pages.select("response_id"))
    accepted_count = judged.filter(fits).count()
    seen = counts.get
    report = {"accepted": accepted_count, "quarantined": seen["items"] - seen["dropped"] - accepted_count, "dropped": seen["dropped"]}
    log.info("token list items: %s", report)
    return report


def run_token_dimensions_job(spark: SparkSession, root: str, store: StoredTables, as_of: str = AS_OF) -> dict:
    """Metadata, creation and security tables updated from each token's latest response.
    Returns the number of tokens with and of requests without a usable response."""
    profiles, origins, security = responses.current_dimensions(spark, root, as_of)
    store.upsert("token_profiles", profiles, ["token_address"])
    store.upsert("token_origins", origins, ["token_address"])
    store.upsert("token_security", security, ["token_address"])
    report = responses.dimension_outcomes(spark, root).collect()
    found = {r.endpoint: {"updated": r.updated, "failed": r.failed} for r in report}
    log.info("token dimensions: %s", found)
    return found


def run_trade_history_job(spark: SparkSession, root: str, store: StoredTables, as_of: str = AS_OF) -> DataFrame:
    """Unseen trades of holders whose trades were never fetched stored as pending, and these
    holders marked. Only the wallets' own partitions are searched for known trades. Trades
    with a hash or a value out of range are stored, too, and logged. Returns the trades added."""
    landed = load(spark, root, "wallet_trades")
    if store.read("wallet_trades") is None:
        store.append("wallet_trades", landed, "wallet_address")
    if store.read("token_holders") is None:
        store.append("token_holders", load(spark, root, "token_holders"), "token_address")
    held = store.read("token_holders").filter(F.col("fetched_txns").isNull())
    answered = responses.answered_wallets(spark, root)
    due = materialize(held.select("wallet_address", "token_address").distinct().join(answered, "wallet_address", "left_semi"))
    now = instant(as_of)
    found = responses.fetched_trades(spark, root, due, now).withColumns(
        {
            "processed_for_pnl": F.lit(None).cast("boolean"),
            "processed_at": F.lit(None).cast("timestamp"),
            "processing_status": F.lit("pending"),
        }
    )
    added = store.insert_new("wallet_trades", found.select(*landed.columns), responses.TRADE_KEY, [F.col("created_at")])
    rules = [r for r in trade_rules() if r[0] in ("transaction_hash_length", "base_price_range", "quote_price_range", "value_usd_range")]
    odd = added.filter(F.size(violations(rules)) > 0).count()
    if odd:
        log.warning("%d new trades have a hash of another length than usual or a negative price or value", odd)
    fetched = {"fetched_txns": now}
    open_ = F.col("fetched_txns").isNull()
    store.update(
        "token_holders",
        lambda table: mark_rows(table.filter(open_), due, ["wallet_address", "token_address"], fetched).unionByName(table.filter(~open_)),
    )
    return added


def run_sheet_exports(spark: SparkSession, root: str, store: StoredTables, out_dir: str, limit: int = 1000) -> list[str]:
    """One header-plus-rows CSV file per extract, every cell already text; JSON columns
    are encoded once, by the renderer."""
    sources = {
        "clean_swaps": (store.read("clean_swaps"), "timestamp"),
        "token_origins": (load(spark, root, "token_origins"), "block_unix_time"),
        "token_followers": (load(spark, root, "token_follower_scrapes"), "scraped_at"),
        "token_profiles": (load(spark, root, "token_profiles"), "created_at"),
        "token_risk_scans": (load(spark, root, "token_risk_scans"), "scraped_at"),
    }
    written = []
    for name, (df, newest) in sources.items():
        if df is None:
            continue
        rows = extract(df, name, newest, limit).orderBy("row_number")
        wide = rows.select(*[F.col("cells")[i].alias(c) for i, c in enumerate(df.columns)])
        path = os.path.join(out_dir, name)
        wide.coalesce(1).write.mode("overwrite").option("header", True).csv(path)
        written.append(path)
    return written
