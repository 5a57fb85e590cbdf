"""Token screening: the vendor-side market screen, momentum candidates and the
tracking rules that admit a token."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.time import instant
from quarry.operators.keys import number_rows

CHANGE_WINDOWS = (1, 2, 4, 8, 24)


def market_screen(snapshots: DataFrame, sort_by: str = "liquidity", limit: int = 100) -> DataFrame:
    """Liquidity 200k-1M, 1h volume >= 200k, 2h change >= 10, 24h change >= 30 (bounds
    inclusive, NULL fails); top ``limit`` by liquidity or by 1h volume change."""
    kept = snapshots.filter(
        F.col("liquidity").between(200_000, 1_000_000)
        & (F.col("volume_1h_usd") >= 200_000)
        & (F.col("price_change_2h_percent") >= 10)
        & (F.col("price_change_24h_percent") >= 30)
    )
    first = (
        F.col("volume_1h_change_percent").desc_nulls_last()
        if sort_by == "volume_1h_change"
        else F.col("liquidity").desc_nulls_last()
    )
    return kept.orderBy(first, F.col("token_address"), F.col("created_at")).limit(limit)


def momentum_candidates(
    snapshots: DataFrame, tracked: DataFrame | None, as_of: Column | str, limit: int = 50, hours: int = 24
) -> DataFrame:
    """Unprocessed or pending rows with a logo, extensions and every price change
    positive, minus tokens admitted within ``hours``; newest ``limit`` rows."""
    rising = F.lit(True)
    for h in CHANGE_WINDOWS:
        rising = rising & (F.col(f"price_change_{h}h_percent") > 0)
    due = F.col("processed_at").isNull() | (F.col("processing_status") == "pending")
    rows = snapshots.filter(
        due & F.col("logo_uri").isNotNull() & F.col("extensions").isNotNull() & F.coalesce(rising, F.lit(False))
    )
    if tracked is not None:
        recent = tracked.filter(
            F.col("created_at") >= instant(as_of) - F.make_dt_interval(hours=F.lit(hours))
        ).select("token_address")
        rows = rows.join(recent, "token_address", "left_anti")
    return rows.orderBy(F.col("created_at").desc(), F.col("token_address")).limit(limit)


def blank(c: Column) -> Column:
    """Whether text is empty after removing surrounding white space."""
    return F.regexp_replace(c, r"^\s+|\s+$", "") == ""


def track_tokens(candidates: DataFrame) -> DataFrame:
    """Tracking rules: non-blank logo, liquidity >= 10k, 24h volume >= 50k, 24h change
    >= 30 and volume / market cap >= 0.05 (waived when the cap is missing or <= 0)."""
    cap = F.col("market_cap")
    ratio = F.when(cap > 0, F.col("volume_24h_usd") / cap)
    ok = (
        ~blank(F.col("logo_uri"))
        & (F.col("liquidity") >= 10_000)
        & (F.col("volume_24h_usd") >= 50_000)
        & (F.col("price_change_24h_percent") >= 30)
        & (ratio.isNull() | (ratio >= 0.05))
    )
    return candidates.withColumn("volume_mcap_ratio", ratio).filter(F.coalesce(ok, F.lit(False))).select(
        "token_address",
        F.col("created_at").alias("snapshot_created_at"),
        "symbol",
        "name",
        "liquidity",
        "volume_24h_usd",
        "price_change_24h_percent",
        "market_cap",
        "volume_mcap_ratio",
    )


def work_queue(tracked: DataFrame, holders: DataFrame, as_of: Column | str, refresh_days: int = 7) -> DataFrame:
    """All due fetch work in priority order, as (kind, priority, token_address, wallet_address).

    Holder refresh: tracked tokens whose holders were never fetched or are at least
    ``refresh_days`` old, never-fetched first, then newest admission. Trade fetch: holders
    whose trades were never fetched, newest lists first, once per wallet and token."""
    cut = instant(as_of) - F.make_dt_interval(days=F.lit(refresh_days))
    refresh = tracked.filter(F.col("latest_whales").isNull() | (F.col("latest_whales") <= cut))
    oldest = [F.col("latest_whales").asc_nulls_first(), F.col("created_at").desc(), F.col("token_address")]
    refresh = number_rows(refresh.select("token_address", "latest_whales", "created_at"), oldest, "priority")
    due = holders.filter(F.col("fetched_txns").isNull()).groupBy("wallet_address", "token_address")
    newest = [F.col("created_at").desc(), F.col("token_address"), F.col("wallet_address")]
    fetch = number_rows(due.agg(F.max("created_at").alias("created_at")), newest, "priority")
    return refresh.select(
        F.lit("holder_refresh").alias("kind"), "priority", "token_address", F.lit(None).cast("string").alias("wallet_address")
    ).unionByName(fetch.select(F.lit("trade_fetch").alias("kind"), "priority", "token_address", "wallet_address"))
