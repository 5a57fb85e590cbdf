"""Token screening and admission from market-list snapshots, and spreadsheet exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.functions.time import instant
from quarry.operators import export, screening
from quarry.plans.common import AS_OF, load
from quarry.plans.swaps import webhook_swaps_job


def _snapshots(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "token_snapshots")


def market_screen(spark: SparkSession, root: str, sort_by: str = "liquidity") -> DataFrame:
    """Vendor-side market screen over the snapshots, top 100."""
    return screening.market_screen(_snapshots(spark, root), sort_by).select(
        "token_address", "created_at", "liquidity", "volume_1h_usd", "volume_1h_change_percent"
    )


def _candidates(spark: SparkSession, root: str, as_of: str) -> DataFrame:
    return screening.momentum_candidates(_snapshots(spark, root), None, as_of)


def momentum_candidates(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Newest 50 due snapshot rows with rising prices (no token tracked yet)."""
    return _candidates(spark, root, as_of).select(
        "token_address", "created_at", "logo_uri", "liquidity", "volume_24h_usd", "price_change_24h_percent", "market_cap"
    )


def track_tokens(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Candidates that pass the tracking rules."""
    return screening.track_tokens(_candidates(spark, root, as_of))


def token_screen_job(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """New tracked-token rows admitted now."""
    admitted = screening.track_tokens(_candidates(spark, root, as_of))
    return admitted.select(
        "token_address",
        "symbol",
        "name",
        "liquidity",
        "volume_24h_usd",
        "price_change_24h_percent",
        "market_cap",
        "volume_mcap_ratio",
        "snapshot_created_at",
        instant(as_of).alias("created_at"),
    )


def render_cells(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot rows as spreadsheet text cells."""
    cols = ["token_address", "created_at", "tracked", "processed_at", "symbol", "holder", "market_cap"]
    return export.render_cells(load(spark, root, "token_snapshots", cols))


def sheet_exports_job(spark: SparkSession, root: str, limit: int = 1000) -> DataFrame:
    """Five newest-first extracts rendered as text cells."""
    parts = [
        export.extract(webhook_swaps_job(spark, root), "clean_swaps", "timestamp", limit),
        export.extract(load(spark, root, "token_origins"), "token_origins", "block_unix_time", limit),
        export.extract(load(spark, root, "token_follower_scrapes"), "token_follower_scrapes", "scraped_at", limit),
        export.extract(load(spark, root, "token_profiles"), "token_profiles", "created_at", limit),
        export.extract(load(spark, root, "token_risk_scans"), "token_risk_scans", "scraped_at", limit),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# DuckDB statements stating what the queries above return, over views named as the tables.

MARKET_SCREEN_SQL = """
SELECT token_address, created_at, liquidity, volume_1h_usd, volume_1h_change_percent
FROM token_snapshots
WHERE liquidity BETWEEN 200000 AND 1000000 AND volume_1h_usd >= 200000
  AND price_change_2h_percent >= 10 AND price_change_24h_percent >= 30
ORDER BY liquidity DESC NULLS LAST, token_address, created_at
LIMIT 100
"""

_CANDIDATES_SQL = """
SELECT * FROM token_snapshots
WHERE (processed_at IS NULL OR processing_status = 'pending')
  AND logo_uri IS NOT NULL AND extensions IS NOT NULL
  AND price_change_1h_percent > 0 AND price_change_2h_percent > 0 AND price_change_4h_percent > 0
  AND price_change_8h_percent > 0 AND price_change_24h_percent > 0
ORDER BY created_at DESC, token_address
LIMIT 50
"""

MOMENTUM_CANDIDATES_SQL = f"""
SELECT token_address, created_at, logo_uri, liquidity, volume_24h_usd, price_change_24h_percent, market_cap
FROM ({_CANDIDATES_SQL})
"""

TRACK_TOKENS_SQL = f"""
SELECT token_address, created_at AS snapshot_created_at, symbol, name, liquidity, volume_24h_usd,
    price_change_24h_percent, market_cap,
    CASE WHEN market_cap > 0 THEN volume_24h_usd / market_cap END AS volume_mcap_ratio
FROM ({_CANDIDATES_SQL})
WHERE regexp_replace(logo_uri, '^\\s+|\\s+$', '', 'g') <> ''
  AND liquidity >= 10000 AND volume_24h_usd >= 50000 AND price_change_24h_percent >= 30
  AND (NOT coalesce(market_cap > 0, false) OR volume_24h_usd / market_cap >= 0.05)
"""

TOKEN_SCREEN_JOB_SQL = f"""
SELECT token_address, symbol, name, liquidity, volume_24h_usd, price_change_24h_percent, market_cap,
    volume_mcap_ratio, snapshot_created_at, TIMESTAMPTZ '2024-04-01 00:00:00+00' AS created_at
FROM ({TRACK_TOKENS_SQL})
"""
