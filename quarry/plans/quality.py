"""Declared field rules checked on stored rows: each row's list of broken rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.quality import violations
from quarry.plans.common import load

# Field rules the token and trade tables declare.
ADDRESS_PATTERN = r"^[1-9A-HJ-NP-Za-km-z]{32,44}$"
URL_PATTERN = r"^https?://.*"
PROCESSING_STATES = ("pending", "processing", "completed", "failed")
# Values the jobs themselves write that the declared enums and patterns leave out.
ALL_TOKENS = "ALL_TOKENS"
TRADE_TYPES = ("BUY", "SELL", "UNKNOWN")


# Counts, times and amounts that are never negative.
PERIODS = ("1h", "2h", "4h", "8h", "24h")
SNAPSHOT_MINIMA = (
    "holder",
    "last_trade_unix_time",
    "recent_listing_time",
    *(f"volume_{p}_usd" for p in PERIODS),
    *(f"trade_{p}_count" for p in PERIODS),
)
TRADE_MINIMA = ("base_price", "quote_price", "value_usd")


def _max_len(c: str, n: int) -> Column:
    return F.length(c) <= n


def snapshot_rules() -> list[tuple[str, Column]]:
    """Declared rules of token snapshot rows, as (rule name, check) pairs."""
    return [
        ("token_address_format", F.col("token_address").rlike(ADDRESS_PATTERN)),
        ("symbol_length", _max_len("symbol", 10)),
        ("name_length", _max_len("name", 100)),
        ("decimals_range", F.col("decimals").between(0, 18)),
        ("liquidity_range", F.col("liquidity") >= 0),
        ("price_range", F.col("price") >= 0),
        ("fdv_range", F.col("fdv") >= 0),
        ("market_cap_range", F.col("market_cap") >= 0),
        *((f"{c}_range", F.col(c) >= 0) for c in SNAPSHOT_MINIMA),
        ("logo_uri_length", _max_len("logo_uri", 500)),
        ("logo_uri_format", F.col("logo_uri").rlike(URL_PATTERN)),
        ("extensions_json", F.when(F.col("extensions").isNotNull(), F.try_parse_json("extensions").isNotNull())),
        ("processing_status_value", F.col("processing_status").isin(list(PROCESSING_STATES))),
    ]


def trade_rules() -> list[tuple[str, Column]]:
    """Declared rules of wallet trade rows; ALL_TOKENS and UNKNOWN are allowed."""
    return [
        ("wallet_address_format", F.col("wallet_address").rlike(ADDRESS_PATTERN)),
        (
            "token_address_format",
            F.col("token_address").rlike(ADDRESS_PATTERN) | (F.col("token_address") == ALL_TOKENS),
        ),
        ("source_length", _max_len("source", 50)),
        ("tx_type_length", _max_len("tx_type", 20)),
        ("block_time_range", F.col("block_unix_time") >= 0),
        ("transaction_type_value", F.col("transaction_type").isin(list(TRADE_TYPES))),
        ("from_symbol_length", _max_len("from_symbol", 10)),
        ("to_symbol_length", _max_len("to_symbol", 10)),
        ("from_address_format", F.col("from_address").rlike(ADDRESS_PATTERN)),
        ("to_address_format", F.col("to_address").rlike(ADDRESS_PATTERN)),
        ("from_decimals_range", F.col("from_decimals").between(0, 18)),
        ("to_decimals_range", F.col("to_decimals").between(0, 18)),
        ("from_amount_range", F.col("from_amount") >= 0),
        ("to_amount_range", F.col("to_amount") >= 0),
        ("transaction_hash_length", F.length("transaction_hash").between(64, 88)),
        *((f"{c}_range", F.col(c) >= 0) for c in TRADE_MINIMA),
        ("processing_status_value", F.col("processing_status").isin(list(PROCESSING_STATES))),
    ]


def check_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the token snapshot and trade tables that break a declared rule, with the
    names of the rules they break (a NULL value passes its rule)."""
    snaps = load(spark, root, "token_snapshots").select(
        F.lit("token_snapshots").alias("table"),
        F.col("token_address").alias("row_key"),
        F.col("created_at").cast("string").alias("row_version"),
        violations(snapshot_rules()).alias("violations"),
    )
    trades = load(spark, root, "wallet_trades").select(
        F.lit("wallet_trades").alias("table"),
        F.concat_ws("/", "wallet_address", "token_address").alias("row_key"),
        F.col("transaction_hash").alias("row_version"),
        violations(trade_rules()).alias("violations"),
    )
    return snaps.unionByName(trades).filter(F.size("violations") > 0)


# DuckDB statement stating what check_rows returns, over views named as the tables.

_SNAPSHOT_RULES_SQL = [
    ("token_address_format", f"regexp_full_match(token_address, '{ADDRESS_PATTERN[1:-1]}')"),
    ("symbol_length", "length(symbol) <= 10"),
    ("name_length", "length(name) <= 100"),
    ("decimals_range", "decimals BETWEEN 0 AND 18"),
    ("liquidity_range", "liquidity >= 0"),
    ("price_range", "price >= 0"),
    ("fdv_range", "fdv >= 0"),
    ("market_cap_range", "market_cap >= 0"),
    *((f"{c}_range", f"{c} >= 0") for c in SNAPSHOT_MINIMA),
    ("logo_uri_length", "length(logo_uri) <= 500"),
    ("logo_uri_format", "regexp_matches(logo_uri, '^https?://.*')"),
    ("extensions_json", "CASE WHEN extensions IS NOT NULL THEN json_valid(extensions) END"),
    ("processing_status_value", "processing_status IN ('pending', 'processing', 'completed', 'failed')"),
]
_TRADE_RULES_SQL = [
    ("wallet_address_format", f"regexp_full_match(wallet_address, '{ADDRESS_PATTERN[1:-1]}')"),
    ("token_address_format", f"regexp_full_match(token_address, '{ADDRESS_PATTERN[1:-1]}') OR token_address = 'ALL_TOKENS'"),
    ("source_length", "length(source) <= 50"),
    ("tx_type_length", "length(tx_type) <= 20"),
    ("block_time_range", "block_unix_time >= 0"),
    ("transaction_type_value", "transaction_type IN ('BUY', 'SELL', 'UNKNOWN')"),
    ("from_symbol_length", "length(from_symbol) <= 10"),
    ("to_symbol_length", "length(to_symbol) <= 10"),
    ("from_address_format", f"regexp_full_match(from_address, '{ADDRESS_PATTERN[1:-1]}')"),
    ("to_address_format", f"regexp_full_match(to_address, '{ADDRESS_PATTERN[1:-1]}')"),
    ("from_decimals_range", "from_decimals BETWEEN 0 AND 18"),
    ("to_decimals_range", "to_decimals BETWEEN 0 AND 18"),
    ("from_amount_range", "from_amount >= 0"),
    ("to_amount_range", "to_amount >= 0"),
    ("transaction_hash_length", "length(transaction_hash) BETWEEN 64 AND 88"),
    *((f"{c}_range", f"{c} >= 0") for c in TRADE_MINIMA),
    ("processing_status_value", "processing_status IN ('pending', 'processing', 'completed', 'failed')"),
]


def _violations_sql(rules) -> str:
    items = ", ".join(f"CASE WHEN NOT coalesce({ok}, true) THEN '{name}' END" for name, ok in rules)
    return f"list_filter([{items}], lambda x: x IS NOT NULL)"


CHECK_ROWS_SQL = f"""
SELECT * FROM (
    SELECT 'token_snapshots' AS "table", token_address AS row_key,
        strftime(timezone('UTC', created_at), '%Y-%m-%d %H:%M:%S') AS row_version, {_violations_sql(_SNAPSHOT_RULES_SQL)} AS violations
    FROM token_snapshots
    UNION ALL
    SELECT 'wallet_trades', concat_ws('/', wallet_address, token_address), transaction_hash,
        {_violations_sql(_TRADE_RULES_SQL)}
    FROM wallet_trades
)
WHERE len(violations) > 0
"""
