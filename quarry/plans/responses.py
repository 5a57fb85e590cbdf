"""Landed pages of market-data API responses: token lists, holders, trades and token details.

Every report reads ``vendor_responses``. Failed pages, broken JSON and items without a key drop
out in the parsers of :mod:`quarry.sources.vendor`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.time import instant
from quarry.operators import holders, screening, tables
from quarry.operators.keys import first_by
from quarry.plans.common import AS_OF, load
from quarry.plans.tokens import token_screen_job
from quarry.session import materialize
from quarry.sources import vendor


def _responses(spark: SparkSession, root: str, endpoint: str) -> DataFrame:
    """Responses of one endpoint; ``token_address`` is the key they were asked for."""
    pages = load(spark, root, "vendor_responses", where=F.col("endpoint") == endpoint)
    return pages.withColumn("token_address", F.col("request_key"))


def _latest(rows: DataFrame) -> DataFrame:
    """Each token's row from its latest response."""
    named = rows.filter(F.col("token_address").isNotNull())
    return first_by(named, ["token_address"], [F.desc("fetched_at"), F.desc("response_id")])


def unwrap_pages(spark: SparkSession, root: str) -> DataFrame:
    """Items of every paged request in order, up to its first failed, empty or last page."""
    paged = load(spark, root, "vendor_responses", where=F.col("page_size").isNotNull())
    items = vendor.unwrap_pages(paged, ["endpoint", "request_id"], "page_size")
    return items.select("endpoint", "request_id", "page", "position", F.to_json("item").alias("item"))


def _market_items(spark: SparkSession, root: str, endpoint: str) -> DataFrame:
    return vendor.unwrap_pages(_responses(spark, root, endpoint), ["request_id"], "page_size", keep=["fetched_at"])


def token_list_rows(spark: SparkSession, root: str) -> DataFrame:
    """Token list items as pending market rows."""
    return vendor.token_list_rows(_market_items(spark, root, "token_list"))


def trending_rows(spark: SparkSession, root: str) -> DataFrame:
    """Trending items as pending market rows."""
    return vendor.trending_rows(_market_items(spark, root, "trending"))


def token_metadata_rows(spark: SparkSession, root: str) -> DataFrame:
    """Name, symbol, logo and links of every successful metadata response."""
    return vendor.token_metadata_rows(_responses(spark, root, "metadata"))


def token_security_rows(spark: SparkSession, root: str) -> DataFrame:
    """The security fields of every successful security response."""
    return vendor.token_security_rows(_responses(spark, root, "security"))


def token_creation_rows(spark: SparkSession, root: str) -> DataFrame:
    """Creation transaction, owner and times of every successful creation response."""
    return vendor.token_creation_rows(_responses(spark, root, "creation"))


def holder_pages(spark: SparkSession, root: str) -> DataFrame:
    """Parsed pages of all holder lists, written once: lists are chosen, then read."""
    return materialize(vendor.holder_pages(_responses(spark, root, "holders")))


def holder_shares(spark: SparkSession, root: str) -> DataFrame:
    """Holders of every token's newest complete list, with their share of the supply."""
    return holders.newest_holders(holder_pages(spark, root)).drop("fetched_txns")


def holder_concentration(spark: SparkSession, root: str) -> DataFrame:
    """Number of holders per token, and the shares of the largest ten and of the largest."""
    return holders.holder_concentration(holder_shares(spark, root))


def holder_changes_job(spark: SparkSession, root: str) -> DataFrame:
    """Who entered, left, added or reduced between each token's two latest holder lists."""
    return holders.holder_changes(holder_pages(spark, root))


def token_list_job(spark: SparkSession, root: str) -> DataFrame:
    """Every listed token with the fields that break a declared rule; those without any are
    fit for the snapshot table."""
    judged = vendor.judged_tokens(_responses(spark, root, "token_list"))
    return judged.select("response_id", "position", "token_address", "symbol", "liquidity", "price", "violations")


def current_dimensions(spark: SparkSession, root: str, as_of: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Next states of the stored profiles and origins, and the security rows: the latest
    response of a token replaces all it had, missing fields included."""
    now = instant(as_of)
    profiles, origins = load(spark, root, "token_profiles"), load(spark, root, "token_origins")
    fetched = _latest(token_metadata_rows(spark, root)).drop(*vendor.RESPONSE)
    fetched = fetched.withColumns({"created_at": now, "updated_at": now})
    created = _latest(token_creation_rows(spark, root)).drop(*vendor.RESPONSE)
    return (
        tables.upsert(profiles, fetched, ["token_address"]),
        tables.upsert(origins, created, ["token_address"]),
        _latest(token_security_rows(spark, root)).drop(*vendor.RESPONSE),
    )


def token_dimensions_job(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """One row per token with its profile, creation and security fields."""
    profiles, origins, security = current_dimensions(spark, root, as_of)
    joined = profiles.withColumnRenamed("updated_at", "profile_updated_at").join(
        origins.drop("decimals"), "token_address", "outer"
    )
    return joined.join(security, "token_address", "outer").select(
        *("token_address", "name", "symbol", "decimals", "logo_uri", "twitter", "website", "description", "coingecko_id"),
        *("profile_updated_at", "tx_hash", "slot", "owner", "block_unix_time", "block_human_time"),
        *("mutable_metadata", "freeze_authority", "transfer_fee_enable", "top10_holder_percent", "is_token_2022"),
    )


def dimension_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Per kind of token detail, the tokens with a usable response and the requests without."""
    parts = []
    for endpoint in ("metadata", "creation", "security"):
        asked = _responses(spark, root, endpoint).withColumn("body", F.coalesce("body", F.lit("")))
        used = vendor.token_security_rows(asked).select("response_id", F.lit(True).alias("_used"))
        counts = asked.select("response_id", "token_address").join(used, "response_id", "left").agg(
            F.count_distinct(F.when(F.col("_used"), F.col("token_address"))).alias("updated"),
            F.count_if(F.col("_used").isNull()).alias("failed"),
        )
        parts.append(counts.select(F.lit(endpoint).alias("endpoint"), "updated", "failed"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def token_security_screen(spark: SparkSession, root: str, max_top10_percent: float = 50) -> DataFrame:
    """Tokens whose latest security data shows a risk, with the risks in a fixed order."""
    risks = {
        "mutable_metadata": F.col("mutable_metadata"),
        "freeze_authority": ~screening.blank(F.col("freeze_authority")),
        "transfer_fee": F.col("transfer_fee_enable"),
        "top10_holders": F.col("top10_holder_percent") > max_top10_percent,
    }
    asked = _latest(vendor.token_security_rows(_responses(spark, root, "security")))
    found = F.array_compact(F.array(*[F.when(risk, F.lit(name)) for name, risk in risks.items()]))
    return asked.withColumn("risks", found).filter(F.size("risks") > 0).select(
        *("token_address", "risks", "mutable_metadata", "freeze_authority"),
        *("transfer_fee_enable", "top10_holder_percent", "fetched_at"),
    )


# Tokens of a wallet that its trades are paired with in one row.
TOKENS_AT_ONCE = 100


def fetched_trades(
    spark: SparkSession, root: str, pairs: DataFrame, at: Column, stored: DataFrame | None = None
) -> DataFrame:
    """Landed trades of the wallets in ``pairs``, seen from each of their tokens, without those
    that ``stored`` has for the same wallet, token and hash.

    Trades are parsed before they are paired. They meet a wallet's tokens in blocks, which are
    dealt to all tasks and only then taken apart, as busy wallets have many of both. Stored
    trades leave the blocks before that, so that the pairs themselves are never shuffled."""
    trades = vendor.trade_fields(vendor.trade_items(_responses(spark, root, "trades")).drop("token_address"), at)
    held = pairs.groupBy("wallet_address").agg(F.count("*").alias("_n"))
    block = F.pmod(F.xxhash64("token_address"), F.ceil(F.col("_n") / TOKENS_AT_ONCE)).alias("_block")
    blocks = pairs.join(held, "wallet_address").groupBy("wallet_address", block)
    blocks = blocks.agg(F.collect_list(F.struct("token_address")).alias("_tokens"))
    place = ["transaction_hash", "wallet_address", "_block"]
    paired = trades.join(blocks, "wallet_address").repartition(*place)
    if stored is not None:
        known = stored.join(held, "wallet_address").groupBy("transaction_hash", "wallet_address", block)
        known = known.agg(F.collect_set("token_address").alias("_known"))
        new = F.filter("_tokens", lambda t: ~F.coalesce(F.array_contains("_known", t["token_address"]), F.lit(False)))
        paired = paired.join(known, place, "left").withColumn("_tokens", new)
    return vendor.seen_from_token(paired.select(*trades.columns, F.inline("_tokens")))


def answered_wallets(spark: SparkSession, root: str) -> DataFrame:
    """Wallets with at least one trades page that came through."""
    return vendor.came_through(_responses(spark, root, "trades")).select(F.col("request_key").alias("wallet_address")).distinct()


def _pairs(spark: SparkSession, root: str, due: bool) -> DataFrame:
    held = load(spark, root, "token_holders")
    held = held.filter(F.col("fetched_txns").isNull()) if due else held
    return held.select("wallet_address", "token_address").distinct()


def normalize_trades(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Landed trades of all holders as from/to trades with a kind and a value in USD."""
    return fetched_trades(spark, root, _pairs(spark, root, due=False), instant(as_of))


TRADE_KEY = ["wallet_address", "token_address", "transaction_hash"]


def trade_history_job(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Trades to add for holders whose trades were never fetched: those not stored yet."""
    stored = load(spark, root, "wallet_trades", TRADE_KEY)
    return fetched_trades(spark, root, _pairs(spark, root, due=True), instant(as_of), stored).select(
        *(*TRADE_KEY, "transaction_type", "timestamp", "from_address", "from_amount", "to_address", "to_amount"),
        *("base_price", "quote_price", "value_usd"),
    )


def work_queue(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Due fetch work: holders of admitted tokens, and trades of holders never fetched."""
    held = load(spark, root, "token_holders")
    lists = held.groupBy("token_address").agg(F.max("created_at").alias("latest_whales"))
    tracked = token_screen_job(spark, root, as_of).join(lists, "token_address", "left")
    return screening.work_queue(tracked, held, as_of)


# DuckDB statements stating what the jobs return, over views named as the tables.

_LANDED_SQL = """
landed AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM vendor_responses
), good AS (
    SELECT * FROM landed WHERE status = 200 AND coalesce(doc->>'$.success' = 'true', false)
), details AS (
    SELECT *, doc->'$.data' AS d FROM good WHERE json_type(doc, '$.data') = 'OBJECT' AND len(json_keys(doc, '$.data')) > 0
)"""

HOLDER_CHANGES_JOB_SQL = f"""
WITH {_LANDED_SQL}, pages AS (
    SELECT *, coalesce(status = 200 AND doc->>'$.success' = 'true', false) AS ok,
        (doc->>'$.data.supply.ui_amount')::DOUBLE AS supply
    FROM landed WHERE endpoint = 'holders' AND request_key IS NOT NULL
), lists AS (
    SELECT request_key, request_id, min(fetched_at) AS listed_at, arg_min(supply, page) FILTER (supply IS NOT NULL) AS supply
    FROM pages GROUP BY ALL HAVING bool_and(ok)
), latest AS (
    SELECT *, row_number() OVER (PARTITION BY request_key ORDER BY listed_at DESC, request_id DESC) AS age FROM lists
), entries AS (
    SELECT request_key, request_id, unnest((doc->'$.data.items')::JSON[]) AS item FROM pages
), held AS (
    SELECT request_key, age, item->>'$.owner' AS owner, sum(coalesce((item->>'$.ui_amount')::DOUBLE, 0)) AS amount
    FROM entries JOIN latest USING (request_key, request_id)
    WHERE age <= 2 AND item->>'$.owner' IS NOT NULL GROUP BY ALL
), compared AS (
    SELECT request_key, owner, coalesce(b.amount, 0) AS previous, coalesce(a.amount, 0) AS now
    FROM (SELECT * FROM held WHERE age = 1) a FULL JOIN (SELECT * FROM held WHERE age = 2) b USING (request_key, owner)
)
SELECT request_key AS token_address, owner AS wallet_address, previous AS previous_amount, now AS current_amount,
    CASE WHEN previous = 0 THEN 'entered' WHEN now = 0 THEN 'left' WHEN now > previous THEN 'increased' ELSE 'decreased' END AS change,
    CASE WHEN now <> 0 AND l.supply > 0 THEN 100 * now / l.supply END AS holdings_pct
FROM compared JOIN latest l USING (request_key)
WHERE previous <> now AND l.age = 1 AND request_key IN (SELECT request_key FROM latest WHERE age = 2)
"""

_TOKEN_RULES_SQL = {
    "address": "regexp_full_match(item->>'$.address', '[1-9A-HJ-NP-Za-km-z]{32,44}')",
    "decimals": "(item->>'$.decimals')::DOUBLE BETWEEN 0 AND 18",
    **{c: f"length(item->>'$.{c}') <= {most}" for c, most in vendor.TEXT_LIMITS.items()},
    **{c: f"(item->>'$.{c}')::DOUBLE >= 0" for c in vendor.NEVER_NEGATIVE},
}

TOKEN_LIST_JOB_SQL = f"""
WITH {_LANDED_SQL}, items AS (
    SELECT response_id, generate_subscripts((doc->'$.data.items')::JSON[], 1) AS position,
        unnest((doc->'$.data.items')::JSON[]) AS item
    FROM good WHERE endpoint = 'token_list'
)
SELECT response_id, position::INT AS position, item->>'$.address' AS token_address, item->>'$.symbol' AS symbol,
    (item->>'$.liquidity')::DOUBLE AS liquidity, (item->>'$.price')::DOUBLE AS price,
    list_filter([{", ".join(f"CASE WHEN NOT ({rule}) THEN '{name}' END" for name, rule in sorted(_TOKEN_RULES_SQL.items()))}],
        lambda x: x IS NOT NULL) AS violations
FROM items WHERE item->>'$.address' <> ''
"""

TOKEN_DIMENSIONS_JOB_SQL = f"""
WITH {_LANDED_SQL}, latest AS (
    SELECT *, CASE endpoint WHEN 'metadata' THEN coalesce(d->>'$.address', request_key)
        WHEN 'creation' THEN coalesce(d->>'$.tokenAddress', request_key) ELSE request_key END AS token_address
    FROM details WHERE endpoint IN ('metadata', 'creation', 'security') AND token_address IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY endpoint, token_address ORDER BY fetched_at DESC, response_id DESC) = 1
), m AS (SELECT * FROM latest WHERE endpoint = 'metadata'),
c AS (SELECT * FROM latest WHERE endpoint = 'creation'),
s AS (SELECT * FROM latest WHERE endpoint = 'security'),
profiles AS (
    SELECT token_address, coalesce(d->>'$.name', '') AS name, coalesce(d->>'$.symbol', '') AS symbol,
        (d->>'$.decimals')::INT AS decimals, d->>'$.logo_uri' AS logo_uri, d->>'$.extensions.twitter' AS twitter,
        d->>'$.extensions.website' AS website, d->>'$.extensions.description' AS description,
        d->>'$.extensions.coingeckoId' AS coingecko_id, TIMESTAMPTZ '{AS_OF}+00' AS profile_updated_at
    FROM m UNION ALL
    SELECT token_address, name, symbol, decimals, logo_uri, twitter, website, description, coingecko_id, updated_at
    FROM token_profiles WHERE token_address NOT IN (SELECT token_address FROM m)
), origins AS (
    SELECT token_address, d->>'$.txHash' AS tx_hash, (d->>'$.slot')::BIGINT AS slot, d->>'$.owner' AS owner,
        (d->>'$.blockUnixTime')::BIGINT AS block_unix_time, d->>'$.blockHumanTime' AS block_human_time
    FROM c UNION ALL
    SELECT token_address, tx_hash, slot, owner, block_unix_time, block_human_time
    FROM token_origins WHERE token_address NOT IN (SELECT token_address FROM c)
)
SELECT token_address, profiles.* EXCLUDE (token_address), origins.* EXCLUDE (token_address),
    (d->>'$.mutableMetadata')::BOOLEAN AS mutable_metadata, d->>'$.freezeAuthority' AS freeze_authority,
    (d->>'$.transferFeeEnable')::BOOLEAN AS transfer_fee_enable, (d->>'$.top10HolderPercent')::DOUBLE AS top10_holder_percent,
    CASE WHEN s.token_address IS NOT NULL THEN coalesce((d->>'$.isToken2022')::BOOLEAN, false) END AS is_token_2022
FROM profiles FULL JOIN origins USING (token_address) FULL JOIN s USING (token_address)
"""

TOKEN_SECURITY_SCREEN_SQL = f"""
WITH {_LANDED_SQL}, latest AS (
    SELECT request_key AS token_address, fetched_at, (d->>'$.mutableMetadata')::BOOLEAN AS mutable_metadata,
        d->>'$.freezeAuthority' AS freeze_authority, (d->>'$.transferFeeEnable')::BOOLEAN AS transfer_fee_enable,
        (d->>'$.top10HolderPercent')::DOUBLE AS top10_holder_percent
    FROM details WHERE endpoint = 'security' AND request_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY request_key ORDER BY fetched_at DESC, response_id DESC) = 1
)
SELECT token_address, list_filter([CASE WHEN mutable_metadata THEN 'mutable_metadata' END,
        CASE WHEN trim(freeze_authority) <> '' THEN 'freeze_authority' END,
        CASE WHEN transfer_fee_enable THEN 'transfer_fee' END,
        CASE WHEN top10_holder_percent > 50 THEN 'top10_holders' END], lambda x: x IS NOT NULL) AS risks,
    mutable_metadata, freeze_authority, transfer_fee_enable, top10_holder_percent, fetched_at
FROM latest WHERE len(risks) > 0
"""

TRADE_HISTORY_JOB_SQL = f"""
WITH {_LANDED_SQL}, items AS (
    SELECT request_key AS wallet_address, fetched_at, response_id,
        generate_subscripts((doc->'$.data.items')::JSON[], 1) AS place, unnest((doc->'$.data.items')::JSON[]) AS i
    FROM good WHERE endpoint = 'trades'
), firsts AS (
    SELECT *, i->>'$.tx_hash' AS transaction_hash, i->'$.base' AS b, i->'$.quote' AS q,
        coalesce(b->>'$.type_swap' = 'from' AND q->>'$.type_swap' = 'to', false) AS base_first
    FROM items WHERE i->>'$.tx_hash' <> ''
    QUALIFY row_number() OVER (PARTITION BY wallet_address, i->>'$.tx_hash' ORDER BY fetched_at, response_id, place) = 1
), sides AS (
    SELECT *, CASE WHEN base_first THEN b ELSE q END AS f, CASE WHEN base_first THEN q ELSE b END AS t,
        nullif((i->>'$.block_unix_time')::BIGINT, 0) AS block
    FROM firsts JOIN (SELECT DISTINCT wallet_address, token_address FROM token_holders WHERE fetched_txns IS NULL)
        USING (wallet_address)
)
SELECT wallet_address, token_address, transaction_hash,
    CASE WHEN t->>'$.address' = token_address THEN 'BUY' WHEN f->>'$.address' = token_address THEN 'SELL' ELSE 'UNKNOWN' END
        AS transaction_type,
    coalesce(to_timestamp(block), TIMESTAMPTZ '{AS_OF}+00') AS "timestamp",
    f->>'$.address' AS from_address, (f->>'$.ui_amount')::DOUBLE AS from_amount,
    t->>'$.address' AS to_address, (t->>'$.ui_amount')::DOUBLE AS to_amount,
    (i->>'$.base_price')::DOUBLE AS base_price, (i->>'$.quote_price')::DOUBLE AS quote_price,
    CASE WHEN b->>'$.address' = token_address AND b->>'$.ui_amount' IS NOT NULL THEN (b->>'$.ui_amount')::DOUBLE
            * coalesce(nullif((i->>'$.base_price')::DOUBLE, 0), nullif((b->>'$.nearest_price')::DOUBLE, 0))
        WHEN q->>'$.address' = token_address AND q->>'$.ui_amount' IS NOT NULL THEN (q->>'$.ui_amount')::DOUBLE
            * coalesce(nullif((i->>'$.quote_price')::DOUBLE, 0), nullif((q->>'$.nearest_price')::DOUBLE, 0)) END AS value_usd
FROM sides WHERE NOT EXISTS (
    SELECT 1 FROM wallet_trades w WHERE w.wallet_address = sides.wallet_address
        AND w.token_address = sides.token_address AND w.transaction_hash = sides.transaction_hash)
"""
