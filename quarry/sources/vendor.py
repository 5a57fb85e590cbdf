"""Parsers for landed market-data API responses.

Responses are rows of ``(request key, page, status, body)`` with the body as JSON text.
Bodies are parsed into VARIANT once; every field is a typed path read, so a malformed
field voids only itself. Paging rules run as small per-request windows over pages,
never over items.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from quarry.functions.time import epoch_seconds
from quarry.operators.keys import first_by
from quarry.operators.quality import violations
from quarry.sources.parsing import with_parsed

# Where a page keeps its items, tried in this order.
ITEM_PATHS = ("$.data.items", "$.data.tokens", "$.data", "$.tokens")


def page_items(doc: Column) -> Column:
    """The first of the item paths that holds an array (a bare array body counts)."""
    tries = [F.try_variant_get(doc, p, "array<variant>") for p in ITEM_PATHS]
    return F.coalesce(*tries, F.try_variant_get(doc, "$", "array<variant>"))


def unwrap_pages(
    responses: DataFrame,
    keys: Sequence[str] = ("request_id",),
    page_size: int | str | None = None,
    cap: int | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Ordered items per request: pages in page order up to and including the first
    last page (``hasNext`` false or fewer than ``page_size`` items, a number or the name
    of the column that has it); a failed page
    (non-200, ``success`` false, no item array) or an empty page ends the request and
    contributes nothing; at most ``cap`` items are kept.

    Adds ``position`` (0-based over the request) and ``item`` (VARIANT) to ``keys``, the
    page and its columns ``keep``."""
    doc = F.col("_doc")
    items = page_items(doc)
    success = F.try_variant_get(doc, "$.success", "boolean")
    has_next = F.try_variant_get(doc, "$.data.hasNext", "boolean")
    size = F.col(page_size) if isinstance(page_size, str) else F.lit(page_size)
    pages = with_parsed(responses, "body", "_doc").select(
        *keys,
        *keep,
        "page",
        size.cast("int").alias("_size"),
        items.alias("_items"),
        ((F.col("status") != 200) | items.isNull() | (F.coalesce(success, F.lit(True)) == F.lit(False))).alias("_failed"),
        F.coalesce(has_next == F.lit(False), F.lit(False)).alias("_no_next"),
    ).withColumns({"_n": F.coalesce(F.size("_items"), F.lit(0))})
    last = F.col("_no_next") | F.coalesce(F.col("_n") < F.col("_size"), F.lit(False))
    stops = (F.col("_failed") | (F.col("_n") == 0) | last).cast("int")
    by_page = Window.partitionBy(*keys).orderBy("page")
    earlier = by_page.rowsBetween(Window.unboundedPreceding, -1)
    pages = pages.withColumns(
        {
            "_stopped": F.coalesce(F.max(stops).over(earlier), F.lit(0)),
            "_before": F.coalesce(F.sum("_n").over(earlier), F.lit(0)),
            "_last": last,
        }
    )
    kept = pages.filter((F.col("_stopped") == 0) & ~F.col("_failed") & (F.col("_n") > 0))
    out = kept.select(*keys, *keep, "page", "_before", F.posexplode("_items").alias("_pos", "item")).select(
        *keys, *keep, "page", (F.col("_before") + F.col("_pos")).cast("int").alias("position"), "item"
    )
    if cap is not None:
        out = out.filter(F.col("position") < cap)
    return out


def _get(item: Column, path: str, dtype: str) -> Column:
    return F.try_variant_get(item, path, dtype)


# Token list item keys and the columns they fill: (column, key, type).
TOKEN_LIST_FIELDS = [
    ("token_address", "address", "string"),
    ("symbol", "symbol", "string"),
    ("name", "name", "string"),
    ("decimals", "decimals", "int"),
    ("logo_uri", "logo_uri", "string"),
    ("market_cap", "market_cap", "double"),
    ("fdv", "fdv", "double"),
    ("liquidity", "liquidity", "double"),
    ("last_trade_unix_time", "last_trade_unix_time", "bigint"),
    ("holder", "holder", "bigint"),
    ("recent_listing_time", "recent_listing_time", "bigint"),
    ("price", "price", "double"),
    *[(f"price_change_{h}h_percent", f"price_change_{h}h_percent", "double") for h in (1, 2, 4, 8, 24)],
    *[(f"volume_{h}h_usd", f"volume_{h}h_usd", "double") for h in (1, 2, 4, 8, 24)],
    *[(f"volume_{h}h_change_percent", f"volume_{h}h_change_percent", "double") for h in (1, 2, 4, 8, 24)],
    *[(f"trade_{h}h_count", f"trade_{h}h_count", "bigint") for h in (1, 2, 4, 8, 24)],
]

# Trending item keys and the columns they fill.
TRENDING_FIELDS = [
    ("token_address", "address", "string"),
    ("symbol", "symbol", "string"),
    ("name", "name", "string"),
    ("decimals", "decimals", "int"),
    ("liquidity", "liquidity", "double"),
    ("logo_uri", "logoURI", "string"),
    ("volume_24h_usd", "volume24hUSD", "double"),
    ("volume_24h_change_percent", "volume24hChangePercent", "double"),
    ("rank", "rank", "int"),
    ("price", "price", "double"),
    ("price_24h_change_percent", "price24hChangePercent", "double"),
    ("fdv", "fdv", "double"),
    ("market_cap", "marketcap", "double"),
]


def _market_rows(items: DataFrame, fields, fetched_at: str, keep_extensions: bool) -> DataFrame:
    item = F.col("item")
    cols = [_get(item, f"$.{key}", dtype).alias(name) for name, key, dtype in fields]
    if keep_extensions:
        cols.append(F.to_json(_get(item, "$.extensions", "variant")).alias("extensions"))
    at = F.col(fetched_at)
    rows = items.select(*cols, at.alias("created_at"))
    return pending(rows.filter(F.col("token_address").isNotNull() & (F.col("token_address") != "")))


def pending(rows: DataFrame) -> DataFrame:
    """Market rows with the columns that track their processing, which has not begun."""
    return rows.withColumns(
        {
            "updated_at": F.col("created_at"),
            "tracked": F.lit(False),
            "processed_at": F.lit(None).cast("timestamp"),
            "processing_status": F.lit("pending"),
        }
    )


def token_list_rows(items: DataFrame, fetched_at: str = "fetched_at") -> DataFrame:
    """Token list items to the 33 market fields, pending; items without an address are
    dropped."""
    return _market_rows(items, TOKEN_LIST_FIELDS, fetched_at, keep_extensions=True)


def trending_rows(items: DataFrame, fetched_at: str = "fetched_at") -> DataFrame:
    """Trending items to the 13 trending fields, pending, with the same drop rule."""
    return _market_rows(items, TRENDING_FIELDS, fetched_at, keep_extensions=False)


def holder_pages(responses: DataFrame) -> DataFrame:
    """Pages of holder lists with typed contents: ``complete`` (the page came through),
    the supply it names, and its holders; entries without an owner are skipped."""
    doc = F.col("_doc")
    items = F.try_variant_get(doc, "$.data.items", "array<variant>")
    holders = F.transform(
        items,
        lambda i: F.struct(
            _get(i, "$.owner", "string").alias("wallet_address"),
            F.coalesce(_get(i, "$.ui_amount", "double"), F.lit(0.0)).alias("amount"),
        ),
    )
    complete = (F.col("status") == 200) & F.coalesce(_get(doc, "$.success", "boolean"), F.lit(False))
    return with_parsed(responses, "body", "_doc").select(
        "request_id",
        "token_address",
        "page",
        "fetched_at",
        complete.alias("complete"),
        _get(doc, "$.data.supply.ui_amount", "double").alias("supply"),
        F.filter(holders, lambda h: h["wallet_address"].isNotNull()).alias("holders"),
    )


def _success_data(responses: DataFrame) -> DataFrame:
    """Responses that came through with a non-empty ``data`` object, as ``_data``."""
    data = _get(F.col("_doc"), "$.data", "variant")
    fields = F.map_keys(F.try_variant_get(F.col("_doc"), "$.data", "map<string,variant>"))
    return came_through(responses).filter(F.size(fields) > 0).withColumn("_data", data).drop("_doc")


def came_through(responses: DataFrame) -> DataFrame:
    """Responses with status 200 whose body says success, parsed as ``_doc``."""
    success = F.coalesce(_get(F.col("_doc"), "$.success", "boolean"), F.lit(False))
    return with_parsed(responses.filter(F.col("status") == 200), "body", "_doc").filter(success)


# Which response a row came from, to tell later rows from earlier ones.
RESPONSE = ["response_id", "fetched_at"]


def token_metadata_rows(responses: DataFrame) -> DataFrame:
    """Successful metadata responses (keyed by the requested ``token_address``) to name,
    symbol, decimals, logo and four fields flattened from ``extensions``."""
    d = F.col("_data")
    return _success_data(responses).select(
        *RESPONSE,
        F.coalesce(_get(d, "$.address", "string"), F.col("token_address")).alias("token_address"),
        F.coalesce(_get(d, "$.name", "string"), F.lit("")).alias("name"),
        F.coalesce(_get(d, "$.symbol", "string"), F.lit("")).alias("symbol"),
        _get(d, "$.decimals", "int").alias("decimals"),
        _get(d, "$.logo_uri", "string").alias("logo_uri"),
        _get(d, "$.extensions.twitter", "string").alias("twitter"),
        _get(d, "$.extensions.website", "string").alias("website"),
        _get(d, "$.extensions.description", "string").alias("description"),
        _get(d, "$.extensions.coingeckoId", "string").alias("coingecko_id"),
    )


# Security response keys (camelCase) and their columns, in response order.
SECURITY_FIELDS = [
    ("creator_address", "creatorAddress", "string"),
    ("creator_owner_address", "creatorOwnerAddress", "string"),
    ("owner_address", "ownerAddress", "string"),
    ("owner_of_owner_address", "ownerOfOwnerAddress", "string"),
    ("creation_tx", "creationTx", "string"),
    ("creation_time", "creationTime", "bigint"),
    ("creation_slot", "creationSlot", "bigint"),
    ("mint_tx", "mintTx", "string"),
    ("mint_time", "mintTime", "bigint"),
    ("mint_slot", "mintSlot", "bigint"),
    ("creator_balance", "creatorBalance", "double"),
    ("owner_balance", "ownerBalance", "double"),
    ("owner_percentage", "ownerPercentage", "double"),
    ("creator_percentage", "creatorPercentage", "double"),
    ("metaplex_update_authority", "metaplexUpdateAuthority", "string"),
    ("metaplex_owner_update_authority", "metaplexOwnerUpdateAuthority", "string"),
    ("metaplex_update_authority_balance", "metaplexUpdateAuthorityBalance", "double"),
    ("metaplex_update_authority_percent", "metaplexUpdateAuthorityPercent", "double"),
    ("mutable_metadata", "mutableMetadata", "boolean"),
    ("top10_holder_balance", "top10HolderBalance", "double"),
    ("top10_holder_percent", "top10HolderPercent", "double"),
    ("top10_user_balance", "top10UserBalance", "double"),
    ("top10_user_percent", "top10UserPercent", "double"),
    ("is_true_token", "isTrueToken", "boolean"),
    ("fake_token", "fakeToken", "variant"),
    ("total_supply", "totalSupply", "double"),
    ("pre_market_holder", "preMarketHolder", "variant"),
    ("lock_info", "lockInfo", "variant"),
    ("freezeable", "freezeable", "boolean"),
    ("freeze_authority", "freezeAuthority", "string"),
    ("transfer_fee_enable", "transferFeeEnable", "boolean"),
    ("transfer_fee_data", "transferFeeData", "variant"),
    ("is_token_2022", "isToken2022", "boolean"),
    ("non_transferable", "nonTransferable", "boolean"),
    ("jup_strict_list", "jupStrictList", "boolean"),
]


def token_security_rows(responses: DataFrame) -> DataFrame:
    """Successful security responses to one column per field; nested values stay JSON
    text; pre-market holders default to an empty list and the token-2022 flag to false."""
    d = F.col("_data")
    cols = []
    for name, key, dtype in SECURITY_FIELDS:
        value = _get(d, f"$.{key}", dtype)
        if dtype == "variant":
            value = F.to_json(value)
        if name == "pre_market_holder":
            value = F.coalesce(value, F.lit("[]"))
        if name == "is_token_2022":
            value = F.coalesce(value, F.lit(False))
        cols.append(value.alias(name))
    return _success_data(responses).select(*RESPONSE, "token_address", *cols)


def token_creation_rows(responses: DataFrame) -> DataFrame:
    """Successful creation responses to creation transaction, slot, owner, decimals and
    times."""
    d = F.col("_data")
    return _success_data(responses).select(
        *RESPONSE,
        F.coalesce(_get(d, "$.tokenAddress", "string"), F.col("token_address")).alias("token_address"),
        _get(d, "$.txHash", "string").alias("tx_hash"),
        _get(d, "$.slot", "bigint").alias("slot"),
        _get(d, "$.decimals", "int").alias("decimals"),
        _get(d, "$.owner", "string").alias("owner"),
        _get(d, "$.blockUnixTime", "bigint").alias("block_unix_time"),
        _get(d, "$.blockHumanTime", "string").alias("block_human_time"),
    )


SIDE_FIELDS = ("symbol", "address", "decimals", "amount", "raw_amount")


def _side(item: Column, name: str) -> dict[str, Column]:
    return {
        "symbol": _get(item, f"$.{name}.symbol", "string"),
        "address": _get(item, f"$.{name}.address", "string"),
        "decimals": _get(item, f"$.{name}.decimals", "int"),
        "amount": _get(item, f"$.{name}.ui_amount", "double"),
        "raw_amount": _get(item, f"$.{name}.amount", "string"),
        "nearest_price": _get(item, f"$.{name}.nearest_price", "double"),
        "type_swap": _get(item, f"$.{name}.type_swap", "string"),
    }


def normalize_trades(items: DataFrame, fetched_at: Column) -> DataFrame:
    """Base/quote trade items of a (wallet, tracked token) fetch to from/to trades."""
    return seen_from_token(trade_fields(items, fetched_at))


def trade_fields(items: DataFrame, fetched_at: Column) -> DataFrame:
    """What a trade item says whichever token is tracked, beside the columns of ``items``.

    Base is the from side only when base is marked ``from`` and quote ``to``; otherwise
    quote is the from side. ``_base`` and ``_quote`` hold each side's address, amount and worth:
    the amount times the side's price, or its nearest price when the price is 0 or missing.
    Items without a hash are dropped; a block time of 0 or none becomes ``fetched_at``."""
    item = F.col("item")
    base, quote = _side(item, "base"), _side(item, "quote")
    base_from = (base["type_swap"] == "from") & (quote["type_swap"] == "to")
    base_from = F.coalesce(base_from, F.lit(False))

    def pick(field: str, from_side: bool) -> Column:
        first, second = (base, quote) if from_side else (quote, base)
        return F.when(base_from, first[field]).otherwise(second[field])

    base_price = _get(item, "$.base_price", "double")
    quote_price = _get(item, "$.quote_price", "double")

    def worth(side: dict[str, Column], price: Column) -> Column:
        nearest = F.nullif(side["nearest_price"], F.lit(0.0))
        value = side["amount"] * F.coalesce(F.nullif(price, F.lit(0.0)), nearest)
        return F.struct(side["address"].alias("address"), side["amount"].alias("amount"), value.alias("worth"))

    block = _get(item, "$.block_unix_time", "bigint")
    out = items.select(
        *[c for c in ("wallet_address", "token_address") if c in items.columns],
        _get(item, "$.tx_hash", "string").alias("transaction_hash"),
        _get(item, "$.source", "string").alias("source"),
        _get(item, "$.tx_type", "string").alias("tx_type"),
        block.alias("block_unix_time"),
        F.coalesce(epoch_seconds(F.nullif(block, F.lit(0))), fetched_at).alias("timestamp"),
        *[pick(f, True).alias(f"from_{f}") for f in SIDE_FIELDS],
        *[pick(f, False).alias(f"to_{f}") for f in SIDE_FIELDS],
        base_price.alias("base_price"),
        quote_price.alias("quote_price"),
        fetched_at.alias("created_at"),
        worth(base, base_price).alias("_base"),
        worth(quote, quote_price).alias("_quote"),
    )
    return out.filter(F.col("transaction_hash").isNotNull() & (F.col("transaction_hash") != ""))


def seen_from_token(trades: DataFrame) -> DataFrame:
    """Rows of :func:`trade_fields` as trades of their ``token_address``: BUY when it is the to
    side, SELL when it is the from side, else UNKNOWN. ``value_usd`` is its side's worth."""
    tracked = F.col("token_address")
    kind = F.when(tracked == F.col("to_address"), "BUY").when(tracked == F.col("from_address"), "SELL").otherwise("UNKNOWN")
    own = [(tracked == F.col(f"{s}.address")) & F.col(f"{s}.amount").isNotNull() for s in ("_base", "_quote")]
    value = F.when(own[0], F.col("_base.worth")).when(own[1], F.col("_quote.worth"))
    return trades.select(
        *("wallet_address", "token_address", "transaction_hash", "source", "tx_type"),
        kind.alias("transaction_type"),
        *("block_unix_time", "timestamp"),
        *[f"{side}_{f}" for side in ("from", "to") for f in SIDE_FIELDS],
        *("base_price", "quote_price"),
        value.alias("value_usd"),
        "created_at",
    )


def trade_items(responses: DataFrame) -> DataFrame:
    """Trades of each wallet, once per hash: of repeated ones the first fetched counts."""
    items = came_through(responses).select(
        F.col("request_key").alias("wallet_address"),
        *RESPONSE,
        F.posexplode(F.try_variant_get("_doc", "$.data.items", "array<variant>")).alias("position", "item"),
    )
    named = items.withColumn("transaction_hash", _get(F.col("item"), "$.tx_hash", "string"))
    named = named.filter((F.col("transaction_hash") != "") & F.col("wallet_address").isNotNull())
    return first_by(named, ["wallet_address", "transaction_hash"], ["fetched_at", "response_id", "position"])


# Largest lengths of a listed token's texts, and its fields that cannot be negative.
TEXT_LIMITS = {"symbol": 10, "name": 100, "logo_uri": 500}
NEVER_NEGATIVE = (
    *("market_cap", "fdv", "liquidity", "holder", "price", "last_trade_unix_time", "recent_listing_time"),
    *(f"volume_{h}h_usd" for h in (1, 2, 4, 8, 24)),
    *(f"trade_{h}h_count" for h in (1, 2, 4, 8, 24)),
)


def judged_tokens(responses: DataFrame, dropped: Observation | None = None) -> DataFrame:
    """Items of token list pages as snapshot rows, with the names of the fields that break
    their rule in ``violations`` (in alphabetical order; missing values break none).

    Items without an address are left out; ``dropped`` counts them, and all ``items``, in the
    same pass. ``position`` is an item's place on its page, from 1."""
    doc, item = F.col("_doc"), F.col("item")
    items = came_through(responses).select(
        *RESPONSE, F.posexplode(F.try_variant_get(doc, "$.data.items", "array<variant>")).alias("_at", "item")
    )
    address = _get(item, "$.address", "string")
    missing = address.isNull() | (address == "")
    if dropped is not None:
        items = items.observe(dropped, F.count_if(missing).alias("dropped"), F.count(F.lit(1)).alias("items"))
    number = {c: _get(item, f"$.{c}", "double") for c in ("decimals", *NEVER_NEGATIVE)}
    rules = {
        "address": address.rlike(r"^[1-9A-HJ-NP-Za-km-z]{32,44}\z"),
        "decimals": number["decimals"].between(0, 18),
        **{c: F.length(_get(item, f"$.{c}", "string")) <= most for c, most in TEXT_LIMITS.items()},
        **{c: number[c] >= 0 for c in NEVER_NEGATIVE},
    }
    columns = [_get(item, f"$.{key}", dtype).alias(name) for name, key, dtype in TOKEN_LIST_FIELDS]
    return items.filter(~missing).select(
        "response_id",
        (F.col("_at") + 1).alias("position"),
        *columns,
        F.to_json(_get(item, "$.extensions", "variant")).alias("extensions"),
        F.col("fetched_at").alias("created_at"),
        violations(sorted(rules.items())).alias("violations"),
    )
