"""Paging rules of vendor responses on pages built here (made up for the tests)."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import Observation
from pyspark.sql import functions as F

from quarry.operators import holders
from quarry.plans import responses
from quarry.session import materialize
from quarry.sources import vendor


def _resp(rid, page, status, body):
    return (rid, page, status, json.dumps(body) if not isinstance(body, str) else body)


def test_paging_stops_after_failed_empty_or_last_page(spark):
    rows = [
        # request 1: full page, short (last) page, then a page that must be ignored
        _resp(1, 0, 200, {"success": True, "data": {"items": [1, 2]}}),
        _resp(1, 1, 200, {"success": True, "data": {"items": [3]}}),
        _resp(1, 2, 200, {"success": True, "data": {"items": [4, 5]}}),
        # request 2: items under data.tokens, then a failed page ends it
        _resp(2, 0, 200, {"data": {"tokens": [1, 2]}}),
        _resp(2, 1, 500, "oops"),
        _resp(2, 2, 200, {"data": {"tokens": [9, 9]}}),
        # request 3: a bare array, then an empty page, hasNext false stops too
        _resp(3, 0, 200, [7, 8]),
        _resp(3, 1, 200, {"data": []}),
        _resp(4, 0, 200, {"success": True, "data": {"items": [1, 2], "hasNext": False}}),
        _resp(4, 1, 200, {"success": True, "data": {"items": [3, 4]}}),
        # request 5: success false fails the first page
        _resp(5, 0, 200, {"success": False, "data": {"items": [1, 2]}}),
        # request 6: truncated JSON
        _resp(6, 0, 200, '{"data": {"items": [1, 2'),
    ]
    df = spark.createDataFrame(rows, "request_id int, page int, status int, body string")
    out = vendor.unwrap_pages(df, ["request_id"], page_size=2).select(
        "request_id", "position", F.try_variant_get("item", "$", "int").alias("v")
    )
    got = sorted(map(tuple, out.collect()))
    assert got == [(1, 0, 1), (1, 1, 2), (1, 2, 3), (2, 0, 1), (2, 1, 2), (3, 0, 7), (3, 1, 8), (4, 0, 1), (4, 1, 2)]
    capped = vendor.unwrap_pages(df, ["request_id"], page_size=2, cap=2).filter("request_id = 1").count()
    assert capped == 2


def _pages(spark, endpoint, rows):
    """Responses (request, key, page, fetched_at, status, body), made up for the tests."""
    made = [
        (i, r, endpoint, key, page, None, f"2024-02-{day:02d} 00:00:00", status, body if isinstance(body, str | None) else json.dumps(body))
        for i, (r, key, page, day, status, body) in enumerate(rows)
    ]
    columns = "response_id long, request_id long, endpoint string, request_key string, page int, page_size int, fetched_at string, status int, body string"
    return spark.createDataFrame(made, columns).withColumn("fetched_at", F.col("fetched_at").cast("timestamp"))


def _holders(amounts, supply=None):
    items = [{"owner": o, "ui_amount": a} for o, a in amounts]
    return {"success": True, "data": {"items": items, **({"supply": {"ui_amount": supply}} if supply is not None else {})}}


def test_changes_between_holder_lists(spark):
    rows = [
        (1, "T", 1, 1, 200, _holders([("stays", 5), ("leaves", 4), ("grows", 1), ("shrinks", 9), ("none", None)])),
        (2, "T", 1, 3, 200, _holders([("stays", 5), ("grows", 1), ("grows", 2), ("enters", 7), (None, 50)])),
        (2, "T", 2, 3, 200, _holders([("shrinks", 2), ("none", 0)], 200)),
        # Failed, broken or older lists are not compared.
        (3, "T", 1, 9, 200, _holders([("only", 1)])),
        (3, "T", 2, 9, 500, None),
        (4, "T", 1, 10, 200, '{"success": true, "data": {"items": [{"own'),
        (5, "U", 1, 1, 200, _holders([("a", 1)], 10)),
        (6, "V", 1, 1, 200, _holders([("a", 1)], 10)),
        (7, "V", 1, 1, 200, _holders([("a", 2)], 0)),  # equal times: the larger request is later
        (8, None, 1, 1, 200, _holders([("a", 2)], 0)),
    ]
    pages = vendor.holder_pages(_pages(spark, "holders", rows).withColumn("token_address", F.col("request_key")))
    assert {tuple(r) for r in holders.holder_changes(pages).collect()} == {
        ("T", "leaves", 4.0, 0.0, "left", None),
        ("T", "grows", 1.0, 3.0, "increased", 1.5),
        ("T", "enters", 0.0, 7.0, "entered", 3.5),
        ("T", "shrinks", 9.0, 2.0, "decreased", 1.0),
        ("V", "a", 1.0, 2.0, "increased", None),
    }
    newest = holders.newest_holders(pages).filter("token_address = 'T'").collect()
    assert {r.wallet_address: r.holdings_pct for r in newest} == {"stays": 2.5, "grows": 1.5, "enters": 3.5, "shrinks": 1.0, "none": None}


def test_every_token_rule_has_a_violation(spark):
    address = "A" * 32
    good = {"address": address, "symbol": "\U0001f600" * 10, "price_change_1h_percent": -5, "decimals": 18, "price": 0}
    broken = [("address", "0" * 32), ("address", "A" * 45), ("address", address + "\n"), ("decimals", 19)]
    broken += [(c, "x" * (most + 1)) for c, most in vendor.TEXT_LIMITS.items()] + [(c, -1) for c in vendor.NEVER_NEGATIVE]
    items = [good, {"address": ""}, {"symbol": "none"}, {"address": address}, *[good | {c: v} for c, v in broken]]
    items.append({"address": address, "volume_2h_usd": -1, "volume_24h_usd": -0.5, "name": None})
    rows = [(1, None, 1, 1, 200, {"success": True, "data": {"items": items}}), (2, None, 1, 1, 200, {"success": False}), (3, None, 1, 1, 500, "<p>")]
    counts = Observation("tokens")
    judged = vendor.judged_tokens(_pages(spark, "token_list", rows), counts)
    assert judged._jdf.queryExecution().executedPlan().toString().count("parseJson") == 1
    got = {r.position: r.violations for r in judged.collect()}
    assert got == {1: [], 4: [], **{i + 5: [c] for i, (c, _) in enumerate(broken)}, len(items): ["volume_24h_usd", "volume_2h_usd"]}
    assert counts.get == {"dropped": 2, "items": len(items)}


def test_later_responses_replace_token_details(spark, scratch_dir):
    def meta(**fields):
        return {"success": True, "data": fields}

    rows = [
        (1, "A", 1, 1, 200, meta(address="A", name="old", symbol="O", logo_uri="u", extensions={"twitter": "t"})),
        (2, "A", 1, 2, 200, meta(name="new")),  # missing fields overwrite
        (3, "A", 1, 3, 200, {"success": False, "data": {"name": "no"}}),
        (4, "A", 1, 4, 200, meta()),
        (5, "A", 1, 5, 429, None),
        (6, "asked", 1, 1, 200, meta(address="B", name="named", symbol="B")),
        (7, None, 1, 1, 200, meta(name="lost")),
    ]
    pages = _pages(spark, "metadata", rows)
    secure = [(8, "A", 1, 1, 200, {"success": True, "data": {"mutableMetadata": True, "top10HolderPercent": 50}})]
    secure += [(9, "C", 1, 1, 200, {"success": True, "data": {"freezeAuthority": " ", "top10HolderPercent": 50.1}})]
    secure += [(10, "D", 1, 1, 200, {"success": True, "data": {"isToken2022": True, "freezeAuthority": " "}})]
    pages.unionByName(_pages(spark, "security", secure)).write.parquet(f"{scratch_dir}/vendor_responses.parquet")
    profile = "token_address string, name string, symbol string, decimals int, logo_uri string, twitter string, website string, description string, coingecko_id string, created_at timestamp, updated_at timestamp"
    old = dt.datetime(2024, 1, 1)
    stored = [(t, "stored", "S", 6, "logo", None, None, None, None, old, old) for t in ("A", "S")]
    spark.createDataFrame(stored, profile).write.parquet(f"{scratch_dir}/token_profiles.parquet")
    origin = "token_address string, tx_hash string, owner string, block_human_time string, slot long, block_unix_time long, decimals int"
    spark.createDataFrame([("S", "tx", "o", None, 1, 2, 9)], origin).write.parquet(f"{scratch_dir}/token_origins.parquet")
    got = {r.token_address: r for r in responses.token_dimensions_job(spark, scratch_dir).collect()}
    assert {t: (r.name, r.symbol, r.logo_uri, r.twitter, r.decimals) for t, r in got.items()} == {
        "A": ("new", "", None, None, None),
        "B": ("named", "B", None, None, None),
        "S": ("stored", "S", "logo", None, 6),
        "C": (None,) * 5,
        "D": (None,) * 5,
    }
    assert (got["S"].tx_hash, got["S"].profile_updated_at, got["S"].is_token_2022) == ("tx", old, None)
    assert (got["A"].mutable_metadata, got["A"].is_token_2022, got["D"].is_token_2022) == (True, False, True)
    risks = {r.token_address: r.risks for r in responses.token_security_screen(spark, scratch_dir).collect()}
    assert risks == {"A": ["mutable_metadata"], "C": ["top10_holders"]}


def test_trades_are_normalized_once_per_hash(spark):
    def trade(tx, **fields):
        sides = {"base": {"address": "T", "ui_amount": 2, "type_swap": "from"}, "quote": {"address": "Q", "ui_amount": 6, "type_swap": "to"}}
        return {"tx_hash": tx, "block_unix_time": 60, "base_price": 3, **sides} | fields

    items = [
        trade("sell"),
        trade("sell", base_price=99),  # repeated: the first counts
        trade("buy", base={"address": "T", "ui_amount": 2, "type_swap": "to", "nearest_price": 5}, base_price=0, block_unix_time=0),
        trade("quote", base={"address": "T", "ui_amount": None}, quote={"address": "T", "ui_amount": 4, "nearest_price": 0}, quote_price=None),
        trade("other", base={"address": "X", "ui_amount": 1}),
        trade(""),
        trade(None),
    ]
    pages = _pages(spark, "trades", [(1, "W", 1, 1, 200, {"success": True, "data": {"items": items}}), (2, "W", 1, 2, 500, None)])
    found = vendor.trade_items(pages).withColumn("token_address", F.lit("T"))
    rows = vendor.normalize_trades(found, F.lit("2024-04-01").cast("timestamp")).collect()
    assert {r.transaction_hash: (r.transaction_type, r.from_address, r.value_usd, r.timestamp) for r in rows} == {
        "sell": ("SELL", "T", 6.0, dt.datetime(1970, 1, 1, 0, 1)),
        "buy": ("BUY", "Q", 10.0, dt.datetime(2024, 4, 1)),
        "quote": ("BUY", "T", None, dt.datetime(1970, 1, 1, 0, 1)),
        "other": ("UNKNOWN", "Q", None, dt.datetime(1970, 1, 1, 0, 1)),
    }


def test_holder_concentration(spark):
    # Made-up holders for the test: twelve holders of T, supply 1000; U has no supply.
    rows = [("T", f"w{i:02d}", float(100 - i), 1000.0) for i in range(12)] + [("T", "zero", 0.0, 1000.0), ("U", "a", 5.0, None)]
    df = spark.createDataFrame(rows, "token_address string, wallet_address string, holdings_amount double, supply double")
    got = {r.token_address: r for r in holders.holder_concentration(df).collect()}
    assert got["T"].holders == 12
    assert got["T"].top10_pct == sum(100 - i for i in range(10)) / 1000 * 100
    assert got["T"].largest_pct == 10.0
    assert got["U"].top10_pct is None and got["U"].holders == 1


def test_trades_are_parsed_before_they_meet_the_tokens(spark, sf001, monkeypatch):
    monkeypatch.setattr(responses, "TOKENS_AT_ONCE", 3)
    now = F.lit("2024-04-01").cast("timestamp")
    items = vendor.trade_items(responses._responses(spark, sf001, "trades")).drop("token_address")
    pairs = responses._pairs(spark, sf001, due=False)
    found = responses.fetched_trades(spark, sf001, pairs, now)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    paired, parsed = plan.split("Join", 1)
    assert "variant_get" not in paired and "variant_get" in parsed
    expected = vendor.normalize_trades(items.join(pairs, "wallet_address"), now)
    assert found.count() > 0 and found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty()


def test_stored_trades_leave_before_pairs_are_made(spark, sf001, monkeypatch):
    monkeypatch.setattr(responses, "TOKENS_AT_ONCE", 3)
    now = F.lit("2024-04-01").cast("timestamp")
    pairs = responses._pairs(spark, sf001, due=True)
    every = responses.fetched_trades(spark, sf001, pairs, now)
    stored = every.select(*responses.TRADE_KEY).filter(F.crc32("transaction_hash") % 2 == 0)
    stored = materialize(stored.unionByName(stored))
    found = responses.fetched_trades(spark, sf001, pairs, now, stored)
    expected = every.join(stored, responses.TRADE_KEY, "left_anti").select(*every.columns)
    assert 0 < found.count() < every.count() and found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty()
    plan = responses.trade_history_job(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan.split("Generate inline", 1)[0]
