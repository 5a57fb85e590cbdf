"""Swap extraction rules on deliveries built here (payloads made up for the tests)."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from quarry.operators.swaps import clean_swaps, swap_actions
from quarry.sources import webhooks


def _tx(sig, transfers, source="JUPITER", ts=1706000000):
    return {"signature": sig, "source": source, "type": "SWAP", "timestamp": ts, "tokenTransfers": transfers}


def _t(user, mint, amount):
    return {"fromUserAccount": user, "toUserAccount": "x", "mint": mint, "tokenAmount": amount}


def test_extraction_rules(spark):
    t0 = dt.datetime(2024, 2, 1)
    payloads = [
        (1, json.dumps([_tx("s1", [_t("u1", "A", 1.5), _t("m", "X", 2), _t("v", "B", 397.81672)])])),
        (2, json.dumps([_tx("s2", [_t("u2", "C", 3)])])),  # one transfer: swaps C with itself
        (3, json.dumps(_tx("s3", [_t("u3", "A", 1)]))),  # an object, not an array
        (4, "[]"),
        (5, '[{"signature": "s5", "tokenTransfers": [ {"mint": "A"'),  # truncated
        (6, json.dumps([_tx("s6", [_t("u6", "A", 1), _t("u6", "B", 2)], source="PUMP_FUN")])),
        (7, json.dumps([_tx("s7", [_t("u7", "A", 1), _t("u7", "B", 2)], source=None)])),
        (8, json.dumps([_tx("s8", [])])),
        (9, json.dumps([_tx("s9", [_t("u9", "A", 1), _t("u9", "B", 2)], source="pump_fun"), _tx("other", [])])),
        # the same signature redelivered earlier under a larger id: the earlier delivery wins
        (10, json.dumps([_tx("s1", [_t("late", "A", 9), _t("late", "B", 9)])])),
    ]
    rows = [(i, p, t0 + dt.timedelta(hours=(-5 if i == 10 else i))) for i, p in payloads]
    hooks = spark.createDataFrame(rows, "raw_id bigint, payload string, received_at timestamp")
    got = {r.raw_id: r for r in webhooks.extract_swaps(hooks).collect()}
    assert sorted(got) == [1, 2, 9, 10]
    assert got[1].user_address == "u1" and got[1].swapfromtoken == "A" and got[1].swaptotoken == "B"
    assert got[1].swaptoamount == Decimal("397.816720000000000000")
    assert got[2].swapfromtoken == got[2].swaptotoken == "C"
    assert got[1].timestamp == dt.datetime(2024, 1, 23, 8, 53, 20)
    clean = {r.signature: r for r in clean_swaps(webhooks.extract_swaps(hooks, keep=("received_at",))).collect()}
    assert clean["s1"].raw_id == 10 and clean["s1"].user_address == "late"
    actions = sorted((r.signature, r.action, r.token_address) for r in swap_actions(spark.createDataFrame(list(clean.values()))).collect())
    assert ("s2", "buy", "C") in actions and ("s2", "sell", "C") in actions


def test_out_of_range_time_does_not_fail_the_job(spark):
    # A made-up delivery whose timestamp no timestamp type can hold.
    payload = json.dumps([_tx("big", [_t("u", "A", 1), _t("u", "B", 2)], ts=10**17)])
    hooks = spark.createDataFrame([(1, payload)], "raw_id bigint, payload string")
    rows = webhooks.extract_swaps(hooks).collect()
    assert len(rows) == 1 and rows[0].timestamp is None
