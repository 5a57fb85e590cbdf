"""Hand-worked cases of the rules, on rows built here (all made up for the tests)."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from quarry.functions.time import token_age_days
from quarry.operators import procurement as proc
from quarry.operators import screening
from quarry.operators import signals as sig
from quarry.plans import procurement as plans
from quarry.sources.html import parse_pages


def test_age_counts_whole_days_not_midnights(spark):
    df = spark.createDataFrame([("2024-01-01T23:00:00Z",), ("garbage",), (None,), ("2024-04-03T00:00:00Z",)], "t string")
    got = [r.d for r in df.select(token_age_days(F.col("t"), "2024-01-03 01:00:00").alias("d")).collect()]
    assert got == [1, None, None, -91]


def test_score_ties_go_to_buyers(spark):
    df = spark.createDataFrame([("A", 3, 3), ("B", 2, 5), ("C", 0, 0)], "token_address string, unique_buyers long, unique_sellers long")
    got = {r.token_address: (r.signal_type, r.score) for r in sig.score_signals(df).collect()}
    assert got == {"A": ("most_unique_buyers", 3), "B": ("most_unique_sellers", 5), "C": ("most_unique_buyers", 0)}


def test_alert_text_labels(spark):
    rows = [
        ("T1", "S", "N", 0, 0.0, None, "most_unique_buyers", 3, 1, 7),
        ("T2", "S", "N", 45, 85.0, "@h", "most_unique_sellers", 1, 4, 0),
        ("T3", "S", "N", 400, 49.9, "", "most_unique_buyers", 2, 2, 0),
    ]
    schema = "token_address string, symbol string, name string, token_age_days long, snifscore double, twitter string, signal_type string, unique_buyers long, unique_sellers long, twitter_followers long"
    got = {r.token_address: r for r in sig.alert_text(spark.createDataFrame(rows, schema)).collect()}
    assert (got["T1"].age_label, got["T1"].risk_label) == ("Unknown", "Unknown")
    assert (got["T2"].age_label, got["T2"].risk_label, got["T2"].signal_title) == ("1mo", "Excellent", "Most Unique Sellers")
    assert (got["T3"].age_label, got["T3"].risk_label) == ("1y", "Poor")
    assert "Followers: 7" in got["T1"].message


def test_versions_compare_trimmed_fields(spark):
    values = ["a", "a ", "b", "a", "a"]
    rows = [(i, dt.datetime(2024, 1, 1 + i), "K", v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "id long, timestamp timestamp, code string, f string")
    got = [r.change for r in proc.version_changes(df, "code", ["f"], ["timestamp", "id"]).orderBy("id").collect()]
    assert got == ["new", "skipped", "updated", "updated", "skipped"]


def test_tracking_rules(spark):
    rows = [
        ("A", "  ", 20000.0, 60000.0, 40.0, 100000.0),  # blank logo
        ("B", "l", 20000.0, 60000.0, 40.0, None),  # ratio waived
        ("C", "l", 20000.0, 60000.0, 40.0, 2000000.0),  # ratio 0.03 fails
        ("D", "l", 10000.0, 50000.0, 30.0, 1000000.0),  # every bound exactly met
        ("E", "l", None, 60000.0, 40.0, 0.0),  # NULL liquidity fails
    ]
    schema = "token_address string, logo_uri string, liquidity double, volume_24h_usd double, price_change_24h_percent double, market_cap double"
    df = spark.createDataFrame(rows, schema).withColumns(
        {"created_at": F.current_timestamp(), "symbol": F.lit("S"), "name": F.lit("N")}
    )
    got = {r.token_address: r.volume_mcap_ratio for r in screening.track_tokens(df).collect()}
    assert got == {"B": None, "D": 0.05}


def test_completeness_counts_filled_fields(spark):
    fields = [f"f{i}" for i in range(9)]
    rows = [("all", *["x"] * 9), ("seven", *["x"] * 7, " ", None), ("five", *["x"] * 5, "None", "", None, None), ("none", *[None] * 9)]
    made = spark.createDataFrame(rows, "id string, " + ", ".join(f"{f} string" for f in fields))
    got = {r.id: (r.filled, round(r.share, 3), r.grade) for r in proc.completeness(made, "id", fields).collect()}
    assert got == {
        "all": (9, 1.0, "excellent"),
        "seven": (7, 0.778, "excellent"),
        "five": (5, 0.556, "good"),
        "none": (0, 0.0, "needs_improvement"),
    }


def test_table_profiles_and_page_links(spark):
    long = "<table><tr><th>Contract</th><th>n</th></tr>" + "<tr><td>a</td><td>1</td></tr>" * 10 + "</table>"
    page = f"{long}<table><tr><td>Id</td></tr></table><a name=x>no link</a><a href='/home'>Home</a><a href='/contract/1'> One </a>"
    pages = parse_pages(spark.createDataFrame([(1, page)], "id long, html string"), "html", ["id"], ("tables", "anchors"))
    profile = [(r.rows, r.headers, r.likely_data) for r in proc.profile_tables(pages, ["id"]).orderBy("position").collect()]
    assert profile == [(11, ["Contract", "n"], True), (1, ["Id"], False)]
    links = proc.page_links(pages, ["id"], ("contract", "detail")).collect()
    assert [(r.position, r.href, r.text) for r in links] == [(2, "/contract/1", "One")]


def test_snapshots_that_no_version_cites_are_unconsumed(spark, monkeypatch):
    at = "timestamp '2024-03-01 00:00:00'"
    snapshots = spark.sql(f"select id, {at} - make_dt_interval(0, id) as timestamp, 'contracts' as listing from range(5)")
    cited = {"contracts": [1, 1], "solicitations": [3]}
    monkeypatch.setattr(plans, "_snapshots", lambda spark, root: snapshots)
    monkeypatch.setattr(
        plans, "versions", lambda spark, root, listing, before: spark.createDataFrame([(i,) for i in cited[listing]], "source_bronze_id long")
    )
    assert [r.id for r in plans.unconsumed_snapshots(spark, "").collect()] == [4, 2, 0]
