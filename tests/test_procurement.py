"""Detail work that listing versions make due."""

import datetime as dt
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from quarry.operators.keys import number_rows
from quarry.plans import procurement


def test_every_due_version_is_queued(spark, monkeypatch):
    def history(spark, root, listing, before=None):
        start = datetime(2024, 1, 1)
        rows = [(f"K{i}", i, f"http://a/{i}" if i else None, start + timedelta(hours=i), False) for i in range(71)]
        key = procurement.KINDS[listing]["key"]
        return spark.createDataFrame(
            rows, f"{key} string, source_bronze_id long, detail_url string, source_timestamp timestamp, processed boolean"
        )

    monkeypatch.setattr(procurement, "versions", history)
    due = {(r.listing, r.business_key) for r in procurement.detail_queue(spark, "").collect()}
    assert due == {(listing, f"K{i}") for listing in procurement.KINDS for i in range(1, 71)}


def test_contracts_with_their_solicitations(spark, monkeypatch):
    # Made-up versions for the test.
    contracts = spark.createDataFrame(
        [
            ("C1", " Acme ", " S1 ", "S2", "03/10/2024"),
            ("C2", None, " ", "S2", "03/01/2024"),
            ("C3", "", "gone", "S1", "03/01/2024"),
            ("C4", "x", None, None, "soon"),
            ("C5", "x", "s1", None, None),
        ],
        "contract_code string, vendor string, linked_solicitation string, public_solicitation_id string, effective_date string",
    )
    solicitations = spark.createDataFrame(
        [
            ("S1", "Open ", "DOT", "\t", "03/01/2024 11:59:00 PM", "04/01/2024 2:00:00 PM"),
            ("S2", None, "", "IT", "03/05/2024 1:00:00 AM", "12/31/2023 12:00:00 AM"),
            ("S3", "Open", None, None, None, "tomorrow"),
            ("S4", "Open", None, None, None, "02/01/2024 12:30:00 AM"),
        ],
        "solicitation_id string, status string, issuing_agency string, main_category string, publish_date string, due_close_date string",
    )
    tables = {"contracts": contracts, "solicitations": solicitations}
    monkeypatch.setattr(procurement, "latest_versions", lambda spark, root, listing: tables[listing])
    assert {tuple(r) for r in procurement.contract_solicitations(spark, "").collect()} == {
        ("C1", "Acme", "S1", True, "Open", "DOT", None, 9),
        ("C2", None, "S2", True, None, None, "IT", -4),
        ("C3", None, "gone", False, None, None, None, None),
        ("C4", "x", None, False, None, None, None, None),
        ("C5", "x", "s1", False, None, None, None, None),
    }
    first, last = dt.datetime(2024, 2, 1, 0, 30), dt.datetime(2024, 4, 1, 14)
    midnight = dt.datetime(2023, 12, 31)
    assert {tuple(r) for r in procurement.solicitation_profile(spark, "").collect()} == {("Open", 3, first, last), ("", 1, midnight, midnight)}


def test_rows_are_numbered_over_all_partitions(spark):
    rows = spark.range(5000).select(F.hash("id").alias("v"), "id").repartition(7)
    numbered = number_rows(rows, [F.desc("v"), F.col("id")])
    ranked = sorted(((-r.v, r.id, r.row_number) for r in numbered.collect()))
    assert [r[2] for r in ranked] == list(range(1, 5001))
    assert number_rows(rows.limit(0), [F.col("v")]).count() == 0


def test_exported_rows_have_no_gap(spark, sf001):
    rows = procurement.procurement_exports_job(spark, sf001).collect()
    for extract, job in (("contracts", procurement.contract_details_job), ("solicitations", procurement.solicitation_details_job)):
        own = sorted((r for r in rows if r.extract == extract), key=lambda r: r.record_id)
        assert [r.row_number for r in own] == list(range(1, len(own) + 1))
        records = job(spark, sf001)
        assert len(own) == records.count()
        assert {len(r.cells) for r in own} == {len(records.columns)}
        assert all(c is not None for r in own for c in r.cells)
