"""The command line runs a report query and a stored-table job."""

from __future__ import annotations

import os

from quarry.__main__ import main, report_queries
from quarry.plans import tokens


def test_query_to_parquet(spark, sf0001, scratch_dir):
    out = os.path.join(scratch_dir, "screen")
    main(["query", "market_screen", "--root", sf0001, "--out", out])
    got = sorted(map(tuple, spark.read.parquet(out).collect()))
    assert got == sorted(map(tuple, tokens.market_screen(spark, sf0001).collect()))
    assert {"active_tokens_job", "wallet_pnl_job", "contract_versions_job"} <= set(report_queries())


def test_job_updates_store(spark, sf0001, scratch_dir):
    store = os.path.join(scratch_dir, "tables")
    main(["job", "sentiment", "--root", sf0001, "--store", store])
    assert spark.read.parquet(os.path.join(store, "fear_greed")).count() > 0
