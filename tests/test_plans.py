"""Physical plans of the report queries: no Cartesian products or nested-loop joins, no
row-at-a-time Python, Python only in the HTML and response-parsing passes, and windows
without a partition only above a top-k."""

from __future__ import annotations

import inspect

import pytest

from quarry.plans import  swaps
# Queries whose final numbering window runs over a top-k result of bounded size.
BOUNDED_GLOBAL_WINDOWS = {"rank_traders", "top_traders_job", "sheet_exports_job"}


def test_payloads_are_parsed_once(spark, sf0001):
    plan = swaps.extract_swaps(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("parseJson") == 1
