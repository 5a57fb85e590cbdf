"""Values worked out by hand for cells, percentages, ids, holder lists and range checks."""

import json
from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from quarry.functions.text import bmp_code, clean_percent
from quarry.operators import holders
from quarry.operators.export import render_cells
from quarry.sources import vendor


def test_missing_boolean_is_an_empty_cell(spark):
    rows = render_cells(spark.createDataFrame([(None,), (True,), (False,)], "a boolean")).collect()
    assert [r.a for r in rows] == ["", "Yes", "No"]


def test_percentages_and_ids(spark):
    texts = [("0.0005", "BMP #219"), ("25", "bmp# 77 x"), ("5.5 %", "none"), ("101", "BMP12")]
    rows = spark.createDataFrame(texts, "a string, b string").select(clean_percent(F.col("a")), bmp_code(F.col("b")))
    assert [tuple(r) for r in rows.collect()] == [("0.0005", "219"), ("25.0", "77"), ("5.5", None), (None, "12")]


def test_long_holder_lists_stay_whole(spark):
    items = [{"owner": f"w{i}", "ui_amount": 1.0} for i in range(700)]
    body = json.dumps({"success": True, "data": {"items": items, "supply": {"ui_amount": 1000.0}}})
    schema = "request_id int, token_address string, page int, status int, body string, fetched_at timestamp"
    pages = spark.createDataFrame([(1, "t", 1, 200, body, datetime(2024, 1, 1))], schema)
    assert holders.newest_holders(vendor.holder_pages(pages)).count() == 700
