"""The HTML pass and the rules read from it, on pages built here (all made up for the
tests): rendered listing rows parse back to their source rows."""

from __future__ import annotations

import html

from pyspark.sql import functions as F

from quarry.operators import procurement as ops
from quarry.sources.html import parse_page, parse_pages

HEADERS = list(ops.CONTRACT_HEADERS)


def _listing_page(rows):
    filler = "".join(f"<table class='l{i}'><tr><td>x{i}</td></tr></table>" for i in range(10))
    head = "<tr>" + "".join(f"<th>{h}</th>" for h in HEADERS) + "</tr>"
    body = ""
    for code, title, href, vendor in rows:
        link = f"<a href='{href}'>{html.escape(title)}</a>" if href else html.escape(title)
        body += f"<tr><td>  {code} </td><td>{link}</td><td>{html.escape(vendor)}</td></tr>"
    body += "<tr><td> </td><td></td></tr>"  # a blank row, skipped
    return f"<html><body>{filler}<div><table>{head}{body}</table></div></body></html>"


def test_listing_rows_round_trip(spark):
    rows = [
        ("MC1", "Roads & Bridges", "/ctr/1", "Acme Ltd."),
        ("MC2", "Cafés Ünïcode", "https://other.example/2", "Zed"),
        ("MC2", "repeated code keeps first", None, "Later"),
        ("", "no code is dropped", "/ctr/9", "Nobody"),
    ]
    pages = spark.createDataFrame([(1, _listing_page(rows))], "id bigint, html string")
    parsed = parse_pages(pages, "html", ["id"], ("tables",))
    table = ops.table_rows(parsed, ["id"])
    got = table.orderBy("row_number").collect()
    assert [r.row_number for r in got] == [2, 3, 4, 5]
    assert got[0].headers == HEADERS
    assert got[0].cells[:3] == ["MC1", "Roads & Bridges", "Acme Ltd."]
    assert got[0].cells[3:] == [""] * (len(HEADERS) - 3)
    assert got[0].hrefs[1] == "/ctr/1"
    records = ops.listing_records(table, ops.CONTRACT_HEADERS, "contract_code", "Contract Title", "https://site", ["id"])
    recs = {r.contract_code: r for r in records.collect()}
    assert set(recs) == {"MC1", "MC2"}
    assert recs["MC1"].detail_url == "https://site/ctr/1"
    assert recs["MC2"].detail_url == "https://other.example/2"
    assert recs["MC2"].contract_title == "Cafés Ünïcode"
    assert recs["MC1"].contract_type == ""


def test_too_few_tables_gives_no_rows(spark):
    pages = spark.createDataFrame([(1, "<table><tr><td>a</td></tr></table>"), (2, None)], "id bigint, html string")
    parsed = parse_pages(pages, "html", ["id"], ("tables",))
    assert ops.table_rows(parsed, ["id"]).count() == 0


def test_nested_cells_follow_start_tag_order():
    page = parse_page("<table><tr><th>A</th></tr><tr><td>o<table><tr><td>n</td></tr></table></td><td>z</td></tr></table>")
    outer = page["tables"][0]["rows"]
    assert [r["cells"] for r in outer] == [["A"], ["on", "n", "z"], ["n"]]


def test_contract_fields_and_links(spark):
    # A made-up contract detail page.
    page = (
        "<form><span id='body_x_rdCtrPubLabel'>  Title  </span><span id='body_x_rdCtrPubCode'>PAGE-CODE</span>"
        "<input id='body_x_txtCtrRef' value='  '/><div id='body_x_selContactId'><div class='text'>R. Q</div></div>"
        "<select id='body_x_selBpmId'><option>--</option><option selected>BPM1</option></select>"
        f"<div id='body_x_placeholder_contract_190315141153_content'><p>{'w' * 1200}</p></div>"
        "<input type='checkbox' id='body_x_rdPublicDocuments' checked/></form>"
    )
    pages = spark.createDataFrame([(5, page)], "page_id bigint, html string")
    parsed = parse_pages(pages, "html", ["page_id"], ("controls",))
    r = ops.contract_fields(parsed, ["page_id"]).first()
    assert r.contract_title == "Title"
    assert r.contract_id == "PAGE-CODE"
    assert r.alternate_id is None
    assert r.procurement_officer == "R. Q"
    assert r.linked_solicitation == "BPM1"
    assert r.documents_available == "Yes"
    assert len(r.contract_scope) == 1003 and r.contract_scope.endswith("...")
    assert r.vendor_name is None


def test_section_links_and_types(spark):
    # A made-up solicitation page.
    page = (
        f"<div data-context-id='{ops.LINKS_SECTION}'><a href='https://x/rsvp'>RSVP here</a>"
        "<a href='/r'>View RFP</a><a href='http://ext'>Site</a><a href='/o'>Other</a><a href=''>empty</a>"
        "<a href='/t'>  </a></div>"
        f"<div data-context-id='{ops.DOCUMENTS_SECTION}'><a href='/a.PDF'>A</a><a href='/b.xlsx'>B</a>"
        "<a href='/c.docx'>C</a><a href='/d.dwg'>D</a><a href='/e.txt'>E</a></div>"
    )
    pages = spark.createDataFrame([(9, page)], "page_id bigint, html string")
    parsed = parse_pages(pages, "html", ["page_id"], ("anchors",))
    links = ops.section_links(parsed, ["page_id"], ops.LINKS_SECTION, need_text=True)
    typed = [r.type for r in links.withColumn("type", ops.link_type(F.col("text"), F.col("url"))).orderBy("position").collect()]
    assert typed == ["rsvp", "rfp", "external", "unknown"]
    docs = ops.section_links(parsed, ["page_id"], ops.DOCUMENTS_SECTION, need_text=False)
    kinds = [r.t for r in docs.select(ops.attachment_type(F.col("text"), F.col("url")).alias("t"), "position").orderBy("position").collect()]
    assert kinds == ["PDF", "XLSX", "DOC", "DWG", "unknown"]


def test_text_rules(spark):
    from quarry.functions import text as tx

    df = spark.createDataFrame(
        [("25 %",), ("-5",), ("1.2.3",), ("150",), ("n/a",), ("",), ("5.5",), (None,)], "raw string"
    )
    got = [r.p for r in df.select(tx.clean_percent(F.col("raw")).alias("p")).collect()]
    assert got == ["25.0", "5.0", None, None, None, None, "5.5", None]
    ids = spark.createDataFrame([("24-0123-RFP Road",), ("no id here",), (None,)], "t string")
    assert [r.a for r in ids.select(tx.alternate_id(F.col("t")).alias("a")).collect()] == ["24-0123", None, None]
    text = spark.createDataFrame([("see bmp# 219609 online",), ("nothing",)], "t string")
    assert [r.b for r in text.select(tx.bmp_code(F.col("t")).alias("b")).collect()] == ["219609", None]


def test_percentage_falls_back_to_text(spark):
    rows = [(("25%", "5%"),), ((" ", "7.5 %"),), ((None, "12"),), ((None, None),)]
    table = spark.createDataFrame(rows, "c struct<value: string, text: string>")
    got = [r[0] for r in table.select(ops.percentage(table.c)).collect()]
    assert got == ["25.0", "7.5", "12.0", None]
