"""Procurement listings and detail pages: table rows, listing records, versioned history,
the detail work queue, and fields, links and attachments read from detail pages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions import text as tx
from quarry.functions.time import instant
from quarry.operators.keys import first_by

# Listing headers (exact text) and the columns they fill.
CONTRACT_HEADERS = {
    "Code": "contract_code",
    "Contract Title": "contract_title",
    "Vendor": "vendor",
    "Contract Type": "contract_type",
    "Effective Date": "effective_date",
    "Expiration Date": "expiration_date",
    "Linked Solicitation": "linked_solicitation",
    "Publish Date": "publish_date",
    "Public Solicitation ID": "public_solicitation_id",
}
SOLICITATION_HEADERS = {
    "ID": "solicitation_id",
    "Title": "title",
    "Status": "status",
    "Due / Close Date": "due_close_date",
    "Publish Date UTC-4": "publish_date",
    "Main Category": "main_category",
    "Solicitation Type": "solicitation_type",
    "Issuing Agency": "issuing_agency",
    "Auto opening": "auto_opening",
    "Round #": "round_number",
    "Award Status": "award_status",
    "Procurement Officer / Buyer": "procurement_officer",
    "Authority": "authority",
    "Sub Agency": "sub_agency",
}
CONTRACT_FIELDS = [
    "contract_title",
    "detail_url",
    "vendor",
    "contract_type",
    "effective_date",
    "expiration_date",
    "linked_solicitation",
    "publish_date",
    "public_solicitation_id",
]
SOLICITATION_FIELDS = [
    "title",
    "detail_url",
    "status",
    "due_close_date",
    "publish_date",
    "main_category",
    "solicitation_type",
    "issuing_agency",
    "auto_opening",
    "round_number",
    "award_status",
    "procurement_officer",
    "authority",
    "sub_agency",
]

# Contract detail fields and the element id each is read from. The amount and currency
# ids look swapped on the site; they are kept as the pages name them.
CONTRACT_DETAIL_IDS = [
    ("contract_title", "body_x_rdCtrPubLabel"),
    ("contract_id", "body_x_rdCtrPubCode"),
    ("alternate_id", "body_x_txtCtrRef"),
    ("contract_type", "body_x_rdCtrPubType"),
    ("effective_date", "body_x_rdCtrPubEffDate"),
    ("expiration_date", "body_x_rdCtrPubEndDate"),
    ("contract_amount", "body_x_rdCtrCurrency"),
    ("currency", "body_x_rdCtrPubAmount"),
    ("vendor_name", "body_x_rdCtrPubSupplier"),
    ("procurement_officer", "body_x_selContactId"),
    ("contact_email", "body_x_txtContactEmail"),
    ("agency_org", "body_x_rdCtrPubOrga"),
    ("commodities", "body_x_rdCtrPubFam"),
    ("vsbe_goal_percentage", "body_x_txtCtrVsbeGoalPercentage"),
    ("linked_solicitation", "body_x_selBpmId"),
    ("contract_scope", "body_x_placeholder_contract_190315141153_content"),
    ("documents_available", "body_x_rdPublicDocuments"),
]
CONTRACT_NESTED_TEXT = {"procurement_officer"}
SCOPE_LIMIT = 1000

# Solicitation detail fields: (field, data-iv-control name, how it is read).
SOLICITATION_CONTROLS = [
    ("title", "body_x_tabc_rfp_ext_prxrfp_ext_x_lblLabel", "text"),
    ("solicitation_id", "body_x_tabc_rfp_ext_prxrfp_ext_x_lblProcessCode", "text"),
    ("alternate_id", "body_x_tabc_rfp_ext_prxrfp_ext_x_txtBpmAlternateId", "value"),
    ("lot_number", "body_x_tabc_rfp_ext_prxrfp_ext_x_lblLot", "text"),
    ("round_number", "body_x_tabc_rfp_ext_prxrfp_ext_x_lblRound", "text"),
    ("status", "body_x_tabc_rfp_ext_prxrfp_ext_x_selStatusCode", "nested_text"),
    ("due_date", "body_x_tabc_rfp_ext_prxrfp_ext_x_txtRfpEndDateEst", "value"),
    ("solicitation_type", "body_x_tabc_rfp_ext_prxrfp_ext_x_selRfptypeCode", "nested_text"),
    ("main_category", "body_x_tabc_rfp_ext_prxrfp_ext_x_txtFamLabel", "value"),
    ("issuing_agency", "body_x_tabc_rfp_ext_prxrfp_ext_x_txtOrgaLabel", "value"),
    ("procurement_officer", "body_x_tabc_rfp_ext_prxrfp_ext_x_selContactId_1", "nested_text"),
    ("email", "body_x_tabc_rfp_ext_prxrfp_ext_x_txtContactEmail_1", "value"),
    ("project_cost_class", "body_x_tabc_rfp_ext_prxrfp_ext_x_selPcclasCode", "nested_text"),
    ("mbe_participation_pct", "body_x_tabc_rfp_ext_prxrfp_ext_x_txtBpmMbeGoalPercentage", "percentage"),
    ("solicitation_summary", "body_x_tabc_rfp_ext_prxrfp_ext_x_lblSummary", "text"),
    ("additional_instructions", "body_x_tabc_rfp_ext_prxrfp_ext_x_lblProcess", "text"),
    ("small_business_reserve", "body_x_tabc_rfp_ext_prxrfp_ext_x_cbBpmSbrDesignation", "checkbox"),
]
# Further participation percentages on solicitation pages.
SOLICITATION_PERCENT_CONTROLS = [
    ("asian_american_pct", "body_x_tabc_rfp_ext_prxrfp_ext_x_txtBpmMbeSubAsianAmerican"),
    ("hispanic_american_pct", "body_x_tabc_rfp_ext_prxrfp_ext_x_txtBpmMbeSubHispanicAmerican"),
    ("women_owned_pct", "body_x_tabc_rfp_ext_prxrfp_ext_x_txtBpmMbeSubWomenOwned"),
    ("african_american_pct", "body_x_tabc_rfp_ext_prxrfp_ext_x_txtBpmMbeSubAfricanAmerican"),
    ("dbe_participation_pct", "body_x_tabc_rfp_ext_prxrfp_ext_x_txtBpmDbeGoalPercentage"),
    ("sbe_participation_pct", "body_x_tabc_rfp_ext_prxrfp_ext_x_txtBpmSbeGoalPercentage"),
    ("vsbe_participation_pct", "body_x_tabc_rfp_ext_prxrfp_ext_x_txtBpmVsbeGoalPercentage"),
]
# Label text some fields carry in front of their value.
SOLICITATION_PREFIXES = {
    "title": "Title",
    "solicitation_id": "ID",
    "solicitation_summary": "Solicitation Summary",
    "additional_instructions": "Additional Instructions",
}
LINKS_SECTION = "body_x_tabc_rfp_ext_prxrfp_ext_x_placeholder_rfp_160831232210"
DOCUMENTS_SECTION = "body_x_tabc_rfp_ext_prxrfp_ext_x_phcDoc"


def table_rows(pages: DataFrame, keys: Sequence[str], table_index: int = 10) -> DataFrame:
    """Rows of the page's table at ``table_index`` (document order, nested included):
    header texts, then each later non-blank row's cells padded with '' to the header
    length and the first link per cell. ``row_number`` counts rows from 1 at the header."""
    table = F.try_element_at(F.col("tables"), F.lit(table_index + 1))
    rows = pages.select(*keys, table["rows"].alias("_rows"))
    headers = F.try_element_at(F.col("_rows"), F.lit(1))["cells"]
    body = rows.select(*keys, headers.alias("headers"), F.posexplode("_rows").alias("pos", "row")).filter(
        F.col("pos") >= 1
    )
    pad = F.greatest(F.lit(0), F.size("headers") - F.size("row.cells"))
    return body.filter(F.exists("row.cells", lambda c: c != "")).select(
        *keys,
        (F.col("pos") + 1).cast("int").alias("row_number"),
        "headers",
        F.concat(F.col("row.cells"), F.array_repeat(F.lit(""), pad)).alias("cells"),
        F.concat(F.col("row.hrefs"), F.array_repeat(F.lit(None).cast("string"), pad)).alias("hrefs"),
    )


def _cell(header: str, arr: str = "cells") -> Column:
    idx = F.array_position(F.col("headers"), F.lit(header)).cast("int")
    return F.when(idx > 0, F.try_element_at(F.col(arr), idx))


def listing_records(
    rows: DataFrame, headers: dict[str, str], key: str, title_header: str, origin: str, keys: Sequence[str]
) -> DataFrame:
    """Listing rows as records: headers mapped to columns, the detail link taken from
    the title cell, rows without a key dropped, the first row per key in a snapshot kept."""
    cols = [_cell(h).alias(c) for h, c in headers.items()]
    records = rows.select(
        *keys, "row_number", *cols, tx.resolve_url(_cell(title_header, "hrefs"), origin).alias("detail_url")
    ).filter(F.col(key).isNotNull() & (F.col(key) != ""))
    firsts = first_by(records, [*keys, key], [F.col("row_number")])
    title_col = headers[title_header]
    ordered = [c for c in headers.values() if c not in (key,)]
    ordered.insert(ordered.index(title_col) + 1, "detail_url")
    return firsts.select(*keys, "row_number", key, *ordered)


def version_changes(records: DataFrame, key: str, fields: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Classifies each record against its key's latest version: ``new``, ``updated`` when
    a trimmed field differs (NULL equal to ''), else ``skipped``.

    A skipped record equals the latest version, so comparing with the previous record of
    the key (in snapshot order) is comparing with the latest version: one window per
    key, no self-join with the history."""
    norm = F.struct(*[F.coalesce(tx.strip(F.col(f)), F.lit("")).alias(f) for f in fields])
    w = Window.partitionBy(key).orderBy(*order)
    prev = F.lag(norm).over(w)
    change = F.when(prev.isNull(), F.lit("new")).when(prev != norm, F.lit("updated")).otherwise(F.lit("skipped"))
    return records.withColumn("change", change)


def detail_queue(
    versions: DataFrame, key: str, gold: DataFrame | None, as_of: Column | str, limit: int | None, hours: int = 24
) -> DataFrame:
    """Latest version per key with a detail link that is unprocessed or over ``hours``
    old, newest first (key breaks ties), limited, then minus keys refreshed in gold
    within ``hours``."""
    now = instant(as_of)
    cut = now - F.make_dt_interval(hours=F.lit(hours))
    latest = first_by(versions, [key], [F.col("source_timestamp").desc(), F.col("source_bronze_id").desc()])
    due = latest.filter(
        F.col("detail_url").isNotNull()
        & (F.col("detail_url") != "")
        & (~F.coalesce(F.col("processed"), F.lit(False)) | (F.col("source_timestamp") < cut))
    )
    ordered = due.orderBy(F.col("source_timestamp").desc(), F.col(key))
    if limit is not None:
        ordered = ordered.limit(limit)
    if gold is not None:
        fresh = gold.filter(F.col("last_refreshed") > cut).select(F.col("business_key").alias(key))
        ordered = ordered.join(fresh, key, "left_anti")
    return ordered


def control(attr: str, name: str) -> Column:
    """The first element of the page carrying ``attr`` = ``name``."""
    return F.try_element_at(F.filter("controls", lambda c: (c["attr"] == attr) & (c["name"] == name)), F.lit(1))


def read_control(ctl: Column, nested_text: bool = False) -> Column:
    """Checkbox -> Yes/No by presence of ``checked``; input -> value; select -> selected
    option text; a ``.text`` child when asked; else the element's text. Blank -> NULL."""
    tag = F.lower(ctl["tag"])
    raw = (
        F.when(ctl.isNull(), F.lit(None).cast("string"))
        .when((tag == "input") & (F.lower(ctl["type"]) == "checkbox"), F.when(ctl["checked"], "Yes").otherwise("No"))
        .when(tag == "input", ctl["value"])
        .when(tag == "select", ctl["selected"])
    )
    return tx.blank_to_null(raw.otherwise(ctl["inner_text"] if nested_text else ctl["text"]))


def contract_fields(pages: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The seventeen contract fields read by element id."""
    cols = []
    for field, elem_id in CONTRACT_DETAIL_IDS:
        value = read_control(control("id", elem_id), field in CONTRACT_NESTED_TEXT)
        if field == "contract_scope":
            value = F.when(
                F.length(value) > SCOPE_LIMIT, F.concat(F.substring(value, 1, SCOPE_LIMIT), F.lit("..."))
            ).otherwise(value)
        cols.append(value.alias(field))
    return pages.select(*keys, *cols)


def solicitation_control(name: str) -> Column:
    """By ``data-iv-control``, falling back to an element with that id."""
    return F.coalesce(control("data-iv-control", name), control("id", name))


def percentage(ctl: Column) -> Column:
    """A control's percentage: its value or, where that is blank, its text."""
    return tx.clean_percent(F.coalesce(tx.blank_to_null(tx.strip(ctl["value"])), ctl["text"]))


def solicitation_fields(pages: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Solicitation fields and percentages by control name, label prefixes stripped,
    blank -> NULL; the alternate id comes from the title pattern."""
    cols = []
    for field, name, mode in SOLICITATION_CONTROLS:
        ctl = solicitation_control(name)
        if mode == "text":
            value = tx.strip(ctl["text"])
            if field in SOLICITATION_PREFIXES:
                value = tx.strip_prefix(value, SOLICITATION_PREFIXES[field])
        elif mode == "value":
            value = tx.strip(ctl["value"])
        elif mode == "nested_text":
            value = F.coalesce(ctl["inner_text"], ctl["text"])
        elif mode == "percentage":
            value = percentage(ctl)
        else:
            value = F.when(ctl.isNotNull(), F.when(ctl["checked"], "Yes").otherwise("No"))
        cols.append(tx.blank_to_null(value).alias(field))
    for field, name in SOLICITATION_PERCENT_CONTROLS:
        cols.append(percentage(solicitation_control(name)).alias(field))
    out = pages.select(*keys, "text", *cols)
    return out.withColumn("alternate_id", tx.alternate_id(F.col("title"))).withColumn(
        "bmp_id", F.coalesce(F.col("solicitation_id"), tx.bmp_code(F.col("text")))
    ).drop("text")


def section_links(pages: DataFrame, keys: Sequence[str], section: str, need_text: bool) -> DataFrame:
    """Anchors inside a ``data-context-id`` section with a non-empty link (and text, when
    asked), numbered from 1 in document order."""
    def keep(a: Column) -> Column:
        ok = F.array_contains(a["sections"], section) & a["href"].isNotNull() & (a["href"] != "")
        if need_text:
            ok = ok & (tx.strip(F.coalesce(a["text"], F.lit(""))) != "")
        return ok

    picked = pages.select(*keys, F.posexplode(F.filter("anchors", keep)).alias("pos", "a"))
    return picked.select(
        *keys, (F.col("pos") + 1).cast("int").alias("position"), tx.strip(F.col("a.text")).alias("text"), F.col("a.href").alias("url")
    )


def link_type(text: Column, url: Column) -> Column:
    """rsvp, rfp, external or unknown, first match wins."""
    t = F.lower(F.coalesce(text, F.lit("")))
    return (
        F.when(t.contains("rsvp"), F.lit("rsvp"))
        .when(t.contains("rfp"), F.lit("rfp"))
        .when(url.startswith("http"), F.lit("external"))
        .otherwise(F.lit("unknown"))
    )


def attachment_type(name: Column, url: Column) -> Column:
    """PDF, XLSX, DOC, DWG or unknown, by extension, ignoring case."""
    n = F.lower(F.coalesce(name, F.lit("")))
    u = F.lower(url)
    return (
        F.when(u.contains(".pdf") | n.contains(".pdf"), F.lit("PDF"))
        .when(u.contains(".xls"), F.lit("XLSX"))
        .when(u.contains(".doc"), F.lit("DOC"))
        .when(u.contains(".dwg"), F.lit("DWG"))
        .otherwise(F.lit("unknown"))
    )


def profile_tables(pages: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Row count and header texts of every table; a likely data table has more than 10
    rows and a header naming a contract or an id."""
    t = pages.select(*keys, F.explode("tables").alias("t"))
    headers = F.coalesce(F.try_element_at(F.col("t.rows"), F.lit(1))["cells"], F.array().cast("array<string>"))
    rows = F.size("t.rows")
    likely = (rows > 10) & F.exists(headers, lambda h: F.lower(h).contains("contract") | F.lower(h).contains("id"))
    return t.select(
        *keys,
        F.col("t.position").alias("position"),
        rows.cast("int").alias("rows"),
        headers.alias("headers"),
        likely.alias("likely_data"),
    )


def page_links(pages: DataFrame, keys: Sequence[str], keywords: Sequence[str]) -> DataFrame:
    """Anchors with an href, numbered in document order, whose link contains a keyword
    (case-sensitive)."""
    with_href = F.filter("anchors", lambda a: a["href"].isNotNull())
    hits = pages.select(*keys, F.posexplode(with_href).alias("pos", "a"))
    hit = F.lit(False)
    for k in keywords:
        hit = hit | F.col("a.href").contains(k)
    return hits.filter(hit).select(
        *keys, (F.col("pos") + 1).cast("int").alias("position"), F.col("a.href").alias("href"), tx.strip(F.col("a.text")).alias("text")
    )


def filled(c: Column) -> Column:
    """A field counts as filled unless NULL, blank or the text None."""
    return c.isNotNull() & (tx.strip(c) != "") & (c != "None")


def completeness(records: DataFrame, key: str, fields: Sequence[str]) -> DataFrame:
    """Count and share of filled core fields per record, with a grade."""
    n = sum((filled(F.col(f)).cast("int") for f in fields), F.lit(0))
    return records.select(
        key,
        n.cast("int").alias("filled"),
        (n / F.lit(len(fields))).cast("double").alias("share"),
        F.when(n >= 7, "excellent").when(n >= 5, "good").otherwise("needs_improvement").alias("grade"),
    )
