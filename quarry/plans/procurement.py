"""Public procurement: listing snapshots -> listing records -> append-only versioned
history -> detail-page fields, plus page profiling and record quality."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import text as tx
from quarry.functions.time import instant
from quarry.operators import procurement as ops
from quarry.operators.export import cell_text
from quarry.operators.keys import first_by, number_rows
from quarry.plans.common import AS_OF, load
from quarry.session import materialize
from quarry.sources.html import parse_pages

ORIGIN = "https://procure.example.gov"
KINDS = {
    "contracts": {
        "headers": ops.CONTRACT_HEADERS,
        "key": "contract_code",
        "title": "Contract Title",
        "fields": ops.CONTRACT_FIELDS,
        "page_kind": "contract",
    },
    "solicitations": {
        "headers": ops.SOLICITATION_HEADERS,
        "key": "solicitation_id",
        "title": "Title",
        "fields": ops.SOLICITATION_FIELDS,
        "page_kind": "solicitation",
    },
}
SNAPSHOT_KEYS = ["id", "timestamp", "listing"]


def _snapshots(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "listing_snapshots")


def _listing_pages(snapshots: DataFrame, parts=("tables",)) -> DataFrame:
    return parse_pages(
        snapshots.select(*SNAPSHOT_KEYS, F.col("value.raw_html").alias("html")), "html", SNAPSHOT_KEYS, parts
    )


def _rows(spark: SparkSession, root: str, listing: str | None = None, before: str | None = None) -> DataFrame:
    snaps = _snapshots(spark, root)
    if listing is not None:
        snaps = snaps.filter(F.col("listing") == listing)
    if before is not None:
        snaps = snaps.filter(F.col("timestamp") < instant(before))
    return ops.table_rows(_listing_pages(snaps), SNAPSHOT_KEYS)


def _records(spark: SparkSession, root: str, listing: str, before: str | None = None, origin: str = ORIGIN) -> DataFrame:
    kind = KINDS[listing]
    return ops.listing_records(
        _rows(spark, root, listing, before), kind["headers"], kind["key"], kind["title"], origin, SNAPSHOT_KEYS
    )


def page_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot envelopes with HTML size and counts of table and row tags."""
    html = F.col("value.raw_html")
    low = F.lower(html)
    return _snapshots(spark, root).select(
        "id",
        "timestamp",
        "listing",
        F.col("value.url").alias("url"),
        F.col("value.status").alias("status"),
        F.col("value.body_length").alias("body_length"),
        F.length(html).cast("bigint").alias("html_chars"),
        F.regexp_count(low, F.lit("<table")).cast("bigint").alias("table_tags"),
        F.regexp_count(low, F.lit("<tr")).cast("bigint").alias("tr_tags"),
    )


def html_table_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the 11th table of every listing snapshot."""
    return _rows(spark, root).select("id", "row_number", "headers", "cells", "hrefs")


def contract_listings(spark: SparkSession, root: str) -> DataFrame:
    """Contract listing records per snapshot."""
    return _records(spark, root, "contracts").drop("timestamp", "listing")


def solicitation_listings(spark: SparkSession, root: str) -> DataFrame:
    """Solicitation listing records per snapshot."""
    return _records(spark, root, "solicitations").drop("timestamp", "listing")


def resolve_url(spark: SparkSession, root: str, origin: str = ORIGIN) -> DataFrame:
    """Absolute detail links of the title column of every listing row."""
    rows = _rows(spark, root)
    title = F.when(F.col("listing") == "contracts", F.lit("Contract Title")).otherwise(F.lit("Title"))
    idx = F.array_position(F.col("headers"), title).cast("int")
    href = F.when(idx > 0, F.try_element_at(F.col("hrefs"), idx))
    return rows.select("id", "row_number", href.alias("href"), tx.resolve_url(href, origin).alias("detail_url"))


def _changes(spark: SparkSession, root: str, listing: str, before: str | None = None) -> DataFrame:
    kind = KINDS[listing]
    return ops.version_changes(_records(spark, root, listing, before), kind["key"], kind["fields"], ["timestamp", "id"])


def version_changes(spark: SparkSession, root: str) -> DataFrame:
    """New / updated / skipped classification of every contract listing record."""
    return _changes(spark, root, "contracts").select("contract_code", "id", "change")


def versions(spark: SparkSession, root: str, listing: str, before: str | None = None) -> DataFrame:
    """The append-only version history of one listing kind."""
    kind = KINDS[listing]
    changes = _changes(spark, root, listing, before).filter(F.col("change") != "skipped")
    return changes.select(
        kind["key"],
        F.col("id").alias("source_bronze_id"),
        F.col("timestamp").alias("source_timestamp"),
        *kind["fields"],
        "change",
        F.lit(False).alias("processed"),
    )


def contract_versions_job(spark: SparkSession, root: str) -> DataFrame:
    """Contract history: a version whenever one of nine tracked fields changes."""
    return versions(spark, root, "contracts")


def solicitation_versions_job(spark: SparkSession, root: str) -> DataFrame:
    """Solicitation history: a version whenever one of fourteen tracked fields changes."""
    return versions(spark, root, "solicitations")


def unconsumed_snapshots(spark: SparkSession, root: str, before: str = "2024-03-01 00:00:00") -> DataFrame:
    """Snapshots no version cites, given a history built from snapshots before ``before``."""
    cited = versions(spark, root, "contracts", before).select(F.col("source_bronze_id").alias("id")).unionByName(
        versions(spark, root, "solicitations", before).select(F.col("source_bronze_id").alias("id"))
    )
    return (
        _snapshots(spark, root)
        .select("id", "timestamp", "listing")
        .join(cited, "id", "left_anti")
        .orderBy("timestamp", "id")
    )


def _queue(spark: SparkSession, root: str, listing: str, as_of: str) -> DataFrame:
    kind = KINDS[listing]
    hist = versions(spark, root, listing)
    q = ops.detail_queue(hist, kind["key"], None, as_of, None)
    return q.select(
        F.lit(listing).alias("listing"),
        F.col(kind["key"]).alias("business_key"),
        "source_bronze_id",
        "detail_url",
        "source_timestamp",
    )


def detail_queue(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """All due detail work of both listing kinds."""
    return _queue(spark, root, "contracts", as_of).unionByName(_queue(spark, root, "solicitations", as_of))


def _detail_pages(spark: SparkSession, root: str, page_kind: str | None = None) -> DataFrame:
    pages = load(spark, root, "detail_pages").filter(F.col("status") == 200)
    if page_kind is not None:
        pages = pages.filter(F.col("kind") == page_kind)
    return pages


def _parsed_details(pages: DataFrame, parts=("controls", "anchors", "text")) -> DataFrame:
    return parse_pages(pages, "html", ["page_id", "kind", "url", "captured_at"], parts)


def contract_details(spark: SparkSession, root: str) -> DataFrame:
    """Contract fields of every captured contract detail page."""
    parsed = _parsed_details(_detail_pages(spark, root, "contract"), ("controls",))
    return ops.contract_fields(parsed, ["page_id", "url"])


def newest_pages(spark: SparkSession, root: str, listing: str, due: DataFrame) -> DataFrame:
    """Each due record with its newest successful detail page (none: no record).

    Pages are chosen by their ids; only the chosen ones' HTML is joined."""
    pages = _detail_pages(spark, root, KINDS[listing]["page_kind"])
    newest = first_by(
        pages.select(F.col("url").alias("detail_url"), "captured_at", "page_id"),
        ["detail_url"],
        [F.col("captured_at").desc(), F.col("page_id").desc()],
    )
    chosen = due.select("business_key", "detail_url").join(newest, "detail_url")
    found = chosen.join(pages.select("page_id", "captured_at", "html"), ["page_id", "captured_at"])
    return first_by(found, ["business_key"], [F.col("page_id")])


CONTRACT_GOLD_COLUMNS = [name for name, _ in ops.CONTRACT_DETAIL_IDS]


def contract_records(pages: DataFrame, as_of: str) -> DataFrame:
    """Gold records read from contract pages (business_key, detail_url, html)."""
    parsed = parse_pages(pages, "html", ["business_key", "detail_url"], ("controls",))
    fields = ops.contract_fields(parsed, ["business_key", "detail_url"])
    return fields.select(
        F.col("business_key").alias("contract_id"),
        *[c for c in CONTRACT_GOLD_COLUMNS if c != "contract_id"],
        "detail_url",
        instant(as_of).alias("last_refreshed"),
    )


def contract_details_job(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """One gold record per due contract code, from its newest detail page."""
    due = _queue(spark, root, "contracts", as_of)
    return contract_records(newest_pages(spark, root, "contracts", due), as_of)


def solicitation_details(spark: SparkSession, root: str) -> DataFrame:
    """Solicitation fields and percentages of every captured solicitation page."""
    parsed = _parsed_details(_detail_pages(spark, root, "solicitation"), ("controls", "text"))
    return ops.solicitation_fields(parsed, ["page_id", "url"])


def solicitation_records(pages: DataFrame, as_of: str) -> DataFrame:
    """Gold records read from solicitation pages (business_key, detail_url, html): fields,
    percentages, links and attachments (as JSON text)."""
    # Fields, links and attachments all read the parsed pages: parse once.
    parsed = materialize(parse_pages(pages, "html", ["business_key", "detail_url"], ("controls", "anchors", "text")))
    keys = ["business_key", "detail_url"]
    fields = ops.solicitation_fields(parsed, keys).drop("solicitation_id")
    links = ops.section_links(parsed, keys, ops.LINKS_SECTION, need_text=True).withColumn(
        "type", ops.link_type(F.col("text"), F.col("url"))
    )
    docs = ops.section_links(parsed, keys, ops.DOCUMENTS_SECTION, need_text=False).withColumn(
        "type", ops.attachment_type(F.col("text"), F.col("url"))
    )
    link_json = links.groupBy(*keys).agg(
        F.to_json(F.sort_array(F.collect_list(F.struct("position", "text", "url", "type")))).alias("links")
    )
    doc_json = docs.groupBy(*keys).agg(
        F.to_json(F.sort_array(F.collect_list(F.struct("position", F.col("text").alias("name"), "url", "type")))).alias(
            "attachments"
        )
    )
    return (
        fields.join(link_json, keys, "left")
        .join(doc_json, keys, "left")
        .withColumnRenamed("business_key", "solicitation_id")
        .withColumn("last_refreshed", instant(as_of))
    )


def solicitation_details_job(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """One gold record per due solicitation id, from its newest detail page."""
    due = _queue(spark, root, "solicitations", as_of)
    return solicitation_records(newest_pages(spark, root, "solicitations", due), as_of)


RECORDS = {"contracts": contract_records, "solicitations": solicitation_records}


def export_rows(records: DataFrame, extract: str, key: str) -> DataFrame:
    """Gold records as numbered rows of text cells, by id; cells are in column order."""
    cells = F.array(*[cell_text(F.col(f.name), f.dataType) for f in records.schema.fields])
    rows = records.select(F.lit(extract).alias("extract"), F.col(key).alias("record_id"), "detail_url", cells.alias("cells"))
    numbered = number_rows(rows, [F.col("record_id")])
    return numbered.select("extract", F.col("row_number").cast("int"), "record_id", "detail_url", "cells")


def procurement_exports_job(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """All contract and solicitation records as text cells, one extract each."""
    contracts = export_rows(contract_details_job(spark, root, as_of), "contracts", "contract_id")
    solicitations = export_rows(solicitation_details_job(spark, root, as_of), "solicitations", "solicitation_id")
    return contracts.unionByName(solicitations)


def solicitation_links(spark: SparkSession, root: str) -> DataFrame:
    """Typed links of the links section of solicitation pages."""
    parsed = _parsed_details(_detail_pages(spark, root, "solicitation"), ("anchors",))
    links = ops.section_links(parsed, ["page_id"], ops.LINKS_SECTION, need_text=True)
    return links.withColumn("type", ops.link_type(F.col("text"), F.col("url")))


def attachments(spark: SparkSession, root: str) -> DataFrame:
    """Typed documents of the documents section of solicitation pages."""
    parsed = _parsed_details(_detail_pages(spark, root, "solicitation"), ("anchors",))
    docs = ops.section_links(parsed, ["page_id"], ops.DOCUMENTS_SECTION, need_text=False)
    return docs.select(
        "page_id", "position", F.col("text").alias("name"), "url", ops.attachment_type(F.col("text"), F.col("url")).alias("type")
    )


PERCENT_INPUTS = [
    ("data-iv-control", "body_x_tabc_rfp_ext_prxrfp_ext_x_txtBpmMbeSubWomenOwned"),
    ("id", "body_x_txtCtrVsbeGoalPercentage"),
]


def clean_percent(spark: SparkSession, root: str) -> DataFrame:
    """Percentage inputs of detail pages, cleaned to 0-100 with one decimal or NULL."""
    parsed = _parsed_details(_detail_pages(spark, root), ("controls",))
    ctl = F.coalesce(*[ops.control(a, n) for a, n in PERCENT_INPUTS])
    raw = F.when(F.lower(ctl["tag"]) == "input", ctl["value"])
    return (
        parsed.select("page_id", ctl.alias("_c"), raw.alias("raw"))
        .filter(F.col("_c").isNotNull() & (F.lower(F.col("_c.tag")) == "input"))
        .select("page_id", "raw", tx.clean_percent(F.col("raw")).alias("percent"))
    )


def extract_ids(spark: SparkSession, root: str) -> DataFrame:
    """Alternate id from the title and process id from the page of solicitations."""
    parsed = _parsed_details(_detail_pages(spark, root, "solicitation"), ("controls", "text"))
    title = tx.strip(ops.solicitation_control("body_x_tabc_rfp_ext_prxrfp_ext_x_lblLabel")["text"])
    code = tx.blank_to_null(tx.strip(ops.solicitation_control("body_x_tabc_rfp_ext_prxrfp_ext_x_lblProcessCode")["text"]))
    return parsed.select(
        "page_id",
        title.alias("title"),
        tx.alternate_id(title).alias("alternate_id"),
        F.coalesce(code, tx.bmp_code(F.col("text"))).alias("bmp_id"),
    )


def profile_tables(spark: SparkSession, root: str) -> DataFrame:
    """Row count and header of every table on every listing page."""
    return ops.profile_tables(_listing_pages(_snapshots(spark, root)), ["id"])


def page_links(spark: SparkSession, root: str, keywords=("contract", "bpm", "detail")) -> DataFrame:
    """Links on listing and detail pages containing a keyword."""
    listing = parse_pages(
        _snapshots(spark, root).select(F.col("id").alias("page_id"), F.col("value.raw_html").alias("html")),
        "html",
        ["page_id"],
        ("anchors",),
    )
    detail = parse_pages(load(spark, root, "detail_pages", ["page_id", "html"]), "html", ["page_id"], ("anchors",))
    return (
        ops.page_links(listing, ["page_id"], keywords)
        .select(F.lit("listing").alias("source"), "*")
        .unionByName(ops.page_links(detail, ["page_id"], keywords).select(F.lit("detail").alias("source"), "*"))
    )


def latest_versions(spark: SparkSession, root: str, listing: str) -> DataFrame:
    """The current version of every contract or solicitation."""
    newest = [F.col("source_timestamp").desc(), F.col("source_bronze_id").desc()]
    return first_by(versions(spark, root, listing), [KINDS[listing]["key"]], newest)


def contract_solicitations(spark: SparkSession, root: str) -> DataFrame:
    """Each current contract with the solicitation it came from: the linked one, or else the
    public one. A contract whose solicitation is not listed keeps the id."""

    def text(name: str) -> Column:
        return tx.blank_to_null(tx.strip(F.col(name)))

    def day(value: Column) -> Column:
        return F.try_to_timestamp(value, F.lit("MM/dd/yyyy")).cast("date")

    contracts = latest_versions(spark, root, "contracts").select(
        "contract_code",
        text("vendor").alias("vendor"),
        F.coalesce(text("linked_solicitation"), text("public_solicitation_id")).alias("solicitation_id"),
        day(text("effective_date")).alias("_starts"),
    )
    solicitations = latest_versions(spark, root, "solicitations").select(
        text("solicitation_id").alias("solicitation_id"),
        *[text(c).alias(c) for c in ("status", "issuing_agency", "main_category")],
        day(F.substring_index(text("publish_date"), " ", 1)).alias("_published"),
        F.lit(True).alias("_listed"),
    )
    # Ids that differ in white space only are one: the first counts.
    solicitations = first_by(solicitations, ["solicitation_id"], [F.col(c) for c in ("status", "issuing_agency", "main_category", "_published")])
    return contracts.join(solicitations, "solicitation_id", "left").select(
        *("contract_code", "vendor", "solicitation_id"),
        F.coalesce("_listed", F.lit(False)).alias("listed"),
        *("status", "issuing_agency", "main_category"),
        F.date_diff("_starts", "_published").alias("days_to_start"),
    )


def solicitation_profile(spark: SparkSession, root: str) -> DataFrame:
    """Number of current solicitations per status, and their earliest and latest due dates."""
    due = F.try_to_timestamp(tx.strip(F.col("due_close_date")), F.lit("MM/dd/yyyy h:mm:ss a"))
    status = F.coalesce(tx.strip(F.col("status")), F.lit(""))
    return (
        latest_versions(spark, root, "solicitations")
        .groupBy(status.alias("status"))
        .agg(F.count("*").alias("solicitations"), F.min(due).alias("first_due"), F.max(due).alias("last_due"))
    )


def listing_profile(spark: SparkSession, root: str) -> DataFrame:
    """Profile of the latest contract versions: types, top vendors, distinct values
    and effective-date range."""
    latest = latest_versions(spark, root, "contracts")
    types = latest.groupBy(F.coalesce("contract_type", F.lit("")).alias("value")).agg(F.count("*").alias("count"))
    types = types.select(F.lit("contract_type").alias("facet"), "value", "count", F.lit(None).cast("string").alias("count_text"))
    vendors = (
        latest.filter(F.col("vendor").isNotNull())
        .groupBy(F.col("vendor").alias("value"))
        .agg(F.count("*").alias("count"))
        .orderBy(F.col("count").desc(), F.col("value"))
        .limit(5)
        .select(F.lit("top_vendor").alias("facet"), "value", "count", F.lit(None).cast("string").alias("count_text"))
    )
    cols = latest.columns
    counts = latest.agg(*[F.count_distinct(c).alias(c) for c in cols])
    stack = ", ".join(f"'{c}', `{c}`" for c in cols)
    distinct = counts.selectExpr(f"stack({len(cols)}, {stack}) as (value, count)").select(
        F.lit("distinct").alias("facet"), "value", F.col("count").cast("bigint").alias("count"), F.lit(None).cast("string").alias("count_text")
    )
    day = F.try_to_timestamp(F.col("effective_date"), F.lit("MM/dd/yyyy"))
    dated = latest.filter(day.isNotNull()).select(F.struct(day.alias("d"), F.col("effective_date").alias("t")).alias("s"))
    bounds = dated.agg(F.min("s").alias("lo"), F.max("s").alias("hi"))
    dates = bounds.select(
        F.inline(
            F.array(
                F.struct(F.lit("min").alias("value"), F.col("lo.t").alias("count_text")),
                F.struct(F.lit("max").alias("value"), F.col("hi.t").alias("count_text")),
            )
        )
    ).select(F.lit("effective_date").alias("facet"), "value", F.lit(None).cast("bigint").alias("count"), "count_text")
    return types.unionByName(vendors).unionByName(distinct).unionByName(dates)


COMPLETENESS_FIELDS = [
    "contract_title",
    "contract_type",
    "effective_date",
    "expiration_date",
    "contract_amount",
    "vendor_name",
    "procurement_officer",
    "agency_org",
    "contract_scope",
]


def completeness(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Share of nine core fields filled per contract gold record, graded."""
    return ops.completeness(contract_details_job(spark, root, as_of), "contract_id", COMPLETENESS_FIELDS)


# DuckDB statement stating what page_snapshots returns, over views named as the tables.

PAGE_SNAPSHOTS_SQL = """
SELECT id, "timestamp", listing, value.url AS url, value.status AS status, value.body_length AS body_length,
    CAST(length(value.raw_html) AS BIGINT) AS html_chars,
    CAST(len(regexp_extract_all(lower(value.raw_html), '<table')) AS BIGINT) AS table_tags,
    CAST(len(regexp_extract_all(lower(value.raw_html), '<tr')) AS BIGINT) AS tr_tags
FROM listing_snapshots
"""
