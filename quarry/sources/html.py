"""Landed HTML pages to columnar page structure, in one Arrow-batched pass.

The standard library's ``html.parser`` runs inside ``mapInArrow`` over batches of pages
(so the pass is partitioned and parallel like any scan) and emits, per page:

- ``tables``: every ``table`` in document order, nested ones included; each with all its
  ``tr`` (nested included), each row with its ``th``/``td`` cell texts and the first
  link inside each cell;
- ``controls``: every element carrying an ``id``, ``data-iv-control`` or
  ``data-context-id`` attribute, with what the extraction rules read from it;
- ``anchors``: every link in document order with its text and the ``data-context-id``
  sections that enclose it;
- ``text``: the page's text nodes concatenated.

A text is the concatenation of an element's text nodes, each stripped of surrounding
white space, with entities decoded. Everything downstream is a Column expression.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from html.parser import HTMLParser

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Ship this module's parser with the task instead of importing it on the executors, so
# the Arrow pass runs wherever the session runs, whether or not the package is installed
# on the workers.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Pages per Arrow batch handed to a Python worker. A batch holds whole pages in memory,
# so the count is kept small (Spark's default of 10,000 large pages would be gigabytes).
PAGES_PER_BATCH = 256
ARROW_BATCH_CONF = "spark.sql.execution.arrow.maxRecordsPerBatch"

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
KEY_ATTRS = ("id", "data-iv-control", "data-context-id")

ROW_TYPE = pa.struct([("cells", pa.list_(pa.string())), ("hrefs", pa.list_(pa.string()))])
TABLE_TYPE = pa.struct([("position", pa.int32()), ("rows", pa.list_(ROW_TYPE))])
CONTROL_TYPE = pa.struct(
    [
        ("attr", pa.string()),
        ("name", pa.string()),
        ("tag", pa.string()),
        ("type", pa.string()),
        ("value", pa.string()),
        ("checked", pa.bool_()),
        ("text", pa.string()),
        ("inner_text", pa.string()),
        ("selected", pa.string()),
    ]
)
ANCHOR_TYPE = pa.struct([("href", pa.string()), ("text", pa.string()), ("sections", pa.list_(pa.string()))])

SPARK_TYPES = {
    "tables": "array<struct<position: int, rows: array<struct<cells: array<string>, hrefs: array<string>>>>>",
    "controls": "array<struct<attr: string, name: string, tag: string, type: string, value: string, "
    "checked: boolean, text: string, inner_text: string, selected: string>>",
    "anchors": "array<struct<href: string, text: string, sections: array<string>>>",
    "text": "string",
}
ARROW_TYPES = {
    "tables": pa.list_(TABLE_TYPE),
    "controls": pa.list_(CONTROL_TYPE),
    "anchors": pa.list_(ANCHOR_TYPE),
    "text": pa.string(),
}


class _Node:
    __slots__ = ("tag", "kind", "ref", "parts", "first_href", "section", "controls", "targets")

    def __init__(self, tag: str, section: str | None):
        self.tag = tag
        self.kind: str | None = None
        self.ref = None
        self.parts: list[str] | None = None
        self.first_href: str | None = None
        self.section = section
        self.controls: list[dict] = []
        self.targets: list[tuple[dict, str]] = []


class PageParser(HTMLParser):
    """Collects tables, controls, anchors and text of one page."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.stack: list[_Node] = []
        self.tables: list[dict] = []
        self.controls: list[dict] = []
        self.anchors: list[dict] = []
        self.text: list[str] = []
        self.collectors: list[list[str]] = []

    def _collect(self, node: _Node) -> None:
        if node.parts is None:
            node.parts = []
            self.collectors.append(node.parts)

    def handle_starttag(self, tag, attrs):
        attrs = {k: (v if v is not None else "") for k, v in attrs}
        void = tag in VOID
        node = _Node(tag, attrs.get("data-context-id"))
        classes = attrs.get("class", "").split()
        for open_node in self.stack:
            for ctl in open_node.controls:
                if "text" in classes and not ctl["_inner"]:
                    ctl["_inner"] = True
                    node.targets.append((ctl, "inner_text"))
                if tag == "option" and "selected" in attrs and not ctl["_selected"]:
                    ctl["_selected"] = True
                    node.targets.append((ctl, "selected"))
        if tag == "table":
            node.kind = "table"
            node.ref = {"position": len(self.tables), "rows": []}
            self.tables.append(node.ref)
        elif tag == "tr":
            node.kind = "tr"
            node.ref = {"cells": [], "hrefs": []}
            for open_node in self.stack:
                if open_node.kind == "table":
                    open_node.ref["rows"].append(node.ref)
        elif tag in ("td", "th"):
            # A row's cells are all th/td inside it, nested ones included, in start-tag
            # order: reserve this cell's slot in every open row now, fill it at close.
            node.kind = "cell"
            node.ref = []
            for open_node in self.stack:
                if open_node.kind == "tr":
                    open_node.ref["cells"].append("")
                    open_node.ref["hrefs"].append(None)
                    node.ref.append((open_node.ref, len(open_node.ref["cells"]) - 1))
        elif tag == "a":
            node.kind = "a"
            href = attrs.get("href")
            sections = [n.section for n in self.stack if n.section is not None]
            if node.section is not None:
                sections.append(node.section)
            node.ref = {"href": href, "text": None, "sections": sections}
            self.anchors.append(node.ref)
            if href is not None:
                for open_node in self.stack:
                    if open_node.kind == "cell" and open_node.first_href is None:
                        open_node.first_href = href
        for attr in KEY_ATTRS:
            if attr in attrs:
                ctl = {
                    "attr": attr,
                    "name": attrs[attr],
                    "tag": tag,
                    "type": attrs.get("type"),
                    "value": attrs.get("value"),
                    "checked": "checked" in attrs,
                    "text": None if not void else "",
                    "inner_text": None,
                    "selected": None,
                    "_inner": False,
                    "_selected": False,
                }
                self.controls.append(ctl)
                node.controls.append(ctl)
        if void:
            for ctl, field in node.targets:
                ctl[field] = ""
            return
        if node.kind in ("cell", "a") or node.controls or node.targets:
            self._collect(node)
        self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if tag in VOID:
            return
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i].tag == tag:
                while len(self.stack) > i:
                    self._close(self.stack.pop())
                return

    def _close(self, node: _Node) -> None:
        text = None
        if node.parts is not None:
            for k in range(len(self.collectors) - 1, -1, -1):
                if self.collectors[k] is node.parts:
                    del self.collectors[k]
                    break
            text = "".join(node.parts)
        if node.kind == "cell":
            for row, i in node.ref:
                row["cells"][i] = text
                row["hrefs"][i] = node.first_href
        elif node.kind == "a":
            node.ref["text"] = text
        for ctl in node.controls:
            ctl["text"] = text
        for ctl, field in node.targets:
            ctl[field] = text

    def handle_data(self, data):
        self.text.append(data)
        s = data.strip()
        if s:
            for parts in self.collectors:
                parts.append(s)

    def result(self) -> dict:
        while self.stack:
            self._close(self.stack.pop())
        for ctl in self.controls:
            ctl.pop("_inner", None)
            ctl.pop("_selected", None)
        return {"tables": self.tables, "controls": self.controls, "anchors": self.anchors, "text": "".join(self.text)}


def parse_page(html: str | None) -> dict:
    """Structure of one page, up to where its HTML can be read; empty for NULL."""
    if html is None:
        return {"tables": [], "controls": [], "anchors": [], "text": None}
    parser = PageParser()
    try:
        parser.feed(html)
        parser.close()
    except (AssertionError, ValueError, IndexError, KeyError):
        pass  # what was read before the fault is kept
    return parser.result()


def parse_pages(df: DataFrame, html_col: str, keep: Sequence[str], parts: Sequence[str] = tuple(SPARK_TYPES)) -> DataFrame:
    """Adds the requested ``parts`` of each page's structure to the ``keep`` columns.

    Runs as one ``mapInArrow`` over the input partitions; only ``keep`` and the HTML
    column are shipped to Python, at most ``PAGES_PER_BATCH`` pages at a time (the
    session's Arrow batch size is lowered to that if it is larger)."""
    keep = list(keep)
    parts = list(parts)
    spark = df.sparkSession
    current = int(spark.conf.get(ARROW_BATCH_CONF, "10000"))
    if current <= 0 or current > PAGES_PER_BATCH:
        spark.conf.set(ARROW_BATCH_CONF, str(PAGES_PER_BATCH))
    source = df.select(*keep, html_col)
    out_fields = [f for f in source.schema.fields if f.name in keep]
    schema_ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in out_fields)
    schema_ddl += ", " + ", ".join(f"`{p}` {SPARK_TYPES[p]}" for p in parts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pages = batch.column(html_col).to_pylist()
            parsed = [parse_page(h) for h in pages]
            arrays = [batch.column(k) for k in keep]
            names = list(keep)
            for p in parts:
                arrays.append(pa.array([page[p] for page in parsed], type=ARROW_TYPES[p]))
                names.append(p)
            yield pa.RecordBatch.from_arrays(arrays, names=names)

    return source.mapInArrow(run, schema_ddl)
