"""Web archives: writing records with an index, and reading selected records back.

Each task writes one archive of separately compressed records and returns an index row per
record: file, offset, length, URL and payload digest. Readers select in the index first;
the byte ranges they need are then sorted and read together where they lie close.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.text import bound_batches
from quarry.session import materialize, scratch_path
from quarry.sources.tables import read_table

# Smaller payloads are always written whole.
LEAST_REVISIT_BYTES = 1000
# Ranges closer than this are read at once, up to so many bytes.
MOST_GAP, MOST_READ = 64 << 10, 8 << 20
# Bytes of an archive that are read back by one task; beyond so many tasks, each reads several.
SECTION, MOST_TASKS = 32 << 20, 20_000

INDEX = "file string, offset long, length long, url string, digest string, record_type string, page_id long"
RECORD = (
    "page_id long, url string, payload_bytes long, payload_digest string, record_type string, "
    "refers_to long, payload binary"
)
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """File system and inner path of a URI that executors can write to."""
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def encode_record(row, date: str) -> bytes:
    """One compressed record: headers, HTTP headers and, for a response, the payload."""
    payload = b"" if row.html is None else row.html.encode("utf-8", "surrogatepass")
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    revisit = not pd.isna(row.refers_to)
    body = http.encode() + (b"" if revisit else payload)
    head = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>",
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(body),
    }
    if row.page_id is not None:
        head["Page-Id"] = row.page_id
    if row.url is not None:
        head["WARC-Target-URI"] = " ".join(row.url.split())
    if revisit:
        head |= {"WARC-Profile": _REVISIT, "Refers-To-Page-Id": row.refers_to}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return gzip.compress(f"WARC/1.1\r\n{lines}\r\n".encode("utf-8", "surrogatepass") + body + b"\r\n\r\n", 4)


def decode_record(data: bytes) -> tuple:
    """The fields of ``RECORD`` from one compressed record; digests are checked."""
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    lines = head.decode("utf-8", "surrogatepass").split("\r\n")[1:]
    fields = dict(line.split(": ", 1) for line in lines)
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(http.rpartition(b"Content-Length: ")[2])
    digest = base64.b32decode(fields["WARC-Payload-Digest"].partition(":")[2]).hex()
    kind = fields["WARC-Type"]
    if kind == "response" and (len(payload) != size or hashlib.sha1(payload).hexdigest() != digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    page, target = fields.get("Page-Id"), fields.get("Refers-To-Page-Id")
    return page, fields.get("WARC-Target-URI"), size, digest, kind, target, payload if kind == "response" else None


def mark_revisits(pages: DataFrame) -> DataFrame:
    """Add ``refers_to``: the largest page_id with the same payload of 1000 bytes or more.

    It is null for that page itself, for smaller payloads and for payloads that occur once.
    Rows that repeat the largest page_id are all responses."""
    sized = pages.withColumn("payload", F.coalesce(F.col("html").cast("binary"), F.lit(b"")))
    sized = sized.withColumn("same", F.when(F.octet_length("payload") >= LEAST_REVISIT_BYTES, F.sha1("payload")))
    groups = sized.filter("same is not null").groupBy("same").agg(
        F.max("page_id").alias("latest"), F.count("*").alias("n")
    )
    marked = sized.drop("payload").join(groups.filter("n > 1").drop("n"), "same", "left")
    refers = F.when(~F.col("latest").eqNullSafe(F.col("page_id")), F.col("latest"))
    return marked.select("page_id", "url", "html", refers.alias("refers_to"))


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a record for every row of ``pages`` under ``folder``; returns the index.

    ``pages`` has page_id, url, html (null: empty payload) and refers_to. A repeated task
    writes a new file, and only files of finished tasks are in the index."""
    bound_batches(pages.sparkSession)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = open_store(folder)
        store.create_dir(path, recursive=True)
        name, out, offset = f"{uuid.uuid4().hex}.warc.gz", None, 0
        names = [c.split()[0] for c in INDEX.split(", ")]
        try:
            for batch in batches:
                rows = []
                for row in batch.itertuples(index=False):
                    out = out or store.open_output_stream(f"{path}/{name}", compression=None)
                    data = encode_record(row, date)
                    out.write(data)
                    revisit = not pd.isna(row.refers_to)
                    kind = "revisit" if revisit else "response"
                    digest = hashlib.sha1((row.html or "").encode("utf-8", "surrogatepass")).hexdigest()
                    rows.append((f"{folder}/{name}", offset, len(data), row.url, digest, kind, row.page_id))
                    offset += len(data)
                yield pd.DataFrame(rows, columns=names)
        finally:
            if out is not None:
                out.close()

    # Ids travel as text: a null then stays a null in pandas.
    rows = pages.select(F.col("page_id").cast("string"), "url", "html", F.col("refers_to").cast("string"))
    return materialize(rows.mapInPandas(write, INDEX.replace("page_id long", "page_id string")))


def read_ranges(store: fs.FileSystem, path: str, ranges: list[tuple[int, int]]) -> Iterator[bytes]:
    """The bytes of sorted (offset, length) ranges, neighbours read in one go."""
    with store.open_input_file(path) as file:
        at = 0
        while at < len(ranges):
            begin, end, last = ranges[at][0], sum(ranges[at]), at + 1
            while last < len(ranges) and ranges[last][0] - end <= MOST_GAP and sum(ranges[last]) - begin <= MOST_READ:
                end = max(end, sum(ranges[last]))
                last += 1
            data = file.read_at(end - begin, begin)
            for offset, length in ranges[at:last]:
                yield data[offset - begin : offset - begin + length]
            at = last


def read_records(selected: DataFrame, payloads: bool = True) -> DataFrame:
    """The records of the selected index rows; revisits and ``payloads=False`` have none.

    Tasks are made by the bytes to read and not by the rows of the index, which are small: each
    reads whole sections of archives, and hands on its records before it holds many."""
    names = [c.split()[0] for c in RECORD.split(", ")]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file, rows in batch.groupby("file", sort=False):
                store, path = open_store(file)
                ranges = list(zip(rows["offset"].tolist(), rows["length"].tolist(), strict=True))
                made, size = [], 0
                for data in read_ranges(store, path, ranges):
                    *fields, payload = decode_record(data)
                    made.append((*fields, payload if payloads else None))
                    size += len(payload or b"") if payloads else 0
                    if size > MOST_READ:
                        yield pd.DataFrame(made, columns=names)
                        made, size = [], 0
                yield pd.DataFrame(made, columns=names)

    bound_batches(selected.sparkSession)
    section = F.floor(F.col("offset") / SECTION)
    ranges = selected.select("file", "offset", "length", section.alias("section"))
    tasks = min(MOST_TASKS, max(1, ranges.select("file", "section").distinct().count()))
    ranges = ranges.repartition(tasks, "file", "section").sortWithinPartitions("file", "offset")
    fields = RECORD.replace("page_id long", "page_id string").replace("refers_to long", "refers_to string")
    found = ranges.drop("section").mapInPandas(read, fields)
    return found.withColumns({c: F.col(c).cast("long") for c in ("page_id", "refers_to")})


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page, then read all records back and describe them."""
    pages = mark_revisits(read_table(spark, root, "pages", ["page_id", "url", "html"]))
    index = write_archives(pages, scratch_path(spark, "archives"))
    return read_records(index, payloads=False).drop("payload", "url")
