"""Lines repeated across documents, found by a sharded minimal perfect hash.

Every long enough line has a 128-bit hash of its key. The hashes found in several documents are
dealt to shards. A shard gives each of its hashes a place of its own (a minimal perfect hash:
no gaps, and a few bits per line) and keeps there a fingerprint, the number of documents and
the largest document id. Documents send the hashes of their lines to the shards, which look
them up in these arrays; no line's text is joined or sent anywhere.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quarry.llm.text import bound_batches, mix
from quarry.session import materialize
from quarry.sources.tables import read_table

SPACE = " \t\n\x0b\x0c\r"
# Hashes per shard (0.5 MB of arrays), and the tasks that share the look-ups of one shard, so
# that a line found in very many documents keeps none of them busy for long.
SHARD_LINES, SHARES = 20_000, 16
# Bits per hash still without a place, on every level of the minimal perfect hash.
LOAD = 2
# Stands for a missing document id; smaller than all others.
NO_ID = -(2**63)

KEYS = "high long, low long, doc_id long"
ARRAYS = "sizes array<int>, bits binary, prints array<long>, documents array<long>, last array<long>"


def line_hashes(lines: list[str], least_chars: int) -> dict[bytes, list[int]]:
    """Hashes of all keys of at least ``least_chars`` characters, and where their lines are.

    A line's key is the line without white space at its ends and with A-Z lower-cased."""
    found: dict[bytes, list[int]] = {}
    for i, line in enumerate(lines):
        if len(line) >= least_chars and len(key := line.strip(SPACE)) >= least_chars:
            # On bytes, lower() changes A-Z only.
            made = blake2b(key.encode("utf-8", "surrogatepass").lower(), digest_size=16).digest()
            found.setdefault(made, []).append(i)
    return found


def _spots(high: np.ndarray, low: np.ndarray, level: int, size: int) -> np.ndarray:
    """Where a level puts hashes."""
    return (mix(high + mix(low + np.uint64(level))) % np.uint64(size)).astype(np.int64)


class PerfectHash:
    """Places 0 to n - 1 for n distinct hashes.

    Each level has a row of bits. A hash that is alone at its spot is placed there, all others
    go to the next level. A hash's place is the number of set bits before its own."""

    def __init__(self, sizes: list[int], bits: np.ndarray):
        self.sizes, self.bits = sizes, bits
        self.before = np.cumsum(bits, dtype=np.int64) - bits

    @classmethod
    def build(cls, high: np.ndarray, low: np.ndarray) -> PerfectHash:
        sizes, rows = [], []
        while len(high):
            size = LOAD * len(high)
            spots = _spots(high, low, len(sizes), size)
            alone = np.bincount(spots, minlength=size) == 1
            sizes.append(size)
            rows.append(alone)
            rest = ~alone[spots]
            high, low = high[rest], low[rest]
        return cls(sizes, np.concatenate(rows) if rows else np.zeros(0, bool))

    def places(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """The place of each hash. One that was not built in gets -1 or another one's place."""
        found = np.full(len(high), -1)
        left, start = np.arange(len(high)), 0
        for level, size in enumerate(self.sizes):
            spots = start + _spots(high[left], low[left], level, size)
            here = self.bits[spots]
            found[left[here]] = self.before[spots[here]]
            left, start = left[~here], start + size
        return found


def _build_shard(key: tuple, group: pa.Table) -> pa.Table:
    high, low = (group.column(c).to_numpy().view(np.uint64) for c in ("high", "low"))
    made = PerfectHash.build(high, low)
    order = np.argsort(made.places(high, low))
    shard = pa.array([key[0].as_py()], pa.int32())
    arrays = [
        pa.array([made.sizes], pa.list_(pa.int32())),
        pa.array([np.packbits(made.bits).tobytes()], pa.binary()),
        *[pa.array([group.column(c).to_numpy()[order]], pa.list_(pa.int64())) for c in ("low", "documents", "last")],
    ]
    return pa.Table.from_arrays([shard, *arrays], ["shard", "sizes", "bits", "prints", "documents", "last"])


def line_index(keys: DataFrame) -> DataFrame:
    """One row of arrays per shard over the lines of two or more documents.

    ``keys`` has one row (high, low, doc_id) per document and line hash. Lines of a single
    document are never looked for, so they are left out."""
    found = keys.groupBy("high", "low").agg(F.count("*").alias("documents"), F.max("doc_id").alias("last"))
    found = materialize(found.filter("documents > 1"))
    tasks = int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shards = max(-(-found.count() // SHARD_LINES), -(-4 * tasks // SHARES))
    dealt = found.withColumn("shard", F.pmod("high", F.lit(shards)).cast("int"))
    index = dealt.groupBy("shard").applyInArrow(_build_shard, f"shard int, {ARRAYS}")
    return index.withColumn("shards", F.lit(shards))


def _look_up(least_documents: int):
    """Hashes of lines to drop, from rows ordered so that a shard's arrays precede its look-ups."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, table = None, {}
        for batch in batches:
            shards = batch.column("shard").to_numpy()
            arrays = batch.column("bits").is_valid().to_numpy(zero_copy_only=False)
            high, low = (batch.column(c).fill_null(0).to_numpy() for c in ("high", "low"))
            ids = batch.column("doc_id").fill_null(0).to_numpy()
            cuts = np.flatnonzero(np.concatenate([[True], (shards[1:] != shards[:-1]) | arrays[1:] | arrays[:-1]]))
            for a, b in zip(cuts, [*cuts[1:], batch.num_rows], strict=True):
                if arrays[a]:
                    row = batch.slice(a, 1)
                    sizes = row.column("sizes").flatten().to_pylist()
                    bits = np.unpackbits(np.frombuffer(row.column("bits")[0].as_py(), np.uint8), count=sum(sizes))
                    table = {c: row.column(c).flatten().to_numpy() for c in ("prints", "documents", "last")}
                    shard, table["hash"] = shards[a], PerfectHash(sizes, bits.astype(bool))
                elif shards[a] == shard:
                    place = table["hash"].places(high[a:b].view(np.uint64), low[a:b].view(np.uint64))
                    drop = (place >= 0) & (table["prints"][place] == low[a:b])
                    drop &= (table["documents"][place] >= least_documents) & (table["last"][place] != ids[a:b])
                    if drop.any():
                        yield pa.RecordBatch.from_arrays([pa.array(ids[a:b][drop]), pa.array(high[a:b][drop])], ["doc_id", "high"])

    return run


def drop_repeated_lines(
    docs: DataFrame, least_documents: int = 5, least_chars: int = 40, text: str = "text", key: str = "doc_id"
) -> DataFrame:
    """Drop lines found in ``least_documents`` or more documents, but for the one with the
    largest id.

    Texts are split at line feeds; a null text counts as one empty line. Lines are equal if
    their keys are (:func:`line_hashes`); those with shorter keys than ``least_chars`` always
    stay. The text becomes its remaining lines; ``n_lines`` (before) and ``n_dropped`` are
    appended, and replace input columns of these names; all others pass unchanged. Each row
    counts as a document, repeated rows too; a null id counts as smaller than all others, and
    rows that share the largest id all keep their lines."""
    bound_batches(docs.sparkSession)
    docs = docs.drop("n_lines", "n_dropped")
    # Packed, so that no input column can clash with those used here.
    rows = docs.select(F.coalesce(F.col(key).cast("long"), F.lit(NO_ID)).alias("doc_id"), F.struct("*").alias("row"))

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, ids = [], []
            for number, value in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                made = line_hashes((value or "").split("\n"), least_chars)
                found.extend(made)
                ids.extend([number] * len(made))
            high, low = np.frombuffer(b"".join(found), np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays([pa.array(high), pa.array(low), pa.array(ids, pa.int64())], ["high", "low", "doc_id"])

    keys = materialize(rows.select("doc_id", F.col("row")[text].alias("text")).mapInArrow(hashes, KEYS))
    index = materialize(line_index(keys))
    shards = (index.select("shards").first() or [1])[0]
    share = F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))).alias("share")
    arrays = index.drop("shards").select("*", share)
    asked = keys.select(
        "*", F.pmod("high", F.lit(shards)).cast("int").alias("shard"), F.pmod(F.xxhash64("doc_id"), F.lit(SHARES)).cast("int").alias("share")
    )
    both = arrays.unionByName(asked, allowMissingColumns=True).repartition("shard", "share")
    dropped = both.sortWithinPartitions("shard", F.col("bits").isNull()).mapInArrow(_look_up(least_documents), "doc_id long, high long")
    # Grows with the documents, so it is never sent to all workers: the join always sorts.
    dropped = dropped.groupBy("doc_id").agg(F.collect_set("high").alias("dropped")).hint("merge")

    schema = StructType([*docs.schema.fields, *StructType.fromDDL("n_lines long, n_dropped long").fields])
    kind = to_arrow_schema(docs.select(text).schema).field(0).type

    def remaining(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts, gone = [], [], []
            row = batch.column("row")
            for value, drop in zip(row.field(text).to_pylist(), batch.column("dropped").to_pylist(), strict=True):
                lines, out = (value or "").split("\n"), set()
                if drop:
                    wanted = set(drop)
                    for made, places in line_hashes(lines, least_chars).items():
                        if int.from_bytes(made[:8], "little", signed=True) in wanted:
                            out.update(places)
                texts.append("\n".join(line for i, line in enumerate(lines) if i not in out) if out else value or "")
                counts.append(len(lines))
                gone.append(len(out))
            made = {text: pa.array(texts, kind), "n_lines": pa.array(counts, pa.int64()), "n_dropped": pa.array(gone, pa.int64())}
            columns = [made[n] if n in made else row.field(n) for n in schema.names]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return rows.join(dropped, "doc_id", "left").mapInArrow(remaining, schema)


def deduplicated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Lines and dropped lines of every document, and a digest of the text that stays."""
    docs = read_table(spark, root, "documents", ["doc_id", "text"])
    return drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
