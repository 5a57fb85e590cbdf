"""Near-duplicate documents by MinHash.

A document is the set of its five-word shingles. Documents with equal sets form a class and
go on as one. Of every class, minima under many hash functions are cut into bands; classes
that agree on a band are candidates. Candidates pass a comparison of one-bit signatures and
then an exact comparison of their full sets. Connected components join what is left.

Within a bucket every class is first compared with one pivot, which joins large groups of near
copies in linear work. Buckets whose classes did not all come together get a second, randomly
chosen pivot. What is still apart then is searched without loss: similar sets share one of their
rarest shingles, so classes are compared that do. The number of passes is the same for any input.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.llm.text import bound_batches, mix, shingle_sets, slices, with_text_columns
from quarry.session import materialize
from quarry.sources.tables import read_table

WIDTH = 5
# Least similarity in percent: common shingles of all shingles of two documents.
PERCENT = 75
# 32 bands of 4 minima: two sets at the least similarity miss each other 5 times in a million.
BANDS, ROWS = 32, 4
# Differing signature bits of 128 up to which candidates are compared in full. At the least
# similarity 16 differ on average; 36 are more than five standard deviations away.
SIGNATURE_GAP = 36
# Shingles are counted in so many slots (a power of two) to tell common ones from rare ones.
# Those that share a slot count as equally common, which changes the candidates, not the links.
SLOT_BITS = 20

_random = np.random.default_rng(75)
_FACTOR = _random.integers(0, 2**64, (BANDS * ROWS, 1), dtype=np.uint64) | np.uint64(1)
_SHIFT = _random.integers(0, 2**64, (BANDS * ROWS, 1), dtype=np.uint64)
_WITHIN = _random.integers(0, 2**64, ROWS, dtype=np.uint64) | np.uint64(1)

SKETCH = "n_shingles long, sum long, xor long, bands array<long>, bits1 long, bits2 long"


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of a set under each hash function."""
    best = np.full(BANDS * ROWS, np.uint64(2**64 - 1))
    for at in range(0, len(shingles), 1024):
        values = shingles[None, at : at + 1024] * _FACTOR
        values += _SHIFT
        best = np.minimum(best, values.min(axis=1))
    return best


def _sketches(texts: list[str | None]) -> tuple[list, ...]:
    rows = []
    for shingles in shingle_sets(texts, WIDTH):
        if not len(shingles):
            rows.append((0, 0, 0, None, 0, 0))
            continue
        least = minima(shingles)
        bands = mix((least.reshape(BANDS, ROWS) * _WITHIN).sum(axis=1, dtype=np.uint64))
        # Mixed, as the lowest bit of a minimum depends on the shingle's lowest bit alone.
        bits = np.packbits((mix(least) & np.uint64(1)).astype(bool)).view(np.int64)
        whole = np.array([shingles.sum(dtype=np.uint64), np.bitwise_xor.reduce(mix(shingles))])
        rows.append((len(shingles), *whole.view(np.int64).tolist(), bands.view(np.int64), *bits.tolist()))
    return tuple(zip(*rows, strict=True))


def _compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Keep pairs whose full sets are similar enough."""
    for batch in batches:
        pivots = batch["text_u"].unique().tolist()
        sets = dict(zip(pivots, shingle_sets(pivots, WIDTH), strict=True))
        keep = []
        for u, other in zip(batch["text_u"], shingle_sets(batch["text_v"].tolist(), WIDTH), strict=True):
            own = sets[u]
            common = len(np.intersect1d(own, other, assume_unique=True))
            keep.append(100 * common >= PERCENT * (len(own) + len(other) - common))
        yield batch.loc[keep, ["u", "v"]]


def _confirm(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """Exact comparison of candidate pairs (u, v) on the whole texts."""
    pairs = candidates.join(texts.toDF("v", "text_v"), "v").join(texts.toDF("u", "text_u"), "u")
    return materialize(pairs.mapInPandas(_compare, "u long, v long"))


def _slots(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def _count_slots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How often every slot is met in a task's texts."""
    counts = np.zeros(1 << SLOT_BITS, np.int64)
    for batch in batches:
        texts = batch["text"].tolist()
        for part in slices(texts):
            counts += np.bincount(_slots(np.concatenate(shingle_sets(texts[part], WIDTH))), minlength=len(counts))
    met = np.flatnonzero(counts)
    yield pd.DataFrame({"slot": met, "n": counts[met]})


def slot_counts(texts: DataFrame) -> np.ndarray:
    """In how many of all ``texts`` the shingles of every slot are, summed over its shingles."""
    rows = texts.select("text").mapInPandas(_count_slots, "slot long, n long")
    rows = rows.groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(1 << SLOT_BITS, np.int64)
    counts[rows["slot"].to_numpy()] = rows["n"].to_numpy()
    return counts


def _rarest(common: Broadcast):
    """Of every set, the rarest shingles with their place in the order from rare to common:
    so many that the rest alone is too few for a similar set."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = common.value
        for batch in batches:
            texts = batch.pop("text").tolist()
            for part in slices(texts):
                rows, found, places, sizes = [], [], [], []
                for i, shingles in enumerate(shingle_sets(texts[part], WIDTH), part.start):
                    order = np.lexsort((shingles, counts[_slots(shingles)]))
                    first = order[: len(order) * (100 - PERCENT) // 100 + 1]
                    rows.append(np.full(len(first), i))
                    found.append(shingles[first])
                    places.append(np.arange(len(first)))
                    sizes.append(np.full(len(first), len(shingles)))
                out = batch.iloc[np.concatenate(rows)].reset_index(drop=True)
                out["shingle"] = np.concatenate(found).view(np.int64)
                out["place"], out["size"] = np.concatenate(places), np.concatenate(sizes)
                yield out

    return run


def _apart(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """All pairs (u, v) of ``nodes`` in different parts that can be similar.

    With all sets in one order, rare shingles first, the first shingle that two sets share
    bounds how many they share at most: those from there on. Text that many documents have in
    common comes last and makes no candidates unless it is nearly all of both."""
    nodes = materialize(nodes)
    texts = texts.join(nodes.withColumnRenamed("node", "doc_id"), "doc_id")
    common = nodes.sparkSession.sparkContext.broadcast(slot_counts(texts))
    fields = "doc_id long, part long, bits1 long, bits2 long, shingle long, place long, size long"
    rows = texts.select("doc_id", "part", "bits1", "bits2", "text").mapInPandas(_rarest(common), fields)
    rows = materialize(rows)
    # The smaller set of a pair needs fewer of its shingles looked up.
    near = F.expr(f"""
        a.shingle = b.shingle and a.part <> b.part and struct(a.size, a.doc_id) < struct(b.size, b.doc_id)
        and a.place <= a.size * {100 - PERCENT} div {100 + PERCENT}
        and {100 + PERCENT} * least(a.size - a.place, b.size - b.place) >= {PERCENT} * (a.size + b.size)
        and bit_count(a.bits1 ^ b.bits1) + bit_count(a.bits2 ^ b.bits2) <= {SIGNATURE_GAP}""")
    pairs = rows.alias("a").join(rows.alias("b"), near)
    return pairs.select(F.col("a.doc_id").alias("u"), F.col("b.doc_id").alias("v")).distinct()


def link_classes(classes: DataFrame, texts: DataFrame) -> DataFrame:
    """Components (u, v) of classes: ``classes`` has node, bands, bits1 and bits2."""
    rows = classes.select("node", "bits1", "bits2", F.posexplode("bands").alias("band", "bucket"))
    shared = rows.groupBy("band", "bucket").agg(
        F.min(F.struct("node", "bits1", "bits2")).alias("pivot"), F.count("*").alias("n")
    )
    members = materialize(rows.join(shared.filter("n > 1").drop("n"), ["band", "bucket"]))
    gap = "bit_count(bits1 ^ pivot.bits1) + bit_count(bits2 ^ pivot.bits2)"
    # Whole texts are shuffled once; the comparisons read the few that are candidates.
    nodes = members.select(F.col("node").alias("doc_id")).distinct()
    texts = materialize(texts.join(nodes, "doc_id", "left_semi"))
    near = members.filter(f"node <> pivot.node and {gap} <= {SIGNATURE_GAP}")
    links = _confirm(near.select(F.col("pivot.node").alias("u"), F.col("node").alias("v")).distinct(), texts)
    found = connected_components(links)

    members = members.drop("pivot")
    placed = _place(members, found)
    order = F.xxhash64("node", "band")
    pivots = placed.groupBy("band", "bucket").agg(
        F.min(F.struct(order.alias("order"), "node", "bits1", "bits2", "part")).alias("pivot"),
        F.min("part").alias("low"),
        F.max("part").alias("high"),
    )
    near = placed.join(pivots.filter("low < high").drop("low", "high"), ["band", "bucket"]).filter(
        f"part <> pivot.part and {gap} <= {SIGNATURE_GAP}"
    )
    more = _confirm(near.select(F.col("pivot.node").alias("u"), F.col("node").alias("v")).distinct(), texts)
    if not more.isEmpty():
        found = connected_components(found.unionByName(more))
        placed = _place(members, found)
    # Two classes alone in a bucket have been compared.
    parts = placed.groupBy("band", "bucket").agg(
        F.min("part").alias("low"), F.max("part").alias("high"), F.count("*").alias("n")
    )
    left = placed.join(parts.filter("low < high and n > 2").select("band", "bucket"), ["band", "bucket"])
    more = _confirm(_apart(left.select("node", "part", "bits1", "bits2").distinct(), texts), texts)
    return found if more.isEmpty() else connected_components(found.unionByName(more))


def _place(members: DataFrame, found: DataFrame) -> DataFrame:
    """Add the component ``part`` that every member of a bucket is in so far."""
    placed = members.join(found.toDF("node", "part"), "node", "left")
    return placed.withColumn("part", F.coalesce("part", "node"))


def near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Per row of ``docs``: doc_id, n_shingles, component_id and kept.

    Texts without words have no shingles and are linked with nothing; texts of fewer than
    five words have one. Rows that share a key count as one document, linked with whatever
    one of its texts is linked with. A row without a key stands alone: its component is
    null and it is kept."""
    docs = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    bound_batches(docs.sparkSession)
    sketches = materialize(with_text_columns(docs, "text", SKETCH, lambda: _sketches, keep_text=False))
    usable = sketches.filter("doc_id is not null and n_shingles > 0")
    same = ["n_shingles", "sum", "xor"]
    sketch = [F.first(c).alias(c) for c in ("bands", "bits1", "bits2")]
    classes = materialize(usable.groupBy(*same).agg(F.min("doc_id").alias("node"), *sketch))
    parts = link_classes(classes, docs.filter("doc_id is not null"))

    rows = usable.groupBy("doc_id").agg(F.count("*").alias("n"))
    if (rows.agg(F.max("n")).first()[0] or 0) > 1:
        # Texts that share a key belong together.
        own = usable.join(rows.filter("n > 1"), "doc_id").join(classes, same)
        own = materialize(own.select("doc_id", "node").distinct())
        own = own.join(own.groupBy("doc_id").agg(F.min("node").alias("v")), "doc_id")
        parts = connected_components(parts.unionByName(own.select(F.col("node").alias("u"), "v")))
    placed = classes.select(*same, "node").join(parts.toDF("node", "part"), "node", "left")
    placed = placed.select(*same, F.coalesce("part", "node").alias("part"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("part", "doc_id"))
    return (
        sketches.select("doc_id", *same)
        .join(placed, same, "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("component_id") == F.col("doc_id"), F.lit(True)))
    )


def drop_near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One document of every group of near copies: the one with the smallest key.

    Of rows that repeat its key one is kept; rows without a key all stay."""
    kept = near_duplicates(docs, text, key).filter("kept and doc_id is not null")
    kept = materialize(kept.groupBy(F.col("doc_id").alias(key)).agg(F.count("*").alias("n")))
    once = docs.join(kept.filter("n = 1").select(key), key, "left_semi")
    several = kept.filter("n > 1").select(key)
    if not several.isEmpty():
        once = once.unionByName(docs.join(several, key, "left_semi").dropDuplicates([key]))
    return once.unionByName(docs.filter(F.col(key).isNull())).select(*docs.columns)


def document_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return near_duplicates(read_table(spark, root, "documents", ["doc_id", "text"]))
