"""Hard negatives by segment summaries.

Vectors are cut into segments, and each segment is summed up by its mean and deviation. The
product of two means, plus or minus the product of two deviations, bounds what a segment adds
to an inner product. Few long segments rule out most rows that cannot be among the best, more
and shorter ones rule out further rows, and only what is left is scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.vectors import matrix, whole_vectors
from quarry.session import materialize, scratch_path
from quarry.sources.tables import read_table

# Numbers of segments, each level finer than the one before.
SEGMENTS = (2, 8, 32)
# Anchors handed to the workers together, and rows and searches compared at once.
BLOCK_ANCHORS, BLOCK_ROWS, BLOCK_SEARCHES = 4096, 8192, 128
HIT = "search int, vec_id long, label int, score long"
NO_SCORE = np.iinfo(np.int64).min
FOUND = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def summaries(x: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean and deviation of every segment, each times the root of the segment's length, so
    that plain products of summaries bound the inner product."""
    edges = np.unique(np.linspace(0, x.shape[1], parts + 1).astype(int))
    length = np.diff(edges)
    means = np.add.reduceat(x, edges[:-1], axis=1, dtype=float) / length
    rest = np.add.reduceat(np.square(x - np.repeat(means, length, axis=1)), edges[:-1], axis=1)
    return means * np.sqrt(length), np.sqrt(rest)


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-number vectors, as longs.

    Products of doubles are exact as long as no sum can pass 2**53."""
    most = np.linalg.norm(a.astype(float), axis=1).max() * np.linalg.norm(b.astype(float), axis=1).max()
    if most < 2**53:
        return (a.astype(float) @ b.T.astype(float)).astype(np.int64)
    if most >= 2**63:
        raise OverflowError("scores of these vectors do not fit 64 bits")
    return a @ b.T


class Searches:
    """Searches for the ``k`` best rows each: the vector and id to start from, its label, and
    the least and largest score allowed. Rows must share the label, or must not."""

    def __init__(self, ids, labels, x, least, most, same: bool, k: int):
        self.ids, self.labels, self.x = np.asarray(ids), np.asarray(labels), np.asarray(x)
        self.least, self.most = np.asarray(least, np.int64), np.asarray(most, np.int64)
        self.same, self.k = same, k
        self.levels = [summaries(self.x, parts) for parts in SEGMENTS]

    def run(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows of one task that may be among the best of all, with their exact scores."""
        # The k best scores of each search so far; what falls below the last of them is out.
        best = np.full((len(self.ids), self.k), NO_SCORE)
        for batch in batches:
            ids, labels, x = (batch.column(c) for c in ("vec_id", "label", "x"))
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                cut = slice(at, at + BLOCK_ROWS)
                rows = ids.to_numpy()[cut], labels.to_numpy()[cut], matrix(batch)[cut]
                levels = [summaries(rows[2], parts) for parts in SEGMENTS]
                for start in range(0, len(self.ids), BLOCK_SEARCHES):
                    hits = self._hits(slice(start, start + BLOCK_SEARCHES), rows, levels, best)
                    yield pa.RecordBatch.from_arrays([pa.array(h) for h in hits], ["search", "vec_id", "label", "score"])

    def _hits(self, part: slice, rows: tuple, levels: list, best: np.ndarray) -> tuple:
        ids, labels, x = rows
        least, most = self.least[part, None], self.most[part, None]
        open_ = ((self.labels[part, None] == labels) == self.same) & (self.ids[part, None] != ids)
        left = np.arange(len(ids))
        length = np.linalg.norm(self.x[part].astype(float), axis=1).max()
        for (mean, spread), (means, spreads) in zip(self._of(part), levels, strict=True):
            middle, reach = mean @ means[left].T, spread @ spreads[left].T
            # More than such sums can be off by rounding.
            reach += 1e-12 * length * np.linalg.norm(np.hstack([means, spreads]), axis=1).max()
            floor = np.maximum(least, best[part, -1:])
            open_ &= (middle + reach >= floor) & (middle - reach <= most)
            some = open_.any(axis=0)
            left, open_ = left[some], open_[:, some]
        if not len(left):
            return tuple(np.zeros(0, t) for t in (np.int32, np.int64, np.int32, np.int64))
        score = inner_products(self.x[part], x[left])
        fits = open_ & (score >= np.maximum(least, best[part, -1:])) & (score <= most)
        score = np.where(fits, score, NO_SCORE)
        search, row = np.nonzero(fits)
        order = np.lexsort((ids[left[row]], -score[search, row], search))
        search, row = search[order], row[order]
        place = np.arange(len(search)) - np.searchsorted(search, search)
        search, row, place = (v[place < self.k] for v in (search, row, place))
        new = np.full((len(score), self.k), NO_SCORE)
        new[search, place] = score[search, row]
        best[part] = -np.sort(-np.hstack([best[part], new]), axis=1)[:, : self.k]
        return (search + part.start).astype(np.int32), ids[left[row]], labels[left[row]], score[search, row]

    def _of(self, part: slice) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        return ((mean[part], spread[part]) for mean, spread in self.levels)


def _best(rows: DataFrame, searches: Searches) -> DataFrame:
    """The best rows of every search, ranked from 1; ties go to smaller ids."""
    shared = rows.sparkSession.sparkContext.broadcast(searches)
    order = Window.partitionBy("search").orderBy(F.desc("score"), "vec_id")
    hits = rows.select("vec_id", "label", "x").mapInArrow(lambda batches: shared.value.run(batches), HIT)
    return hits.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= searches.k)


def hard_negatives(
    rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, least_percent: int = 80
) -> DataFrame:
    """For each anchor and each of its best positives, the best negatives that score at most as
    high as the positive and at least ``least_percent`` of it.

    Both tables have vec_id, label and ``x`` (an array of longs, all of one length); rows with
    a null in any of them take no part. A positive is another id with the anchor's label, a
    negative has another label. Of an anchor id that occurs several times the smallest row
    counts; other repeated rows count as rows of their own. Anchors go to the workers in blocks
    of a bounded size, each against all rows, and each block's result is written before the
    next begins."""
    spark = rows.sparkSession
    rows, anchors = (
        d.select(F.col("vec_id").cast("long"), F.col("label").cast("int"), "x").dropna() for d in (rows, anchors)
    )
    rows = materialize(rows)
    anchors = materialize(
        anchors.groupBy("vec_id").agg(F.min(F.struct("label", "x")).alias("row")).select("vec_id", "row.*")
    )
    blocks = -(-anchors.count() // BLOCK_ANCHORS)
    path = scratch_path(spark, "negatives")
    spark.createDataFrame([], FOUND).write.parquet(path)
    for block in range(blocks):
        part = anchors.filter(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).collect()
        if not part:
            continue
        ids, labels, x = (np.array(v) for v in zip(*part, strict=True))
        any_score = np.full(len(ids), np.iinfo(np.int64).max)
        found = _best(rows, Searches(ids, labels, x, -any_score, any_score, True, positives)).collect()
        if not found:
            continue
        anchor = np.array([r.search for r in found])
        scores = [int(r.score) for r in found]
        least = [-(-least_percent * s // 100) for s in scores]
        pairs = [(i, int(ids[r.search]), r.vec_id, r.score) for i, r in enumerate(found)]
        named = spark.createDataFrame(pairs, "search int, anchor_id long, positive_id long, positive_score long")
        mined = _best(rows, Searches(ids[anchor], labels[anchor], x[anchor], least, scores, False, negatives))
        mined.join(F.broadcast(named), "search").select(
            "anchor_id",
            "positive_id",
            "rank",
            F.col("vec_id").alias("negative_id"),
            "positive_score",
            F.col("score").alias("negative_score"),
        ).write.mode("append").parquet(path)
    return spark.read.schema(FOUND).parquet(path)


def embedding_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives of every hundredth embedding.

    Embeddings are rounded down to 256ths. Every seventh row gets the next label, so that
    labels and clusters do not coincide."""
    rows = whole_vectors(read_table(spark, root, "embeddings", ["vec_id", "embedding", "label"]).dropna(), 256)
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = rows.select("vec_id", label.alias("label"), "x")
    return hard_negatives(rows, rows.filter("vec_id % 100 = 0"))
