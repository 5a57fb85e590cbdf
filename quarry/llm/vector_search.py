"""Nearest vectors by a permutation index.

Every vector is represented by the order of its nearest pivots. An inverted file per pivot
holds the pivot's place in that order for all vectors of a block. Adding up, over a query's
own nearest pivots, how far these places differ (Spearman's footrule) ranks the block; the
best share of it is ranked again by exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.vectors import common_length
from quarry.sources.tables import read_table

PIVOTS = 128
# Nearest pivots kept per vector.
PLACES = 64
# Share of a block, by footrule, whose cosine is computed, and the least number.
RERANKED, LEAST_RERANKED = 0.12, 200
# Rows indexed together, and queries handed to the workers together.
BLOCK_ROWS, BLOCK_QUERIES = 16_384, 10_000
NEAREST = "query_id long, vec_id long, score double"


def usable(vectors: DataFrame) -> DataFrame:
    """Rows with an id and a finite vector that is not zero, as doubles."""
    rows = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("v")
    )
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.dropna().filter(finite & F.exists("v", lambda x: x != 0))


def unit(v: np.ndarray) -> np.ndarray:
    scaled = v / np.abs(v).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


class Block:
    """The inverted files of some vectors, rows in the order of their ids."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, pivots: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], unit(vectors[order])
        self.size = min(PLACES, len(pivots))
        self.files = np.full((len(pivots), len(ids)), self.size, np.int16)
        nearest = nearest_pivots(self.vectors, pivots)
        rows = np.arange(len(ids))
        for place in range(self.size):
            self.files[nearest[:, place], rows] = place

    def search(self, query_id: int, query: np.ndarray, nearest: np.ndarray, k: int) -> Iterator[tuple]:
        """The ``k`` nearest found, ties to smaller ids; never the query's own id."""
        files = self.files[nearest]
        gaps = np.abs(files - np.arange(self.size, dtype=np.int16)[:, None]) + files
        distance = gaps.sum(axis=0, dtype=np.int32)
        count = min(len(self.ids), max(LEAST_RERANKED, int(RERANKED * len(self.ids))))
        # Ties at the edge go to smaller ids, so that copies of one vector are cut fairly.
        ranked = distance.astype(np.int64) * len(self.ids) + np.arange(len(self.ids))
        best = np.argpartition(ranked, count - 1)[:count]
        best = best[self.ids[best] != query_id]
        # Row by row, so that equal vectors get equal scores.
        score = (self.vectors[best] * query).sum(axis=1)
        for i in np.lexsort((self.ids[best], -score))[:k]:
            yield query_id, int(self.ids[best[i]]), float(score[i])


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")[:, :PLACES]


def choose_pivots(rows: DataFrame) -> np.ndarray:
    """The distinct vectors with the smallest hashes, so that no common one counts twice."""
    digest = F.xxhash64("v")
    least = [r.h for r in rows.select(digest.alias("h")).distinct().orderBy("h").limit(PIVOTS).collect()]
    chosen = rows.filter(digest.isin(least)).groupBy(digest.alias("h")).agg(F.min("v").alias("v")).orderBy("h").collect()
    return unit(np.array([r.v for r in chosen])) if chosen else np.zeros((0, 0))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` to each of ``queries`` by cosine.

    Both have vec_id and embedding. Null, zero and non-finite vectors take no part, nor do
    vectors of another length than most. Queries go to the workers in blocks of a
    fixed number, each against all rows. Returns query_id, rank (from 1), vec_id, score."""
    spark = vectors.sparkSession
    rows, asked = usable(vectors), usable(queries).dropDuplicates(["vec_id"])
    rows, asked = (d.filter(F.size("v") == common_length(rows, "v")) for d in (rows, asked))
    pivots = choose_pivots(rows)
    found = spark.createDataFrame([], NEAREST)
    if len(pivots):
        blocks = max(1, -(-asked.count() // BLOCK_QUERIES))
        for block in range(blocks):
            part = asked.filter(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toPandas()
            if len(part):
                query = unit(np.stack(part["v"]))
                made = (part["vec_id"].tolist(), query, nearest_pivots(query, pivots), pivots)
                shared = spark.sparkContext.broadcast(made)
                found = found.unionByName(rows.mapInPandas(_search(shared, k), NEAREST))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _search(shared, k: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, queries, nearest, pivots = shared.value

        def answer(frames: list[pd.DataFrame]) -> pd.DataFrame:
            rows = pd.concat(frames)
            block = Block(rows["vec_id"].to_numpy(), np.stack(rows["v"]), pivots)
            made = [hit for q in zip(ids, queries, nearest, strict=True) for hit in block.search(*q, k)]
            return pd.DataFrame(made, columns=["query_id", "vec_id", "score"])

        held: list[pd.DataFrame] = []
        for batch in batches:
            if len(batch):
                held.append(batch)
            if sum(map(len, held)) >= BLOCK_ROWS:
                yield answer(held)
                held = []
        if held:
            yield answer(held)

    return run


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest embeddings to every fiftieth one."""
    vectors = read_table(spark, root, "embeddings", ["vec_id", "embedding"])
    return nearest_vectors(vectors, vectors.filter("vec_id % 50 = 0"))
