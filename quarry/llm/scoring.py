"""Log-probabilities of texts under a byte model learned from the corpus.

Prediction by partial matching: the model counts which byte follows which five bytes, and
so, by summing, which follow shorter contexts. A byte is predicted from the longest known
context; where it never followed there, an escape leads to the next shorter context, from
which the bytes already ruled out are excluded. Beside it stands a word-frequency baseline.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.language import key_remainder
from quarry.llm.text import bound_batches, slices, with_text_columns, word_hashes
from quarry.session import materialize
from quarry.sources.tables import read_table

ORDER = 5
# Most frequent runs of six bytes and most frequent words that every worker holds (16 bytes
# each). All others are joined by shuffle, with the same result.
COMMON_GRAMS = 2_000_000
COMMON_WORDS = 50_000
# Taken from every count for bytes not yet seen in a context.
DISCOUNT = 0.5
END = b"\n"


def normal(text: str | None) -> bytes:
    """The text as the models see it: lower-case words, one blank between, then the end."""
    return b" ".join((text or "").encode("utf-8", "surrogatepass").lower().split()) + END


def grams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Every byte with the five before it as one number, and where each text begins."""
    blobs = [END * ORDER + normal(t) for t in texts]
    data = np.frombuffer(b"".join(blobs), np.uint8).astype(np.uint64)
    key = np.zeros(len(data) - ORDER, np.uint64)
    for k in range(ORDER + 1):
        key = (key << np.uint64(8)) | data[k : k + len(key)]
    ends = np.cumsum([len(b) for b in blobs])
    inside = np.ones(len(key), bool)
    for k in range(ORDER):  # contexts that reach back into the text before
        inside[ends[:-1] - ORDER + k] = False
    return key[inside], np.concatenate([[0], np.cumsum([len(b) - ORDER for b in blobs])[:-1]])


def _sum_by_key(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    keys, n = keys[order], n[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else order
    return keys[first], np.add.reduceat(n, first) if len(keys) else n


class _Table:
    """Numbers by sorted key; 0 for keys that are missing."""

    def __init__(self, keys: np.ndarray, *columns: np.ndarray):
        self.keys, self.columns = keys, columns

    def get(self, keys: np.ndarray) -> list[np.ndarray]:
        if not len(self.keys):
            return [np.zeros(len(keys)) for _ in self.columns]
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        hit = self.keys[at] == keys
        return [np.where(hit, c[at], 0) for c in self.columns]


@dataclass
class _Slots:
    """Numbers by key, as ``_Table``, for very many lookups: most keys are found at the one
    place that their hash names. Of keys with the same place the last has it."""

    keys: np.ndarray
    values: np.ndarray

    @cached_property
    def _placed(self) -> tuple[np.uint64, np.ndarray, np.ndarray, _Table]:
        bits = max(8, int(len(self.keys)).bit_length() + 1)
        shift = np.uint64(64 - bits)
        keys, values = np.zeros(1 << bits, np.uint64), np.zeros(1 << bits)
        at = self._place(self.keys, shift)
        keys[at] = self.keys
        lost = keys[at] != self.keys
        values[at[~lost]] = self.values[~lost]
        return shift, keys, values, _Table(*_sum_by_key(self.keys[lost], self.values[lost]))

    @staticmethod
    def _place(keys: np.ndarray, shift: np.uint64) -> np.ndarray:
        return (keys * np.uint64(0x9E3779B97F4A7C15) >> shift).astype(np.int64)

    def get(self, keys: np.ndarray) -> np.ndarray:
        shift, own, values, others = self._placed
        at = self._place(keys, shift)
        out = values[at]
        elsewhere = np.flatnonzero(own[at] != keys)
        out[elsewhere] = others.get(keys[elsewhere])[0]
        return out


@dataclass
class ByteCounts:
    """How often every byte follows the five before it, as a table; the log-probabilities of
    the most frequent of these six bytes also in memory."""

    table: DataFrame
    common: _Slots


def _count(kind: str):
    """Per task, the sums of what its texts hold: byte grams or words."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys, n, size = [], [], 0
        for batch in batches:
            texts = batch["text"].tolist()
            for part in slices(texts):
                found = (grams if kind == "bytes" else word_hashes)(texts[part])[0]
                made = np.unique(found, return_counts=True)
                keys.append(made[0])
                n.append(made[1])
                size += len(made[0])
                if size > 3_000_000:
                    merged = _sum_by_key(np.concatenate(keys), np.concatenate(n))
                    yield pd.DataFrame({"key": merged[0].view(np.int64), "n": merged[1]})
                    keys, n, size = [], [], 0
        if keys:
            merged = _sum_by_key(np.concatenate(keys), np.concatenate(n))
            yield pd.DataFrame({"key": merged[0].view(np.int64), "n": merged[1]})

    return run


def _totals(docs: DataFrame, kind: str) -> DataFrame:
    sums = docs.select("text").mapInPandas(_count(kind), "key long, n long")
    return materialize(sums.groupBy("key").agg(F.sum("n").alias("n")))


def _in_context(value: Column) -> Column:
    """An aggregate over all bytes that follow the same bytes."""
    return value.over(Window.partitionBy(F.shiftrightunsigned("key", 8)))


def learn_bytes(docs: DataFrame) -> ByteCounts:
    """Count byte contexts over all texts (null counts as empty)."""
    bound_batches(docs.sparkSession)
    table = _totals(docs, "bytes")
    # Frequencies fall into few classes; the highest that fit into memory together are common.
    level = F.floor(F.log2("n") * 16)
    sizes = table.groupBy(level.alias("level")).count().toPandas().sort_values("level", ascending=False)
    fits = sizes["level"][sizes["count"].cumsum() <= COMMON_GRAMS]
    common = table.withColumn("log", F.log10((F.col("n") - DISCOUNT) / _in_context(F.sum("n"))))
    top = common.filter(level >= int(fits.min()) if len(fits) else F.lit(False)).select("key", "n", "log").toArrow()
    order = np.argsort(top["n"].to_numpy())
    return ByteCounts(table, _Slots(top["key"].to_numpy()[order].astype(np.uint64), top["log"].to_numpy()[order]))


def gram_logs(counts: DataFrame, asked: DataFrame) -> DataFrame:
    """Log-probability ``log`` of the last byte of every ``key`` of ``asked`` after the five before it.

    The contexts are worked through from the shortest to the longest. ``rest`` is what a byte
    costs that never followed the context: it escapes to the context without the first byte,
    where the bytes that did follow are excluded. Every join and window has at most 256 rows
    for one key, one for each byte."""
    grams_ = counts.select("key", "n").unionByName(asked.select("key", F.lit(0).cast("long").alias("n")))
    grams_ = materialize(grams_.groupBy("key").agg(F.sum("n").alias("n")))
    total, kinds = _in_context(F.sum("n")), _in_context(F.count(F.when(F.col("n") > 0, 1)))
    rows = None
    for k in range(ORDER + 1):
        own = grams_.groupBy(F.col("key").bitwiseAND((1 << 8 * (k + 1)) - 1).alias("key")).agg(F.sum("n").alias("n"))
        if rows is None:
            rest = -F.log10(F.greatest(256 - F.col("kinds"), F.lit(1)))
            rows = own.withColumns({"total": total, "kinds": kinds}).withColumn("rest", rest)
            continue
        below = rows.toDF("suffix", "n_below", "total_below", "kinds_below", "rest_below")
        rows = own.join(below, F.col("key").bitwiseAND((1 << 8 * k) - 1) == F.col("suffix"))
        ruled_out = F.coalesce(_in_context(F.sum(F.when(F.col("n") > 0, F.col("n_below")))), F.lit(0))
        rows = rows.withColumns({"total": total, "kinds": kinds, "ruled_out": ruled_out})
        left, room = F.col("kinds_below") - F.col("kinds"), F.greatest(F.col("total_below") - F.col("ruled_out"), F.lit(1))
        rest = _step(F.col("n_below"), left, room, F.col("rest_below"))
        rows = rows.select("key", "n", "total", "kinds", rest.alias("rest"))
    return rows.select("key", _step(F.col("n"), F.col("kinds"), F.col("total"), F.col("rest")).alias("log"))


def _step(n: Column, kinds: Column, total: Column, rest: Column) -> Column:
    """Cost of a byte seen ``n`` times among ``kinds`` bytes; ``rest`` is that of an escape."""
    escaped = F.log10(kinds * DISCOUNT / total) + rest
    return F.when(kinds <= 0, rest).when(n > 0, F.log10((n - DISCOUNT) / total)).otherwise(escaped)


@dataclass
class WordCounts:
    """The baseline: all words with counts as a table, the common ones also in memory."""

    table: DataFrame
    common: _Table
    n_texts: int
    total: int
    distinct: int


def learn_words(docs: DataFrame) -> WordCounts:
    """Count all words of all texts, and one end for each text."""
    bound_batches(docs.sparkSession)
    table = _totals(docs, "words")
    texts = docs.count()
    words = table.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("kinds")).first()
    top = table.orderBy(F.desc("n"), "key").limit(COMMON_WORDS).toArrow()
    keys, n = _sum_by_key(top["key"].to_numpy().view(np.uint64), top["n"].to_numpy())
    return WordCounts(table, _Table(keys, n), texts, words.n + texts, words.kinds + (texts > 0))


RESULTS = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
SCORED = (
    "n_tokens long, common_score double, rare_grams array<long>, gram_times array<long>, "
    "common_known long, common_log double, rare_words array<long>, word_times array<long>"
)


def _times(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    found, times = np.unique(keys, return_counts=True)
    return found.view(np.int64), times


def score_texts(docs: DataFrame, model: ByteCounts, words: WordCounts) -> DataFrame:
    """Add n_tokens, n_known, train_tokens, base_score and score to the rows of ``docs``.

    Whole texts are scored; null and empty texts consist of their end. The column ``text`` is
    left out, columns named like a result are replaced, all others stay. What is common is at
    hand in each worker; rare words and bytes are joined with the tables of all counts, one
    row for each document and word or run of bytes, and summed per row of ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast((model.common, words.common, words.n_texts))

    def make():
        gram_table, word_table, n_texts = shared.value

        def score(texts: list[str | None]) -> tuple:
            keys, starts = grams(texts)
            logs = gram_table.get(keys)
            hashes, bounds = word_hashes(texts)
            counts = word_table.get(hashes)[0]
            rows = []
            ends = np.append(starts[1:], len(keys))
            for a, b, c, d in zip(bounds[:-1], bounds[1:], starts, ends, strict=True):
                known = counts[a:b][counts[a:b] > 0]
                log = np.log10(known + 1.0).sum() + np.log10(n_texts + 1.0)
                # Every known run of bytes has a log-probability below 0.
                rare = _times(keys[c:d][logs[c:d] == 0])
                rows.append((
                    int(b - a) + 1, float(logs[c:d].sum()), *rare,
                    len(known) + (n_texts > 0), float(log), *_times(hashes[a:b][counts[a:b] == 0]),
                ))
            return tuple(zip(*rows, strict=True))

        return score

    kept = F.struct(*[c for c in docs.columns if c not in {"text", *RESULTS}])
    scored = with_text_columns(docs.select("text", kept.alias("kept")), "text", SCORED, make, keep_text=False)
    scored = materialize(scored.withColumn("row", F.monotonically_increasing_id()))

    def rare(keys: str, times: str) -> DataFrame:
        pairs = scored.select("row", F.explode(F.arrays_zip(F.col(keys).alias("key"), F.col(times).alias("times"))))
        return pairs.select("row", "col.key", "col.times")

    unseen = rare("rare_grams", "gram_times")
    bytes_ = unseen.join(gram_logs(model.table, unseen), "key")
    bytes_ = bytes_.groupBy("row").agg(F.sum(F.col("times") * F.col("log")).alias("rare_score"))
    sums = (
        rare("rare_words", "word_times").join(words.table, "key")
        .groupBy("row")
        .agg(F.sum("times").alias("rare_known"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("rare_log"))
    )
    per_token = float(np.log10(words.total + words.distinct + 1))
    total_log = F.col("common_log") + F.coalesce("rare_log", F.lit(0.0))
    return scored.join(sums, "row", "left").join(bytes_, "row", "left").select(
        "kept.*",
        "n_tokens",
        (F.col("common_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(words.total).cast("long").alias("train_tokens"),
        (total_log - F.col("n_tokens") * F.lit(per_token)).alias("base_score"),
        (F.col("common_score") + F.coalesce("rare_score", F.lit(0.0))).alias("score"),
    )


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Both scores of every document, learned from six sevenths of them."""
    docs = read_table(spark, root, "documents", ["doc_id", "text"])
    held_out: Column = F.coalesce(key_remainder("doc_id", 7) == 2, F.lit(False))
    training = docs.filter(~held_out)
    scored = score_texts(docs, learn_bytes(training), learn_words(training))
    return scored.select("doc_id", held_out.alias("held_out"), *RESULTS)
