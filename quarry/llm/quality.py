"""Quality grades by ordinal regression.

One weight per hashed feature of a text places it on a line; ordered thresholds cut the line
into grades (a cumulative-link model). From it follow the expected grade and, for selection,
the probability that a document reaches at least a given grade.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.text import mix, with_text_columns, word_hashes
from quarry.sources.tables import read_table

BITS = 17
# Rated documents per grade that the model is fitted on.
SAMPLE_PER_GRADE = 4_000
STEPS, RATE, RIDGE = 150, 0.5, 1e-5
# A document is kept if it reaches grade 1 with this probability.
KEEP = 0.5
FIELDS = "expected_grade double, at_least array<double>, keep boolean"


def style(text: str) -> list[float]:
    """Shares between 0 and 1 that tell prose from debris, over the whole text."""
    words = text.split()
    n, chars = max(len(words), 1), max(len(text), 1)
    letters = sum(map(str.isalpha, text)) if len(text) < 2000 else _letters(text)
    lines = [line for line in text.split("\n") if line.strip()]
    return [
        len(set(words)) / n,
        len(set(lines)) / max(len(lines), 1),
        letters / chars,
        sum(map(str.isupper, words)) / n,
        min(1.0, sum(map(len, words)) / n / 20),
        sum(w[-1].isalnum() for w in words) / n,
        sum(a == b for a, b in zip(words, words[1:], strict=False)) / n,
        sum(not any(map(str.isalpha, w)) for w in words) / n,
        min(1.0, np.log1p(n) / 10),
    ]


_ALPHA = np.array([chr(c).isalpha() for c in range(0x10000)])


def _letters(text: str) -> int:
    return int(_ALPHA[np.frombuffer(text.encode("utf-16-le", "surrogatepass"), np.uint16)].sum())


def features(texts: list[str | None]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Feature numbers and values of every text: hashed words, and binned style shares."""
    words, bounds = word_hashes(texts)
    out = []
    for text, a, b in zip(texts, bounds[:-1], bounds[1:], strict=True):
        own = np.unique(words[a:b] >> np.uint64(64 - BITS)).astype(np.int64)
        bins = np.array([int(s * 12) for s in style(text or "")], np.uint64)
        marks = mix(bins + np.arange(1, len(bins) + 1, dtype=np.uint64) * np.uint64(1000))
        marks = (marks >> np.uint64(64 - BITS)).astype(np.int64)
        values = np.concatenate([np.full(len(own), 1 / np.sqrt(len(own) + 1)), np.ones(len(marks))])
        out.append((np.concatenate([own, marks]), values))
    return out


@dataclass
class GradeModel:
    """Shared weights and rising thresholds between neighbouring grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def at_least(self, position: np.ndarray) -> np.ndarray:
        """Probability of reaching each grade above the lowest; one row per text."""
        return 1 / (1 + np.exp(-np.clip(position[:, None] - self.thresholds, -40, 40)))

    def score(self, texts: list[str | None]) -> tuple:
        position = np.array([self.weights[i] @ v for i, v in features(texts)])
        tail = self.at_least(position)
        keep = tail[:, 0] >= KEEP if tail.shape[1] else np.ones(len(texts), bool)
        return tail.sum(axis=1), tail.tolist(), keep


def fit_grades(rows: list[tuple[np.ndarray, np.ndarray]], grades: np.ndarray) -> GradeModel:
    """Fit the cumulative-link model by gradient steps scaled per weight.

    The loss is the sum of one logistic loss per threshold, which share the weights."""
    top = int(grades.max()) if len(grades) else 0
    model = GradeModel(np.zeros(1 << BITS), np.linspace(-1, 1, top) if top > 1 else np.zeros(top))
    if not top:
        return model
    index = np.concatenate([i for i, _ in rows])
    value = np.concatenate([v for _, v in rows])
    size = np.array([len(i) for i, _ in rows])
    start, owner = np.cumsum(size) - size, np.repeat(np.arange(len(rows)), size)
    above = grades[:, None] > np.arange(top)
    share = 1 / np.bincount(grades, minlength=top + 1)[grades] / (top + 1)  # every grade weighs the same
    past, past_cut = np.full(1 << BITS, 1e-8), np.full(top, 1e-8)
    for _ in range(STEPS):
        position = np.add.reduceat(model.weights[index] * value, start)
        error = (above - model.at_least(position)) * share[:, None]
        slope = np.bincount(index, error.sum(axis=1)[owner] * value, 1 << BITS) - RIDGE * model.weights
        past += slope**2
        model.weights += RATE * slope / np.sqrt(past)
        cut = -error.sum(axis=0)
        past_cut += cut**2
        model.thresholds = np.maximum.accumulate(model.thresholds + RATE * cut / np.sqrt(past_cut))
    return model


def learn_grades(docs: DataFrame, ratings: DataFrame, per_grade: int = SAMPLE_PER_GRADE) -> GradeModel:
    """Fit on at most ``per_grade`` documents of each grade, those with the smallest hashed ids.

    ``ratings`` has doc_id and grade (0, 1, 2 and so on; nulls are left out)."""
    ratings = ratings.select("doc_id", F.col("grade").cast("int").alias("grade")).dropna().distinct()
    grades = [r.grade for r in ratings.select("grade").distinct().collect()]
    sample = ratings.limit(0)
    for grade in grades:
        part = ratings.filter(F.col("grade") == grade).orderBy(F.xxhash64("doc_id"), "doc_id")
        sample = sample.unionByName(part.limit(per_grade))
    rated = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").drop("doc_id")

    def numbers(texts: list[str | None]) -> tuple[list, list]:
        return tuple(zip(*features(texts), strict=True))

    fields = "ids array<int>, parts array<float>"
    rows = with_text_columns(rated, "text", fields, lambda: numbers, keep_text=False).toPandas()
    made = [(np.asarray(i), np.asarray(v)) for i, v in zip(rows["ids"], rows["parts"], strict=True)]
    return fit_grades(made, rows["grade"].to_numpy())


def grade_documents(docs: DataFrame, model: GradeModel, text: str = "text") -> DataFrame:
    """Add ``expected_grade``, ``at_least`` (a probability per grade from 1) and ``keep``.

    Whole texts count; null and empty texts are graded by their style alone. Equal texts
    get equal grades; other columns pass unchanged."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return with_text_columns(docs, text, FIELDS, lambda: shared.value.score)


def document_grades(spark: SparkSession, root: str) -> DataFrame:
    """Grades of all documents: 0 is poor, 1 well written but toxic, 2 well written."""
    docs = read_table(spark, root, "documents", ["doc_id", "text"])
    labels = read_table(spark, root, "labels", ["doc_id", "quality", "toxic"])
    grade = F.when(F.col("quality") == 0, 0).otherwise(F.col("quality") + 1 - F.col("toxic"))
    model = learn_grades(docs, labels.select("doc_id", grade.alias("grade")))
    return grade_documents(docs, model).drop("text")
