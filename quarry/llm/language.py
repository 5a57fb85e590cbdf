"""Language identification as a mixture of languages per document.

Every language is a distribution over letter trigrams (hashed to a fixed number of
buckets) learned from labelled documents. A document is explained as a mixture of these
distributions and of a uniform background; expectation-maximisation estimates the
proportions, and languages are added to the set only while the penalised likelihood grows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.text import bound_batches, filter_by_text, slices, with_text_columns
from quarry.sources.tables import read_table

BITS = 15
UNKNOWN = "und"
STEPS = 12
# Steps of the first fit over all languages, which only orders the candidates.
SCREENING_STEPS = 4
# Log-likelihood that a further language must gain per trigram of the document.
PENALTY = 0.02
# A document is in no known language if the background explains more than this share.
MOST_BACKGROUND = 0.5
# Texts with fewer trigrams say too little to be rejected for it.
LEAST_EVIDENCE = 30
FIELDS = "lang_pred string, score double, languages map<string,double>, background double"

_LETTER = np.array([chr(c).isalpha() for c in range(0x10000)])


@dataclass
class LanguageModel:
    """Trigram probabilities: one row per language, then the uniform background."""

    languages: list[str]
    probability: np.ndarray


def trigrams(text: str | None) -> np.ndarray:
    """Buckets of a text's letter trigrams; runs of other characters count as one blank."""
    codes = np.frombuffer((text or "").lower().encode("utf-16-le", "surrogatepass"), np.uint16)
    letter = _LETTER[codes]
    if not letter.any():
        return np.zeros(0, np.int64)
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    code = np.concatenate([[0], np.where(letter, codes, 0)[keep], [0]]).astype(np.uint32)
    key = code[:-2] * np.uint32(0x9E3779B1) + code[1:-1] * np.uint32(0x85EBCA6B)
    key += code[2:] * np.uint32(0xC2B2AE35)
    return ((key ^ (key >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(32 - BITS)).astype(np.int64)


def learn_languages(docs: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Count trigrams per language over all rows with a language.

    Each task adds up its rows before anything is shuffled. The result has languages x
    2^15 cells, whatever the number of documents. Rows without text or language add
    nothing; with no labelled row at all, the model knows no language."""
    bound_batches(docs.sparkSession)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for label, rows in batch.groupby("lang")["text"]:
                texts = list(rows)
                total = sums.setdefault(label, np.zeros(1 << BITS, np.int64))
                for part in slices(texts):
                    joined = np.concatenate([trigrams(t) for t in texts[part]])
                    total += np.bincount(joined, minlength=1 << BITS)
        for label, total in sums.items():
            bucket = np.flatnonzero(total)
            yield pd.DataFrame({"lang": label, "bucket": bucket, "n": total[bucket]})

    rows = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    counts = (
        rows.mapInPandas(count, "lang string, bucket long, n long")
        .groupBy("lang", "bucket")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    names = sorted(set(counts["lang"]))
    table = np.full((len(names) + 1, 1 << BITS), 0.1)
    for i, name in enumerate(names):
        own = counts[counts["lang"] == name]
        table[i, own["bucket"]] += own["n"]
    table[-1] = 1.0
    return LanguageModel(names, (table / table.sum(axis=1, keepdims=True)).astype(np.float32))


def fit_mixture(p: np.ndarray, n: np.ndarray, steps: int = STEPS) -> tuple[np.ndarray, float]:
    """Expectation-maximisation of the proportions of the components in the columns of
    ``p`` for observations with counts ``n``; also returns the log-likelihood."""
    share = np.full(p.shape[1], 1 / p.shape[1], np.float32)
    total = n.sum()
    for _ in range(steps):
        share = share * ((n / (p @ share)) @ p) / total
    return share, float(n @ np.log(p @ share))


def infer(model: LanguageModel, text: str | None) -> tuple[str, float, dict, float]:
    """Dominant language, its share, the shares of all selected languages, and the share
    that no language explains."""
    found = trigrams(text)
    if not len(found) or not model.languages:
        return UNKNOWN, 0.0, {}, 1.0
    counts = np.bincount(found, minlength=1 << BITS)
    seen = np.flatnonzero(counts > 0)
    n, p = counts[seen].astype(np.float32), model.probability[:, seen].T
    other = p.shape[1] - 1
    share, _ = fit_mixture(p, n, SCREENING_STEPS)
    order = np.argsort(-share[:other], kind="stable")
    chosen, (best, value) = [order[0]], fit_mixture(p[:, [order[0], other]], n)
    cost = max(PENALTY * n.sum(), np.log(n.sum() + 1))
    for k in order[1:]:
        if share[k] < 0.05:
            break
        trial, gained = fit_mixture(p[:, [*chosen, k, other]], n)
        if gained - value < cost:
            break
        chosen, best, value = [*chosen, k], trial, gained
    shares = {model.languages[k]: float(s) for k, s in zip(chosen, best, strict=False)}
    top = max(shares, key=shares.get)
    return top, min(1.0, shares[top]), shares, float(best[-1])


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score``, ``languages`` and ``background`` to every row.

    Whole texts are read. A text that is null, empty or has no letter gets ``und`` with
    score 0. Equal texts get equal results; other columns pass unchanged."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        known = shared.value
        return lambda texts: list(zip(*(infer(known, t) for t in texts), strict=True))

    return with_text_columns(docs, text, FIELDS, make)


def drop_unidentified(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """The documents in a known language; columns stay as they are.

    Texts without a letter go, and texts that the known languages explain less well than
    the background. A model without languages rejects only the former."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        known = shared.value

        def passes(text: str | None) -> bool:
            evidence = len(trigrams(text))
            if not known.languages or 0 < evidence < LEAST_EVIDENCE:
                return evidence > 0
            found, _, _, background = infer(known, text)
            return found != UNKNOWN and background <= MOST_BACKGROUND

        return lambda texts: [passes(t) for t in texts]

    return filter_by_text(docs, text, make)


def key_remainder(key: str, parts: int) -> Column:
    """Stable split of rows: crc32 of the key as text, modulo ``parts``."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % parts


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from the labelled four fifths of them."""
    docs = read_table(spark, root, "documents", ["doc_id", "text", "lang"])
    held_out = F.coalesce(key_remainder("doc_id", 5) == 0, F.lit(False))
    model = learn_languages(docs.filter(~held_out))
    found = identify_languages(docs.drop("lang"), model)
    return found.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages", "background"
    )
