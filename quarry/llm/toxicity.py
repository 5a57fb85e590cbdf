"""Toxicity scores from a weighted lexicon.

Texts are folded first (case, accents, look-alike letters, digits written for letters), so
that disguised words match. The lexicon is found in one Aho-Corasick pass; hits inside an
exception phrase do not count. The summed weights are divided by the text's length and
mapped to a probability.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.language import key_remainder
from quarry.llm.text import bound_batches, filter_by_text, shingle_sets, with_text_columns
from quarry.sources.tables import read_table

# Labelled documents per class that the lexicon is learned from.
SAMPLE_PER_CLASS = 10_000
THRESHOLD = 0.7
# Shortest and longest beginning of a word that can be an entry.
PREFIX = (4, 8)
# Words added to every length, so that one hit in a very short text is no certainty.
LENGTH_PRIOR = 20
FIELDS = "score double, predicted int, hits int, n_words long"

# Letters of other scripts that look like Latin ones, and digits written for letters.
LOOKALIKES = {
    "а": "a", "в": "b", "е": "e", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p", "с": "c",
    "т": "t", "у": "y", "х": "x", "і": "i", "ј": "j", "ѕ": "s", "ԁ": "d", "ԛ": "q", "ԝ": "w",
    "α": "a", "β": "b", "ε": "e", "η": "n", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p",
    "τ": "t", "υ": "u", "χ": "x", "ı": "i", "ł": "l", "ø": "o",
}
DIGITS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b"}


class _Fold(dict):
    """Translation table filled as characters occur: letters stay, all else is a blank."""

    def __missing__(self, code: int) -> str | None:
        char = chr(code)
        if unicodedata.combining(char):
            made = None
        else:
            made = LOOKALIKES.get(char) or DIGITS.get(char) or (char if char.isalpha() else " ")
            made = "i" if made == "l" else made  # 1 stands for either letter
        self[code] = made
        return made


_FOLD = _Fold()
_SYMBOLS = re.compile(r"(?<=[a-z])[@$!](?=[a-z])")
_SYMBOL = {"@": "a", "$": "s", "!": "i"}


def fold(text: str | None) -> str:
    """Lower-case words without accents or disguises, between single or more blanks."""
    text = (text or "").lower()
    if not text.isascii():
        text = unicodedata.normalize("NFKD", text)
    if "@" in text or "$" in text or "!" in text:
        text = _SYMBOLS.sub(lambda m: _SYMBOL[m[0]], text)
    return text.translate(_FOLD)


@dataclass
class Lexicon:
    """Beginnings of folded words with their weights, phrases in which they do not count,
    and the line that maps the logarithm of weight per word to log-odds."""

    weights: dict[str, float]
    exceptions: list[str] = field(default_factory=list)
    slope: float = 2.0
    offset: float = 10.0

    def matcher(self) -> Matcher:
        return Matcher(self)


class Matcher:
    """The automaton of a lexicon, built once per task."""

    def __init__(self, lexicon: Lexicon):
        self.lexicon = lexicon
        self.automaton = ahocorasick.Automaton()
        for entry, weight in lexicon.weights.items():
            self.automaton.add_word(" " + entry, (len(entry) + 1, weight))
        for phrase in lexicon.exceptions:
            words = " " + " ".join(fold(phrase).split())
            self.automaton.add_word(words + " ", (len(words) + 1, None))
        if len(self.automaton):
            self.automaton.make_automaton()

    def hits(self, folded: str) -> list[tuple[int, float]]:
        """Start and weight of every entry found outside exception phrases."""
        if not self.lexicon.weights:
            return []
        found, spared = [], []
        for end, (length, weight) in self.automaton.iter(folded):
            start = end - length + 1
            if weight is None:
                spared.append((start, end))
            else:
                found.append((start, weight))
        if spared:
            found = [h for h in found if not any(a <= h[0] < b for a, b in spared)]
        return found

    def score(self, text: str | None) -> tuple[float, int, int, int]:
        words = fold(text).split()
        hits = self.hits(" " + " ".join(words) + " ")
        return (*self.probability(sum(w for _, w in hits), len(words)), len(hits), len(words))

    def probability(self, weight: float, n_words: int) -> tuple[float, int]:
        if weight <= 0:
            return 0.0, 0
        line = self.lexicon.offset + self.lexicon.slope * length_norm(weight, n_words)
        p = 1 / (1 + math.exp(-max(-60.0, min(60.0, line))))
        return p, int(p >= THRESHOLD)


def length_norm(weight: float, n_words: int) -> float:
    """Logarithm of the weight per word."""
    return math.log(weight / (n_words + LENGTH_PRIOR))


def learn_lexicon(
    docs: DataFrame, labels: DataFrame, exceptions: Sequence[str] = (), per_class: int = SAMPLE_PER_CLASS
) -> Lexicon:
    """Learn entries, weights, exception phrases and the probability line from labels.

    ``docs`` has doc_id and text, ``labels`` has doc_id and toxic (0 or 1; rows with nulls
    are left out). At most ``per_class`` documents of each class are used, those whose
    hashed ids are smallest. Without toxic examples the lexicon is empty."""
    bound_batches(docs.sparkSession)
    known = labels.select("doc_id", "toxic").dropna().distinct()
    sample = None
    for toxic in (0, 1):
        part = known.filter(F.col("toxic") == toxic).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
        sample = part if sample is None else sample.unionByName(part)
    rows = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sample), "doc_id")
        .filter(F.col("text").isNotNull())
    )
    # Near copies mostly share their smallest shingle; they vote once.
    rows = with_text_columns(rows, "text", "sketch long", lambda: _sketches)
    rows = rows.dropDuplicates(["sketch", "toxic"]).select("text", "toxic")

    counts = (
        rows.mapInPandas(_count_entries, "entry string, toxic long, clean long")
        .groupBy("entry")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .filter("toxic >= 2 and toxic > 8 * clean or entry = ''")
        .toPandas()
    )
    totals = counts[counts["entry"] == ""]
    if totals.empty or not int(totals["toxic"].iloc[0]):
        return Lexicon({}, list(exceptions))
    n_toxic, n_clean = int(totals["toxic"].iloc[0]), int(totals["clean"].iloc[0])
    weights = choose_entries(counts[counts["entry"] != ""], n_toxic, n_clean)

    lexicon = Lexicon(weights, list(exceptions))
    found = rows.mapInPandas(
        lambda batches: _contexts(lexicon, batches),
        "toxic int, n_words long, hits array<struct<left:string,right:string,weight:double>>",
    ).collect()
    return calibrate(lexicon, found)


def _sketches(texts: list[str]) -> tuple[list]:
    return ([int(s[0] >> 1) if len(s) else 0 for s in shingle_sets(texts)],)


def _count_entries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Texts of each class that have a word with a given beginning; '' counts all texts."""
    for batch in batches:
        sums = (Counter(), Counter())
        for text, toxic in zip(batch["text"], batch["toxic"], strict=True):
            words = set(fold(text).split())
            if not words:
                continue
            entries = {w[:k] for w in words for k in range(PREFIX[0], min(PREFIX[1], len(w)) + 1)}
            sums[toxic].update(entries | {""})
        entries = sorted(sums[0].keys() | sums[1].keys())
        yield pd.DataFrame(
            {
                "entry": entries,
                "toxic": [sums[1][e] for e in entries],
                "clean": [sums[0][e] for e in entries],
            }
        )


def choose_entries(counts: pd.DataFrame, n_toxic: int, n_clean: int) -> dict[str, float]:
    """Entries with log-odds weights, at most one on the way from a beginning to a word.

    An entry must occur in enough toxic texts: one in 200, and three at least. The shortest
    beginning that qualifies is lengthened as long as nearly all its texts agree."""
    support = dict(zip(counts["entry"], counts["toxic"], strict=True))
    clean = dict(zip(counts["entry"], counts["clean"], strict=True))
    least = max(3, n_toxic / 200)
    able = sorted(e for e, n in support.items() if n >= least)
    longer: dict[str, str] = {}
    for e in able:
        if e[:-1] in support and support[e] >= 0.9 * support[e[:-1]]:
            longer[e[:-1]] = e
    chosen: dict[str, float] = {}
    for e in able:
        if any(e[:k] in support and support[e[:k]] >= least for k in range(PREFIX[0], len(e))):
            continue
        while e in longer:
            e = longer[e]
        odds = (support[e] + 0.5) / (n_toxic + 1) / ((clean[e] + 0.5) / (n_clean + 1))
        if odds > 1:
            chosen[e] = math.log(odds)
    return chosen


def _contexts(lexicon: Lexicon, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Every hit with the phrases it forms with the word before and after it."""
    matcher = lexicon.matcher()
    for batch in batches:
        rows = []
        for text, toxic in zip(batch["text"], batch["toxic"], strict=True):
            words = fold(text).split()
            joined = " " + " ".join(words) + " "
            hits = []
            for start, weight in matcher.hits(joined):
                at = joined.count(" ", 0, start + 1) - 1
                near = [" ".join(words[max(0, at - 1) : at + 1]), " ".join(words[at : at + 2])]
                hits.append({"left": near[0], "right": near[1], "weight": weight})
            rows.append((toxic, len(words), hits))
        yield pd.DataFrame(rows, columns=["toxic", "n_words", "hits"])


def calibrate(lexicon: Lexicon, rows: Sequence) -> Lexicon:
    """Add phrases that mark harmless uses, then fit the probability line.

    A phrase is an exception if at least three clean texts and four times as many clean as
    toxic ones have it."""
    phrases = (Counter(), Counter())
    for row in rows:
        phrases[row.toxic].update({p for h in row.hits for p in (h.left, h.right) if " " in p})
    spared = {p for p, n in phrases[0].items() if n >= 3 and n > 4 * phrases[1][p]}
    x, y = [], []
    for row in rows:
        weight = sum(h.weight for h in row.hits if h.left not in spared and h.right not in spared)
        if weight > 0 and row.n_words:
            x.append(length_norm(weight, row.n_words))
            y.append(row.toxic)
    slope, offset = fit_line(np.array(x), np.array(y, float)) if x else (2.0, 10.0)
    return Lexicon(lexicon.weights, [*lexicon.exceptions, *sorted(spared)], slope, offset)


def fit_line(x: np.ndarray, y: np.ndarray, prior: float = 0.5) -> tuple[float, float]:
    """Logistic regression on one feature, by Newton's method.

    Two invented points per class, well apart, keep the line finite when the classes do not
    overlap: weight per word of 0.001 is clean, of 0.1 is toxic."""
    x = np.concatenate([x, np.log([0.001, 0.004, 0.03, 0.1])])
    y = np.concatenate([y, [0, 0, 1, 1]])
    share = np.concatenate([np.ones(len(x) - 4), np.full(4, max(1.0, 0.02 * len(x)))])
    features = np.stack([x, np.ones(len(x))])
    line = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(line @ features, -30, 30)))
        slope = features @ (share * (y - p)) - prior * line * [1, 0]
        curve = (features * (share * p * (1 - p))) @ features.T + np.diag([prior, 1e-6])
        step = np.linalg.solve(curve, slope)
        line = line + np.clip(step, -2, 2)
        if abs(step).max() < 1e-6:
            break
    return float(max(line[0], 0.1)), float(line[1])


def score_toxicity(docs: DataFrame, lexicon: Lexicon, text: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted``, ``hits`` and ``n_words`` to every row.

    Whole texts are read. Null and empty texts and texts without a hit score 0; equal texts
    get equal scores; other columns pass unchanged."""
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    def make():
        matcher = shared.value.matcher()
        return lambda texts: list(zip(*map(matcher.score, texts), strict=True))

    return with_text_columns(docs, text, FIELDS, make)


def drop_toxic(docs: DataFrame, lexicon: Lexicon, text: str = "text") -> DataFrame:
    """The documents that are not predicted toxic; columns stay as they are."""
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    def make():
        matcher = shared.value.matcher()
        return lambda texts: [not matcher.score(t)[1] for t in texts]

    return filter_by_text(docs, text, make)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity of every document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, root, "documents", ["doc_id", "text"])
    held_out = F.coalesce(key_remainder("doc_id", 3) == 1, F.lit(False))
    labels = read_table(spark, root, "labels", ["doc_id", "toxic"]).filter(~held_out)
    scored = score_toxicity(docs, learn_lexicon(docs, labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted", "hits", "n_words")
