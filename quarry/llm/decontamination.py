"""Finding benchmark items inside documents, small edits included.

Distances are counted in words. A random walk (the CGK embedding) stretches a sequence of
words so that sequences a few edits apart fall in step again after each edit; their edit
distance becomes a Hamming distance. Repeated samples of positions of the stretched sequence
then serve as hash keys: a window of a document, as long as an item, meets the item if one
of its keys agrees. What meets is confirmed by the exact edit distance.

Few keys agree on long sequences, so long items are looked up by overlapping pieces: at least
one of them has no more edits per word than the whole. Very short items are matched exactly.

Windows are only stretched where enough of their three-word runs occur in items of that
length: an edit breaks three runs at most, so a window with fewer cannot be a match.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.text import bound_batches, filter_by_text, mix, slices, word_hashes
from quarry.sources.tables import read_table

# Edits allowed per word of an item.
MAX_EDITS = 0.2
# Independent walks, keys per walk, and stretched positions per key.
WALKS, KEYS, SAMPLED = 6, 12, 4
# Longer items are looked up by pieces of so many words, each begun so many after the last.
LONG_WORDS, PIECE_WORDS, PIECE_STEP = 32, 28, 4
# Items and pieces matched in one pass over the documents; more take further passes.
BLOCK_ITEMS = 20_000
# Items with fewer words are matched without edits; those with fewer than the second number
# only where they are all of a text.
LEAST_WORDS, LEAST_INSIDE = 8, 3
FOUND = "doc_id long, item_id long, position long, edits int, item_words int"


def stretch(words: np.ndarray, starts: np.ndarray, length: int, walk: int) -> np.ndarray:
    """CGK embedding of all windows of ``length`` words from ``starts`` on.

    One row per window, ``3 * length`` columns. The reader of a window moves to the next
    word or stays, as a random bit of the step and the word says."""
    steps = 3 * length
    salt = mix(np.arange(1, steps + 1, dtype=np.uint64) + np.uint64(walk << 32))
    at = np.zeros(len(starts), np.int64)
    out = np.zeros((len(starts), steps), np.uint64)
    for j in range(steps):
        inside = at < length
        seen = np.where(inside, words[starts + np.minimum(at, length - 1)], np.uint64(0))
        out[:, j] = seen
        at += (mix(seen ^ salt[j]) >> np.uint64(63)).astype(np.int64)
    return out


def keys(words: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Hash keys of windows, one column per walk and sample of positions."""
    columns = []
    for walk in range(WALKS):
        long = stretch(words, starts, length, walk)
        pick = np.random.default_rng((length, walk)).integers(0, 2 * length, (KEYS, SAMPLED))
        for k, positions in enumerate(pick):
            key = np.full(len(starts), walk * KEYS + k + 1, np.uint64)
            for p in positions:
                key = mix(key * np.uint64(0x9E3779B97F4A7C15) + long[:, p])
            columns.append(key)
    return np.stack(columns, axis=1)


def edit_distance(a: np.ndarray, b: np.ndarray) -> tuple[int, int]:
    """Fewest word edits that turn ``a`` into a beginning of ``b``, and that beginning."""
    row = np.arange(len(b) + 1)
    offset = np.arange(len(b) + 1)
    for i, word in enumerate(a, 1):
        new = np.minimum(row + 1, np.concatenate([[i], row[:-1] + (b != word)]))
        row = np.minimum.accumulate(new - offset) + offset
    end = int(row.argmin())
    return int(row[end]), end


def best_place(a: np.ndarray, b: np.ndarray) -> tuple[int, int]:
    """Fewest word edits that turn ``a`` into a part of ``b``, and where that part begins."""
    row = np.zeros(len(b) + 1, np.int64)
    offset = np.arange(len(b) + 1)
    for i, word in enumerate(a, 1):
        new = np.minimum(row + 1, np.concatenate([[i], row[:-1] + (b != word)]))
        row = np.minimum.accumulate(new - offset) + offset
    end = int(row.argmin())
    distance, length = edit_distance(a[::-1], b[:end][::-1])
    return distance, end - length


def sequences(words: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all runs of ``length`` words."""
    made = np.full(len(words) - length + 1, length, np.uint64)
    for k in range(length):
        made = mix(made * np.uint64(0x9E3779B97F4A7C15) + words[k : k + len(made)])
    return made


def _pieces(length: int) -> list[tuple[int, int]]:
    """Offset and length of what an item is looked up by."""
    if length <= LONG_WORDS:
        return [(0, length)]
    return [(at, PIECE_WORDS) for at in [*range(0, length - PIECE_WORDS, PIECE_STEP), length - PIECE_WORDS]]


def _runs(words: np.ndarray) -> np.ndarray:
    """Hashes of all runs of three words."""
    a, b, c = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9)
    return mix(words[:-2] * a + words[1:-1] * b + words[2:] * c)


def _dense_windows(shared: np.ndarray, text_start: np.ndarray, length: int) -> np.ndarray:
    """Starts of the windows of ``length`` words with enough of the shared runs.

    ``shared`` are the places of these runs in order, ``text_start`` where their texts begin."""
    least = max(1, length - 2 - 3 * int(MAX_EDITS * length))
    if len(shared) < least:
        return np.zeros(0, np.int64)
    first, last = shared[: len(shared) - least + 1], shared[least - 1 :]
    low = np.maximum(last - (length - 3), text_start[: len(first)])
    size = np.maximum(first - low + 1, 0)
    ends = np.cumsum(size)
    return np.unique(np.arange(ends[-1]) - np.repeat(ends - size - low, size))


@dataclass
class Items:
    """Benchmark items ready for lookup: their words, the keys of their pieces by length with
    the item and offset of each, and hashes of the short ones by length."""

    ids: np.ndarray
    words: list[np.ndarray]
    runs: np.ndarray
    lengths_of_run: np.ndarray
    by_length: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]
    short: dict[int, dict[int, list[int]]]

    @classmethod
    def of(cls, ids: list[int], texts: list[str]) -> Items:
        words, bounds = word_hashes(texts)
        own = [words[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        short: dict[int, dict[int, list[int]]] = {}
        lengths: dict[int, list[tuple[int, int, int]]] = {}
        parts = []
        for n, item in enumerate(own):
            if len(item) >= LEAST_WORDS:
                for offset, length in _pieces(len(item)):
                    lengths.setdefault(length, []).append((n, offset, int(bounds[n]) + offset))
                    parts.append(item[offset : offset + length])
            elif len(item):
                short.setdefault(len(item), {}).setdefault(int(sequences(item, len(item))[0]), []).append(n)
        table = {}
        for length, members in lengths.items():
            owner, offset, start = np.array(members).T
            made = keys(words, start, length)
            order = np.argsort(made.ravel(), kind="stable")
            piece = order // made.shape[1]
            table[length] = (made.ravel()[order], owner[piece], offset[piece])
        flat = np.concatenate([np.zeros(0, np.uint64), *map(_runs, parts)])
        bits = [np.full(len(w) - 2, 1 << (len(w) % 64), np.uint64) for w in parts]
        runs, where = np.unique(flat, return_inverse=True)
        lengths_of_run = np.zeros(len(runs), np.uint64)
        np.bitwise_or.at(lengths_of_run, where, np.concatenate([np.zeros(0, np.uint64), *bits]))
        return cls(np.array(ids, np.int64), own, runs, lengths_of_run, table, short)

    def search(self, words: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """Matches as (document, item, first word, edits); words are those of a batch."""
        yield from self._exact(words, bounds)
        if not len(self.runs) or len(words) < 3:
            return
        seen = _runs(words)
        at = np.minimum(np.searchsorted(self.runs, seen), len(self.runs) - 1)
        shared = np.flatnonzero(self.runs[at] == seen)
        document = np.searchsorted(bounds, shared, "right") - 1
        whole = shared + 2 < bounds[document + 1]  # a run must not reach into the next text
        shared, document = shared[whole], document[whole]
        lengths = self.lengths_of_run[at[shared]]
        best: dict[tuple[int, int], tuple[int, int]] = {}
        for length in self.by_length:
            mine = (lengths >> np.uint64(length % 64)) & np.uint64(1) == 1
            starts = _dense_windows(shared[mine], bounds[document[mine]], length)
            if len(starts):
                self._confirm(words, bounds, length, starts, best)
        for (doc, n), (distance, position) in best.items():
            yield doc, n, position, distance

    def _exact(self, words, bounds):
        """First places of short items."""
        for length, items in self.short.items():
            if len(words) < length:
                continue
            made = sequences(words, length)
            found = set()
            for start in np.flatnonzero(np.isin(made, np.array(list(items), np.uint64))):
                doc = int(np.searchsorted(bounds, start, "right")) - 1
                inside = start + length <= bounds[doc + 1]
                if inside and (length >= LEAST_INSIDE or length == bounds[doc + 1] - bounds[doc]):
                    for n in items[int(made[start])]:
                        if (doc, n) not in found:
                            found.add((doc, n))
                            yield doc, n, int(start - bounds[doc]), 0

    def _confirm(self, words, bounds, length, starts, best):
        """Note the best exact distance of every document and item that share a key."""
        sorted_keys, owner, offset = self.by_length[length]
        padded = np.concatenate([words, np.zeros(length, np.uint64)])
        pairs = set()
        for part in np.array_split(starts, len(starts) // 20_000 + 1):
            found = keys(padded, part, length)
            low = np.searchsorted(sorted_keys, found, "left")
            high = np.searchsorted(sorted_keys, found, "right")
            for i, k in zip(*np.nonzero(high > low), strict=True):
                hit = slice(low[i, k], high[i, k])
                doc = int(np.searchsorted(bounds, part[i], "right")) - 1
                pairs.update((doc, int(n), int(part[i] - o)) for n, o in zip(owner[hit], offset[hit], strict=True))
        tried: dict[tuple[int, int], int] = {}
        for doc, n, start in sorted(pairs):
            item, first, end = self.words[n], bounds[doc], bounds[doc + 1]
            edits = int(MAX_EDITS * len(item))
            if len(item) == length:
                distance, _ = edit_distance(item, words[start : min(start + length + edits, end)])
            elif start <= tried.get((doc, n), start - edits - 1) + edits:
                continue  # within reach of the last comparison
            else:
                # Edits before a piece shift where the item begins.
                tried[doc, n] = start
                begin = max(first, start - 2 * edits)
                distance, at = best_place(item, words[begin : min(start + len(item) + 2 * edits, end)])
                start = begin + at
            if distance <= edits and distance < best.get((doc, n), (edits + 1, 0))[0]:
                best[doc, n] = (distance, int(start - first))


def find_items(
    docs: DataFrame, items: DataFrame, text: str = "text", key: str = "doc_id"
) -> DataFrame:
    """One row per document and benchmark item that it contains, with the best place.

    ``items`` has item_id and text. ``position`` is the match's first word in the document,
    ``edits`` its distance in words. Items of fewer than eight words match exact copies only,
    and those of one or two words only texts of nothing else. Null texts, items without words
    and rows without a key match nothing. The items are handed to every worker in blocks of a fixed
    number, one pass over the documents for each."""
    spark = docs.sparkSession
    bound_batches(spark)
    rows = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text")).dropna()
    found = spark.createDataFrame([], FOUND)
    for shared in _blocks(items):
        found = found.unionByName(rows.mapInPandas(_search(shared), FOUND))
    return found


def drop_contaminated(docs: DataFrame, items: DataFrame, text: str = "text") -> DataFrame:
    """The documents that contain no benchmark item; columns stay as they are."""
    for shared in _blocks(items):

        def make(shared=shared):
            def passes(texts: list[str | None]) -> np.ndarray:
                clean = np.ones(len(texts), bool)
                clean[[d for d, *_ in shared.value.search(*word_hashes(texts))]] = False
                return clean

            return passes

        docs = filter_by_text(docs, text, make)
    return docs


def _blocks(items: DataFrame) -> Iterator:
    """The benchmark in broadcasts of about ``BLOCK_ITEMS`` items each."""
    context = items.sparkSession.sparkContext
    items = items.select(F.col("item_id").cast("long").alias("item_id"), "text").dropna().distinct()
    # Long items count by their pieces.
    pieces = 1 + F.floor(F.size(F.split("text", r"\s+")) / PIECE_STEP) * (F.size(F.split("text", r"\s+")) > LONG_WORDS).cast("int")
    blocks = -(-(items.agg(F.sum(pieces)).first()[0] or 0) // BLOCK_ITEMS)
    for block in range(blocks):
        part = items.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        yield context.broadcast(Items.of([r.item_id for r in part], [r.text for r in part]))


def _search(shared):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        items = shared.value
        names = [c.split()[0] for c in FOUND.split(", ")]
        for batch in batches:
            texts, ids = batch["text"].tolist(), batch["doc_id"].to_numpy()
            for part in slices(texts):
                own = ids[part]
                hits = items.search(*word_hashes(texts[part]))
                made = [(own[d], items.ids[n], at, edits, len(items.words[n])) for d, n, at, edits in hits]
                yield pd.DataFrame(made, columns=names)

    return run


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents that contain benchmark items, one row per document and item."""
    docs = read_table(spark, root, "documents", ["doc_id", "text"])
    return find_items(docs, read_table(spark, root, "benchmark", ["item_id", "text"]))
