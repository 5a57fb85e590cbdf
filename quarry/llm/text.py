"""Text helpers shared by the operators: batched columns over texts, and word hashes."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Rows and bytes that Spark hands to a Python worker at once, so that its memory does not
# depend on how long the texts of a partition are.
BATCH_ROWS = 1000
BATCH_BYTES = 16 << 20
# Characters worked on at once inside a worker.
SLICE_CHARS = 2 << 20

# ASCII white space: the blank and the control characters from tab to carriage return.
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True

_random = np.random.default_rng(20240401)
_BYTE = _random.integers(0, 2**64, 256, dtype=np.uint64)
_BYTE[65:91] = _BYTE[97:123]  # A-Z count as a-z
_PLACE = _random.integers(0, 2**64, 4096, dtype=np.uint64) | np.uint64(1)


def bound_batches(spark: SparkSession) -> None:
    """Limit the batches Spark sends to Python workers in this session."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every other."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def slices(texts: Sequence[str | None], chars: int = SLICE_CHARS) -> Iterator[slice]:
    """Cut a batch into runs of texts of about ``chars`` characters (one text at least)."""
    start = size = 0
    for i, text in enumerate(texts):
        if size >= chars:
            yield slice(start, i)
            start, size = i, 0
        size += len(text or "")
    if start < len(texts):
        yield slice(start, len(texts))


def word_hashes(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words, and where each text's words begin and end.

    Words are runs of anything but ASCII white space, with A-Z lower-cased. The words of
    text ``i`` are ``hashes[bounds[i]:bounds[i + 1]]``. Null texts have no words."""
    blobs = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    buf = np.frombuffer(b"\n".join(blobs) + b"\n", np.uint8)
    ends = np.cumsum([len(b) + 1 for b in blobs])
    hashes, starts, at = [], [], 0
    while at < len(buf):
        stop = min(at + SLICE_CHARS, len(buf))
        while not _SPACE[buf[stop - 1]]:  # never cut inside a word
            rest = np.flatnonzero(_SPACE[buf[stop : stop + 65536]])
            stop = stop + int(rest[0]) + 1 if len(rest) else min(stop + 65536, len(buf))
        part = buf[at:stop]
        inside = ~_SPACE[part]
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        where = np.flatnonzero(first)
        if len(where):
            begin = np.flatnonzero(first[inside])  # among the bytes of words only
            length = np.diff(begin, append=int(inside.sum()))
            place = np.arange(int(inside.sum())) - np.repeat(begin, length)
            terms = _BYTE[part[inside]] * _PLACE[place & 4095]
            hashes.append(mix(np.add.reduceat(terms, begin) + length.astype(np.uint64)))
            starts.append(where + at)
        at = stop
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(blobs) + 1, np.int64)
    bounds = np.searchsorted(np.concatenate(starts), np.concatenate([[0], ends]))
    return np.concatenate(hashes), bounds


def shingle_sets(texts: Sequence[str | None], width: int = 5) -> list[np.ndarray]:
    """Sorted distinct hashes of every text's runs of ``width`` words.

    A text with fewer words has one, of all its words; one without words has none."""
    words, bounds = word_hashes(texts)
    runs = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for k in range(width):
        runs += words[k : k + len(runs)] * _PLACE[k]
    runs = mix(runs)
    out = []
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        if b - a >= width:
            out.append(np.unique(runs[a : b - width + 1]))
        else:
            short = (words[a:b] * _PLACE[: b - a]).sum(dtype=np.uint64) + np.uint64(b - a)
            out.append(mix(np.array([short] if b > a else [], np.uint64)))
    return out


def with_text_columns(
    docs: DataFrame, text: str, fields: str, make: Callable[[], Callable], keep_text: bool = True
) -> DataFrame:
    """Append columns computed from one text column; every other column passes unchanged.

    ``make()`` runs once per task and returns a function from a list of texts (or None) to
    one list or array per new field. Columns of ``docs`` that have a new field's name are
    replaced. Without ``keep_text`` the text column itself is left out."""
    bound_batches(docs.sparkSession)
    new = StructType.fromDDL(fields)
    docs = docs.drop(*new.names)
    kept = [f for f in docs.schema.fields if keep_text or f.name != text]
    schema = StructType([*kept, *new.fields])
    kinds = [f.type for f in to_arrow_schema(new)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = make()
        for batch in batches:
            texts = batch.column(text).to_pylist()
            for part in slices(texts):
                rows = batch.slice(part.start, part.stop - part.start)
                made = [pa.array(v, k) for v, k in zip(score(texts[part]), kinds, strict=True)]
                old = [rows.column(f.name) for f in kept]
                yield pa.RecordBatch.from_arrays([*old, *made], names=schema.names)

    return docs.mapInArrow(run, schema)


def filter_by_text(docs: DataFrame, text: str, make: Callable[[], Callable]) -> DataFrame:
    """Keep the rows whose text passes; all columns stay as they are.

    ``make()`` runs once per task and returns a function from a list of texts (or None) to
    one truth value each."""
    bound_batches(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passes = make()
        for batch in batches:
            texts = batch.column(text).to_pylist()
            for part in slices(texts):
                keep = pa.array([bool(k) for k in passes(texts[part])], pa.bool_())
                yield batch.slice(part.start, part.stop - part.start).filter(keep)

    return docs.mapInArrow(run, docs.schema)
