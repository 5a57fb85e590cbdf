"""Packing of tokenised documents into training sequences of a fixed capacity.

Harmonic packing: a piece of length L belongs to the class k = capacity // L, and every
sequence of class k takes exactly k pieces of that class. No sequence needs to know the
others, so each worker packs what it reads, without a shuffle. Documents are cut so that
pieces fall just at the upper end of their class and little room stays empty.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from quarry.llm.text import bound_batches
from quarry.llm.tokens import WORD_VOCABULARY, Encoder
from quarry.sources.tables import read_table

CAPACITY = 2048
# A piece shorter than this is never cut off a longer document.
SHORTEST = 32
END_ID = 1
PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
    "sequence_id long, offset long, sequence_length long"
)


def cut(n: int, capacity: int = CAPACITY, shortest: int = SHORTEST) -> list[int]:
    """Lengths of the pieces of a document of ``n`` tokens.

    Full sequences first, then halves, quarters and so on of the capacity, which fill their
    classes without a gap. The last piece keeps what would be shorter than ``shortest``."""
    pieces = [capacity] * (n // capacity)
    rest, size = n % capacity, capacity // 2
    if pieces and 0 < rest < shortest:
        pieces.pop()
        pieces.append(size)
        rest += size
    while rest >= 2 * shortest:
        if rest >= size and (rest == size or rest - size >= shortest):
            pieces.append(size)
            rest -= size
        size //= 2
        if size < shortest:
            break
    return [*pieces, rest] if rest else pieces


@dataclass
class Packer:
    """Fills the sequences of one worker; ``base`` keeps their ids apart from others'.

    Only pieces of sequences that are not yet full are held: fewer than k of class k."""

    base: int = 0
    capacity: int = CAPACITY
    made: int = 0
    open: dict[int, list[tuple]] = field(default_factory=lambda: defaultdict(list))

    def _close(self, pieces: list[tuple]) -> Iterator[tuple]:
        length = sum(p[2] for p in pieces)
        offset = 0
        for piece in pieces:
            yield (*piece, self.base + self.made, offset, length)
            offset += piece[2]
        self.made += 1

    def add(self, piece: tuple) -> Iterator[tuple]:
        """Take a piece (doc_id, start, length, ...); yields a sequence once it is full."""
        k = self.capacity // piece[2]
        waiting = self.open[k]
        waiting.append(piece)
        if len(waiting) == k:
            yield from self._close(self.open.pop(k))

    def finish(self) -> Iterator[tuple]:
        """Sequences from the unfilled classes, longest pieces first."""
        rest = sorted((p for ps in self.open.values() for p in ps), key=lambda p: -p[2])
        self.open.clear()
        while rest:
            room, taken, left = self.capacity, [], []
            for piece in rest:
                if piece[2] <= room:
                    taken.append(piece)
                    room -= piece[2]
                else:
                    left.append(piece)
            yield from self._close(taken)
            rest = left


def pack_documents(
    docs: DataFrame, tokenizer: str, text: str = "text", key: str = "doc_id", capacity: int = CAPACITY
) -> DataFrame:
    """One row per piece of a document, with its place in a sequence.

    A document is its token ids and an end id, so null and empty texts have one token. Rows
    that repeat are packed as often as they occur. ``ids_crc32`` is the checksum of the
    piece's ids as little-endian 32-bit numbers, ``sequence_length`` the tokens in the
    sequence before it is padded."""
    bound_batches(docs.sparkSession)

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = Encoder(tokenizer)
        packer = Packer(TaskContext.get().partitionId() << 40, capacity)
        names = [c.split()[0] for c in PIECES.split(", ")]

        def frame(rows: list[tuple]) -> pd.DataFrame:
            made = pd.DataFrame(rows, columns=names)
            return made.astype({"doc_id": "Int64"})

        for batch in batches:
            out: list[tuple] = []
            ids_of = encoder.encode(batch["text"].tolist())
            for doc, ids in zip(batch["doc_id"], ids_of, strict=True):
                ids = np.append(ids, END_ID).astype("<u4")
                start = 0
                for n in cut(len(ids), capacity):
                    crc = zlib.crc32(ids[start : start + n].tobytes())
                    out.extend(packer.add((doc, start, n, crc, len(ids))))
                    start += n
            yield frame(out)
        yield frame(list(packer.finish()))

    # Text instead of number: a null key then survives the way through pandas.
    rows = docs.selectExpr(f"cast(`{key}` as string) doc_id", f"`{text}` text")
    return rows.mapInPandas(pack, PIECES)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed with the word vocabulary in the folder ``TOKENIZER_DIR``."""
    docs = read_table(spark, root, "documents", ["doc_id", "text"])
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], WORD_VOCABULARY))
