"""Token ids of whole texts, encoding every distinct word of a task once.

A byte-pair vocabulary that splits texts into words first gives a word the same ids wherever
it stands. So texts are cut into words with array operations, only words not seen before go
to the tokenizer, and the ids of the texts are put together from the stored ids.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Sequence

import numpy as np

from quarry.llm.text import mix, slices

WORD_VOCABULARY = "word_bpe_49k.json"
# Stored words per task; beyond it the store starts anew, which costs time but no result.
STORED_WORDS = 1_500_000

_BLANK, _LETTER, _NUMBER, _OTHER = range(4)
_WHITE = {*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000}
# Endings that the vocabulary splits off after an apostrophe.
_ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")


def _kind(code: int) -> int:
    if code in _WHITE:
        return _BLANK
    return {"L": _LETTER, "N": _NUMBER}.get(unicodedata.category(chr(code))[0], _OTHER)


_KIND = np.array([_kind(c) for c in range(0x10000)], np.uint8)
_random = np.random.default_rng(7)
_CODE = _random.integers(0, 2**64, 0x10000, dtype=np.uint64)
_PLACE = _random.integers(0, 2**64, 4096, dtype=np.uint64) | np.uint64(1)


def _word_starts(codes: np.ndarray, kind: np.ndarray) -> np.ndarray:
    """Mark the first character of every word: runs of letters, single digits, runs of
    other characters, and the short endings after an apostrophe."""
    start = kind != _BLANK
    start[1:] &= (kind[1:] != kind[:-1]) | (kind[1:] == _NUMBER)
    quotes = np.flatnonzero(start & (codes == 39))
    for ending in _ENDINGS:
        if not len(quotes):
            break
        after = quotes[quotes + len(ending) < len(codes)]
        same = np.ones(len(after), bool)
        for k, char in enumerate(ending, 1):
            same &= codes[after + k] == ord(char)
        hit = after[same]
        start[hit + 1] = False
        rest = hit + len(ending) + 1
        rest = rest[rest < len(codes)]
        start[rest] = kind[rest] != _BLANK
        quotes = np.setdiff1d(quotes, hit)
    return start


class Encoder:
    """Encodes batches of texts exactly as the whole-text tokenizer would."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.whole = Tokenizer.from_file(path)
        self.whole.encode_special_tokens = True
        # The same vocabulary for words that are already cut, one blank between them.
        parts = json.loads(self.whole.to_str()) | {"normalizer": None, "added_tokens": []}
        split = {"type": "Split", "pattern": {"String": " "}, "behavior": "Removed", "invert": False}
        parts["pre_tokenizer"]["pretokenizers"][0] = split
        self.words = Tokenizer.from_str(json.dumps(parts))
        ending = parts["model"]["end_of_word_suffix"]
        self.last = np.zeros(self.whole.get_vocab_size() + 1, bool)
        self.last[[i for t, i in parts["model"]["vocab"].items() if t.endswith(ending)]] = True
        self._forget()

    def _forget(self) -> None:
        self.slot: dict[int, int] = {}
        self.ids = np.zeros(1 << 16, np.uint32)
        self.begin = np.zeros(1, np.int64)

    def _store(self, keys: list[int], words: list[str]) -> None:
        rows = [" ".join(words[i : i + 256]) for i in range(0, len(words), 256)]
        made = [e.ids for e in self.words.encode_batch_fast(rows, add_special_tokens=False)]
        new = np.concatenate([np.array(m, np.uint32) for m in made])
        ends = np.flatnonzero(self.last[new]) + 1
        assert len(ends) == len(words), "a word without a last token"
        used = int(self.begin[-1])
        while used + len(new) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.ids[used : used + len(new)] = new
        self.slot.update(zip(keys, range(len(self.slot), len(self.slot) + len(keys)), strict=True))
        self.begin = np.concatenate([self.begin, used + ends])

    def encode(self, texts: Sequence[str | None]) -> list[np.ndarray]:
        """The ids of every text (none for null)."""
        out: list[np.ndarray] = []
        for part in slices(texts):
            out.extend(self._encode([t or "" for t in texts[part]]))
        return out

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        clean = [
            (t if t.isascii() else unicodedata.normalize("NFC", t).replace("Σ", "σ")).lower()
            for t in texts
        ]
        blobs = [t.encode("utf-16-le", "surrogatepass") for t in clean]
        joined = "\n".join(clean)
        if len(joined) * 2 != sum(map(len, blobs)) + 2 * len(blobs) - 2:
            # Characters beyond the basic plane: those texts go through the tokenizer whole.
            odd = [i for i, t in enumerate(clean) if len(blobs[i]) != 2 * len(t)]
            plain = self._encode(["" if i in set(odd) else t for i, t in enumerate(texts)])
            whole = self.whole.encode_batch_fast([texts[i] for i in odd], add_special_tokens=False)
            for i, encoding in zip(odd, whole, strict=True):
                plain[i] = np.array(encoding.ids, np.uint32)
            return plain
        codes = np.frombuffer(joined.encode("utf-16-le", "surrogatepass"), np.uint16)
        bounds = np.cumsum([0, *(len(t) + 1 for t in clean)])
        if not len(codes):
            return [np.zeros(0, np.uint32) for _ in texts]
        kind = _KIND[codes]
        start = _word_starts(codes, kind)
        inside = kind != _BLANK
        at = np.flatnonzero(start)
        if not len(at):
            return [np.zeros(0, np.uint32) for _ in texts]
        begin = np.flatnonzero(start[inside])
        length = np.diff(begin, append=int(inside.sum()))
        place = np.arange(int(inside.sum())) - np.repeat(begin, length)
        terms = _CODE[codes[inside]] * _PLACE[place & 4095]
        keys = mix(np.add.reduceat(terms, begin) + length.astype(np.uint64))

        distinct, first, inverse = np.unique(keys, return_index=True, return_inverse=True)
        if len(self.slot) + len(distinct) > STORED_WORDS:
            self._forget()
        listed = distinct.tolist()
        slots = [self.slot.get(k, -1) for k in listed]
        new = [i for i, s in enumerate(slots) if s < 0]
        if new:
            spans = zip(at[first[new]].tolist(), length[first[new]].tolist(), strict=True)
            self._store([listed[i] for i in new], [joined[a : a + n] for a, n in spans])
            for i in new:
                slots[i] = self.slot[listed[i]]
        slot = np.array(slots)[inverse]
        sizes = self.begin[slot + 1] - self.begin[slot]
        total = np.concatenate([[0], np.cumsum(sizes)])
        source = np.arange(total[-1]) + np.repeat(self.begin[slot] - total[:-1], sizes)
        ids = self.ids[source]
        cuts = total[np.searchsorted(at, bounds)]
        return [ids[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
