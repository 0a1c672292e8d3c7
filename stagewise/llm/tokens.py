"""Token ids of whole texts with a public tokenizer file, one word at a time.

The tokenizer never merges across white space, nor from a letter to the
punctuation after it, so a text's ids are the ids of such pieces in a row.
Each Python worker keeps the ids of pieces it has met, by hash, and the library
only sees new ones.  The table is emptied when it grows past a fixed number of
pieces, which bounds memory and changes no result.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

from stagewise.llm.words import SPACED, TextSlice, find_words

END_ID = 1
MOST_PIECES = 3_000_000
#: A letter, then ASCII punctuation.  Apostrophes begin contractions and bars
#: belong to the names of special tokens, so no cut is made before them.
_LETTERS = np.zeros(256, dtype=bool)
_LETTERS[[*range(65, 91), *range(97, 123)]] = True
_PUNCTUATION = np.zeros(256, dtype=bool)
_PUNCTUATION[list(b'!"#$%&()*+,-./:;<=>?@[]^_`{}~' + bytes([92]))] = True


def default_tokenizer() -> str:
    """The word-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class WordTokenizer:
    """Encodes slices of texts, for tokenizers of lower-case words."""

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.library = Tokenizer.from_file(path)
        self._clear()

    def _clear(self) -> None:
        self.known = np.empty(0, dtype=np.uint64)
        self.place = np.empty(0, dtype=np.int64)
        self.count = np.empty(0, dtype=np.int64)
        self.ids = np.empty(0, dtype=np.uint32)

    def _learn(self, hashes: np.ndarray, texts: list[str]) -> None:
        """Letter runs are encoded together and told apart by their places, the rest one by one."""
        plain = np.fromiter((t.isalpha() for t in texts), dtype=bool, count=len(texts))
        together = [t for t, is_plain in zip(texts, plain, strict=True) if is_plain]
        encoded = self.library.encode(" ".join(together), add_special_tokens=False)
        ids = np.array(encoded.ids, dtype=np.uint32)
        begins = np.cumsum([0] + [len(t) + 1 for t in together])
        places = np.fromiter((at for at, _ in encoded.offsets), dtype=np.int64, count=len(ids))
        owner = np.searchsorted(begins, places, side="right") - 1
        count = np.zeros(len(texts), dtype=np.int64)
        count[plain] = np.bincount(owner, minlength=len(together))
        other = [
            self.library.encode(t, add_special_tokens=False).ids
            for t, is_plain in zip(texts, plain, strict=True)
            if not is_plain
        ]
        count[~plain] = [len(i) for i in other]
        rest = np.array([i for one in other for i in one], dtype=np.uint32)
        place = np.zeros(len(texts), dtype=np.int64)
        place[plain] = np.cumsum(count[plain]) - count[plain]
        place[~plain] = len(ids) + np.cumsum(count[~plain]) - count[~plain]
        at = np.searchsorted(self.known, hashes)
        self.known = np.insert(self.known, at, hashes)
        self.place = np.insert(self.place, at, place + len(self.ids))
        self.count = np.insert(self.count, at, count)
        self.ids = np.concatenate([self.ids, ids, rest])

    def encode(self, texts: TextSlice, end_id: int = END_ID) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a slice in a row, ``end_id`` after each text, and the bounds of each text."""
        raw = texts.data.tobytes()
        words = find_words(texts, SPACED, lower=b"<|" not in raw, cut=(_LETTERS, _PUNCTUATION))
        found, first, inverse = np.unique(words.hashes, return_index=True, return_inverse=True)
        if len(self.known) + len(found) > MOST_PIECES:
            self._clear()
        at = np.searchsorted(self.known, found)
        new = np.ones(len(found), dtype=bool)
        inside = at < len(self.known)
        new[inside] = self.known[at[inside]] != found[inside]
        if new.any():
            spans = zip(words.starts[first[new]].tolist(), words.ends[first[new]].tolist(), strict=True)
            self._learn(found[new], [raw[a:b].decode("utf-8", "replace") for a, b in spans])
            at = np.searchsorted(self.known, found)
        place, count = self.place[at][inverse], self.count[at][inverse]
        before = np.concatenate([[0], np.cumsum(count)])
        bounds = before[words.bounds] + np.arange(texts.rows + 1)
        out = np.empty(bounds[-1], dtype=np.uint32)
        source = np.arange(before[-1]) + np.repeat(place - before[:-1], count)
        shift = np.repeat(np.arange(texts.rows), np.diff(before[words.bounds]))
        out[np.arange(before[-1]) + shift] = self.ids[source]
        out[bounds[1:] - 1] = end_id
        return out, bounds


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for each worker process and file, with what it has learnt so far."""
    return WordTokenizer(path)
