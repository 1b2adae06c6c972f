"""Token ids of whole text columns, encoding each distinct word only once.

For tokenizers that treat the words between white space on their own and ignore case, so that a
text's ids are those of its words in a row. What has been encoded is kept for the worker's next
texts.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardline.llm.words import Words

MOST_KEPT = 2_000_000
_encoders: dict[str, WordEncoder] = {}


class WordEncoder:
    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.whole = Tokenizer.from_file(path)
        self.words = Tokenizer.from_file(path)
        self.words.encode_special_tokens = True
        self.special = [t.content for t in self.whole.get_added_tokens_decoder().values()]
        self.forget()

    def forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.first = np.zeros(0, np.int64)
        self.size = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)

    def _learn(self, words: Words, prints: np.ndarray, where: np.ndarray) -> None:
        texts = [words.data[a:b].tobytes().decode("utf-8") for a, b in zip(words.starts[where], words.ends[where], strict=True)]
        encoded = [e.ids for e in self.words.encode_batch_fast(texts, add_special_tokens=False)]
        size = np.fromiter(map(len, encoded), np.int64, len(encoded))
        first = len(self.ids) + np.cumsum(size) - size
        self.ids = np.concatenate([self.ids, np.fromiter((i for e in encoded for i in e), np.int32, int(size.sum()))])
        at = np.searchsorted(self.known, prints)
        self.known = np.insert(self.known, at, prints)
        self.first = np.insert(self.first, at, first)
        self.size = np.insert(self.size, at, size)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and each text's offsets into them; null reads as empty."""
        words = Words(texts, lower=True, split_tails=True)
        if len(self.known) > MOST_KEPT:
            self.forget()
        prints, where, which = np.unique(words.fingerprints(), return_index=True, return_inverse=True)
        at = np.minimum(np.searchsorted(self.known, prints), max(len(self.known) - 1, 0))
        new = self.known[at] != prints if len(self.known) else np.ones(len(prints), bool)
        if new.any():
            self._learn(words, prints[new], where[new])
            at = np.searchsorted(self.known, prints)
        size = self.size[at][which]
        ends = np.cumsum(size)
        ids = self.ids[np.repeat(self.first[at][which] - ends + size, size) + np.arange(int(size.sum()))]
        offsets = np.concatenate([[0], ends])[words.bounds]
        return self._with_special(texts, ids, offsets)

    def _with_special(self, texts: pa.Array, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Texts that hold the string of a special token are encoded as a whole."""
        odd = np.zeros(len(texts), bool)
        for token in self.special:
            odd |= pc.fill_null(pc.match_substring(texts, token), False).to_numpy(zero_copy_only=False)
        if not odd.any():
            return ids, offsets
        parts = [ids[a:b] for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        for k in np.flatnonzero(odd):
            parts[k] = np.array(self.whole.encode(texts[int(k)].as_py(), add_special_tokens=False).ids, np.int32)
        return np.concatenate(parts), np.concatenate([[0], np.cumsum([len(p) for p in parts])])


def encoder(path: str) -> WordEncoder:
    """This worker's encoder for a tokenizer file."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


def append_id(ids: np.ndarray, offsets: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Put ``end_id`` behind every text."""
    return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))
