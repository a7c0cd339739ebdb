"""Token ids of texts under a tokenizer that never joins two words.

Words repeat far more often than they are new, so each task tokenizes a word
once and afterwards only looks it up.
"""

from __future__ import annotations

import os
import re

import numpy as np
from tokenizers import Tokenizer

ID_BYTES = 4
#: Words that are remembered before starting afresh; bounds the memory of a task.
MAX_WORDS = 400_000
#: Bytes of the longest word worth remembering; longer ones are mostly encoded data and seen once.
MAX_LENGTH = 64
#: A word of letters whose lower-case forms are single characters, and a mark that is split off it.
_SIMPLE = re.compile(r"([A-Za-zÀ-ÖØ-öø-įĲ-ɏ]+)([.,:;]?)")
#: How byte-level tokenizers write the bytes that are no visible Latin-1 characters.
_STAND_INS = {b: 256 + n for n, b in enumerate([*range(33), *range(127, 161), 173])}


class WordTokens:
    """A tokenizer file whose tokens never hold white space, with what it has seen."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        self.size = self._tokenizer.get_vocab_size()
        self._known: dict[bytes, bytes] = {}
        self._simple: dict[str, bytes] = {}

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit numbers."""
        split = [text.split() for text in texts]
        known = self._known
        for seen in (known, self._simple):
            if len(seen) > MAX_WORDS:
                seen.clear()
        new = set().union(*split).difference(known)
        if new:
            self._learn(new)
        ids = [b"".join(map(known.__getitem__, words)) for words in split]
        for word in new:
            if len(word) > MAX_LENGTH:
                del known[word]
        return ids

    def _learn(self, new: set[bytes]) -> None:
        """Tokenize new words; the simple ones without case and final mark, straight by the merges."""
        odd = []
        for word in new:
            simple = _SIMPLE.fullmatch(word.decode("utf-8", "replace"))
            if simple:
                self._known[word] = self._merge(simple[1].lower()) + (self._merge(simple[2]) if simple[2] else b"")
            else:
                odd.append(word)
        found = self._tokenizer.encode_batch_fast([w.decode("utf-8", "replace") for w in odd], add_special_tokens=False)
        self._known.update((word, np.array(e.ids, "<u4").tobytes()) for word, e in zip(odd, found, strict=True))

    def _merge(self, part: str) -> bytes:
        ids = self._simple.get(part)
        if ids is None:
            as_bytes = part if part.isascii() else part.encode().decode("latin-1").translate(_STAND_INS)
            ids = b"".join([t.id.to_bytes(ID_BYTES, "little") for t in self._model.tokenize(as_bytes)])
            if len(part) <= MAX_LENGTH:
                self._simple[part] = ids
        return ids
