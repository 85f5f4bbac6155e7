"""Byte-level BPE token ids of whole texts, with a memo of words.

Words recur, and a byte-level BPE never merges across the places where it first
splits a text. So each distinct piece is encoded once by the tokenizer and its
ids are looked up from then on. The ids equal those of the whole text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator

import numpy as np

#: Pieces at whose ends the tokenizer always splits: a run of Latin letters that
#: no further letter follows, any other run without white space, white space.
PIECE = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-ÿ]++(?![^\x00-\x7F])| ?\S+|\s+(?!\S)|\s+")
#: Pieces that the memo holds before it starts anew; bounds a worker's memory.
MEMO = 500_000
#: Stands between the ids of two pieces; no id comes near it, so its bytes occur nowhere else.
PARTING = 2**32 - 1
TOKENIZER_FILE = "byte_bpe_50k.json"


def tokenizer_path(folder: str | None = None) -> str:
    """The tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


class Encoder:
    """Encodes texts to little-endian unsigned 32-bit ids."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.newline = self._ids("\n")
        self.memo: dict[str, bytes] = {}

    @classmethod
    def of(cls, path: str) -> Encoder:
        """The worker's encoder for this file; tasks in one worker share its memo.

        It is kept on the tokenizers module, which a worker imports once; this
        module may come anew with every task.
        """
        import tokenizers

        encoders = vars(tokenizers).setdefault("authwatch_encoders", {})
        if path not in encoders:
            encoders[path] = cls(path)
        return encoders[path]

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        split = [None if any(s in t for s in self.special) else PIECE.findall(t) for t in texts]
        new = set().union(*(s for s in split if s)) - self.memo.keys()
        if len(self.memo) + len(new) > MEMO:
            self.memo.clear()
            new = set().union(*(s for s in split if s))
        self._learn(new)
        for text, pieces in zip(texts, split, strict=True):
            yield self._ids(text).tobytes() if pieces is None else b"".join(map(self.memo.__getitem__, pieces))

    def _learn(self, pieces: set[str]) -> None:
        """Encode pieces many at a time, parted by line breaks, which are split off as ids of their own."""
        words = [p for p in pieces if not p.isspace()]
        for p in pieces.difference(words):
            self.memo[p] = self._ids(p).tobytes()
        for i in range(0, len(words), 4096):
            part = words[i : i + 4096]
            ids = self._ids("\n".join(part))
            ids[ids == self.newline[0]] = PARTING
            self.memo.update(zip(part, ids.tobytes().split(ids.dtype.type(PARTING).tobytes()), strict=True))
