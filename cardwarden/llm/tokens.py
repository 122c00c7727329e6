"""Encoders read from their public files, for use inside tasks."""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
import sentencepiece
import tiktoken
from tokenizers import Tokenizer

#: How byte-level encoders cut text before they merge bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Stands for a space in the names of pieces.
SPACE = "\u2581"
#: Runs without a split of this many characters take the merging time of their squared length.
LONG_RUN = re.compile(r"\S{5000}|\s{5000}")


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the vocabulary: itself if it is visible, else the next
    free one from U+0100 on."""
    seen = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(seen)]
    return {chr(b): b for b in seen} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


class ByteEncoder:
    """A byte-level BPE whose ids follow its merges, as the file at ``path`` states it."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            stated = json.load(f)
        vocabulary, merges = stated["model"]["vocab"], stated["model"]["merges"]
        made = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in merges]
        if (stated["pre_tokenizer"] or {}).get("type") != "ByteLevel" or made != sorted(made):
            raise ValueError(f"{path} is not a byte-level encoder whose ids follow its merges")
        self.special = {t["content"]: t["id"] for t in stated["added_tokens"]}
        letters = _byte_letters()
        ranks = {bytes(letters[c] for c in word): i for word, i in vocabulary.items()
                 if word not in self.special}
        self.size = max([*vocabulary.values(), *self.special.values()]) + 1
        self.bytes = [b""] * self.size
        for word, i in ranks.items():
            self.bytes[i] = word
        self._fast = tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks,
                                       special_tokens=self.special)
        self._steady = Tokenizer.from_file(path)

    def encode(self, text: str, special: bool = True) -> np.ndarray:
        """The ids of ``text``; with ``special`` unset, special tokens in it are ordinary text."""
        if LONG_RUN.search(text):
            self._steady.encode_special_tokens = not special
            return np.array(self._steady.encode(text, add_special_tokens=False).ids, np.uint32)
        return self._fast.encode_to_numpy(text, allowed_special="all" if special else set(),
                                          disallowed_special=())


@lru_cache(maxsize=2)
def byte_encoder(path: str) -> ByteEncoder:
    return ByteEncoder(path)


class PieceEncoder:
    """A sentence-piece model, which reads every text with a space before it."""

    def __init__(self, path: str):
        self._model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.size = self._model.get_piece_size()
        names = self._model.id_to_piece(list(range(self.size)))
        if any(SPACE in name.lstrip(SPACE) for name in names):
            raise ValueError(f"{path} has pieces that go on after a space")
        self._space = self._model.piece_to_id(SPACE)
        self.bytes = [self._of(i, name) for i, name in enumerate(names)]

    def _of(self, i: int, name: str) -> bytes:
        if self._model.is_byte(i):
            return bytes([int(name[3:5], 16)])  # <0xHH>
        if self._model.is_control(i) or self._model.is_unknown(i):
            return b""
        return name.replace(SPACE, " ").encode()

    def encode(self, text: str) -> np.ndarray:
        """The ids of ``text``, which begins with a space: the one that the model adds."""
        if text == " ":
            return np.array([self._space], np.int64)
        return np.array(self._model.encode(text[1:], num_threads=1), np.int64)


@lru_cache(maxsize=2)
def piece_encoder(path: str) -> PieceEncoder:
    return PieceEncoder(path)
