"""Fast byte-level BPE ids from a ``tokenizers`` JSON file.

The file's vocabulary and special strings are read into ``tiktoken``, which gives the same
ids several times faster. The ids of recent words are remembered, since a word's ids do not
depend on its neighbours where single spaces part them.
"""

from __future__ import annotations

import json
import re

import numpy as np
import tiktoken

# The split pattern of byte-level BPE files: contractions, letters, digits, other signs, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SPACE_RUN = re.compile(r"\s ")
REMEMBERED = 300_000


def byte_signs() -> dict[str, int]:
    """The printable character that stands for each byte in such a vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class _WordIds(dict):
    """Ids of a space and the word after it, as little-endian 32-bit numbers."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        ids = self[word] = self.encode(" " + word)
        return ids


class ByteBpe:
    def __init__(self, file: bytes):
        model = json.loads(file)
        signs = byte_signs()
        special = {t["content"]: t["id"] for t in model.get("added_tokens", [])}
        self.tokens = {
            i: bytes(signs[c] for c in token) for token, i in model["model"]["vocab"].items() if token not in special
        }
        self.encoding = tiktoken.Encoding(
            "byte-level",
            pat_str=PATTERN,
            mergeable_ranks={token: i for i, token in self.tokens.items()},
            special_tokens=special,
        )
        self.words = _WordIds(self._plain)

    def _plain(self, text: str) -> bytes:
        return np.array(self.encoding.encode(text, allowed_special="all"), dtype="<u4").tobytes()

    def ids(self, text: str) -> bytes:
        """The ids of a text as little-endian 32-bit numbers."""
        if _SPACE_RUN.search(text):
            return self._plain(text)
        first, *rest = text.split(" ")
        return self._plain(first) + b"".join(map(self.words.__getitem__, rest))

    def sentence_ends(self) -> np.ndarray:
        """For each id: whether a sentence or line ends with it."""
        flags = np.zeros(self.encoding.n_vocab, dtype=bool)
        for i, token in self.tokens.items():
            flags[i] = token.rstrip(b"\"')")[-1:] in (b".", b"!", b"?", b"\n")
        return flags
