"""Fast ids of a word-end BPE ``tokenizers`` JSON file: lower case, white space dropped.

Words in Latin letters are split here and merged by ``tiktoken``, which gives the same ids several
times faster; a control character stands for the end of a word. Words with other characters go to
``tokenizers`` itself, one by one, since white space always parts tokens.
"""

from __future__ import annotations

import json
import re
import unicodedata
from array import array
from itertools import groupby

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from smogwatch.llm.byte_bpe import byte_signs
from smogwatch.llm.frames import WHITESPACE

END = "\x01"
# Latin letters, digits and common signs: each is its own normal form, and has one lower-case letter.
PLAIN = [chr(i) for i in (*range(0x20, 0x7F), *range(0xA1, 0x130), *range(0x131, 0x250), *range(0x2010, 0x2028), 0x20AC)]
SPACE = re.compile("[ \t\n\x0b\x0c\r]+")


def one_of(kinds: str) -> str:
    """A pattern for the plain characters of some Unicode categories."""
    return "[" + "".join(re.escape(c) for c in PLAIN if unicodedata.category(c)[0] in kinds) + "]"


PARTS = re.compile(f"{one_of('L')}+|{one_of('N')}|'s|'t|'re|'ve|'m|'ll|'d|{one_of('MPSC')}+")
# Other characters, and what may begin the name of a special token.
OTHER = re.compile(f"[^{re.escape(''.join(PLAIN))}\t\n\x0b\x0c\r]|<\\|")


class WordBpe:
    def __init__(self, file: bytes):
        self.model = Tokenizer.from_buffer(file)
        signs, model = byte_signs(), json.loads(file)
        special = {t["content"] for t in model["added_tokens"]}
        ranks = {
            bytes(signs[c] for c in token.removesuffix("</w>")) + END.encode() * token.endswith("</w>"): i
            for token, i in model["model"]["vocab"].items()
            if token not in special
        }
        # encode_to_numpy, which makes no object for each id, looks for special tokens; no text gives this one.
        unused = {2 * END: max(ranks.values()) + 1}
        self.encoding = tiktoken.Encoding("words", pat_str=f"[^{END}]+{END}", mergeable_ranks=ranks, special_tokens=unused)

    def ids(self, text: str) -> array:
        """The ids of a text as unsigned 32-bit numbers."""
        lower = text.lower()
        parts = PARTS.findall(lower)
        ended = END.join([*parts, ""])
        # Parts and white space make up the whole text, unless it has other characters.
        if len(ended) - len(parts) + sum(map(lower.count, WHITESPACE)) == len(lower) and "<|" not in text:
            return array("I", self.encoding.encode_to_numpy(ended, disallowed_special=()).tobytes())
        out = array("I")
        for odd, words in groupby(SPACE.split(text), lambda word: bool(OTHER.search(word))):
            for part in words if odd else [" ".join(words)]:
                out += array("I", self.model.encode(part, add_special_tokens=False).ids) if odd else self.ids(part)
        return out
