"""Token ids of whole texts through the ``tokenizers`` library, one distinct word at a time.

The tokenizer splits text at white space before it merges, so the ids of a text are
the ids of its words in order.  Words repeat far more often than texts, so each
Python worker remembers the ids of the words it has met; memory stays bounded
because a full memory is emptied and filled again.
"""

from __future__ import annotations

import os
import re
import struct
from functools import lru_cache

import regex

from quintal.llm.common import Memo

#: Printable characters below the combining marks: no normalisation changes them but lower case.
_PLAIN = re.compile("[!-~¡-ʯ]+")
_PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


def byte_alphabet() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    rest = [b for b in range(256) if b not in set(_PRINTABLE)]
    return {b: chr(b) for b in _PRINTABLE} | {b: chr(256 + k) for k, b in enumerate(rest)}


class WordIds:
    """Encodes texts exactly as ``Tokenizer.encode(text, add_special_tokens=False)`` does.

    It suits tokenizers that drop white space and mark the ends of words.
    """

    def __init__(self, path: str, most_words: int = 400_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.letters = byte_alphabet()
        self.parts = Memo(self._part, most_words)
        self.words = Memo(self._word, most_words)

    def _part(self, part: str) -> bytes:
        spelled = part if part.isascii() else part.encode().decode("latin-1").translate(self.letters)
        ids = [t.id for t in self.tokenizer.model.tokenize(spelled)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _word(self, word: str) -> bytes:
        if not word:
            return b""
        if _PLAIN.fullmatch(word) and "<|" not in word:
            lower = word.lower()
            if lower.isalpha():
                return self.parts[lower]
            if lower[:-1].isalpha():  # one mark behind the letters
                return self.parts[lower[:-1]] + self.parts[lower[-1]]
            return b"".join(map(self.parts.__getitem__, _PARTS.findall(lower)))
        ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        return b"".join(map(self.words.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(maxsize=2)
def word_ids(path: str) -> WordIds:
    """One encoder for each Python worker and tokenizer file."""
    return WordIds(path)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
