"""Words of a text as the overlap and resampling operators compare them.

A word is a run of digits, letters and all characters beyond ASCII; A-Z count as a-z.
Texts are handled as UTF-8 bytes, where each byte of a character beyond ASCII is 128 or more.
"""

from __future__ import annotations

import string

_KEPT = (string.digits + string.ascii_lowercase).encode() + bytes(range(128, 256))
#: Lower case for A-Z, and a space for every byte that belongs to no word.
_FOLD = bytes(b if b in _KEPT else ord(chr(b).lower()) if chr(b) in string.ascii_uppercase else 32 for b in range(256))


def plain_words(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text in order; null has none."""
    return text.translate(_FOLD).split() if text else []
