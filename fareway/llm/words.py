"""Words as runs of letters and digits, with A-Z in lower case.

Every character outside ASCII belongs to words, so texts are split as UTF-8 bytes.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np

SPLIT_BYTES = 1 << 20
UNKNOWN_WORD = -1
#: For each byte itself, its lower case, or a blank where it separates words.
PLAIN = bytes(b if b > 0x7F or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower())


def split_words(text: bytes) -> list[bytes]:
    return text.translate(PLAIN).split()


def word_numbers(text: bytes, known: dict[bytes, int]) -> np.ndarray:
    """Each word's number in `known`, -1 for others; long texts are split part by part."""
    plain, parts, start = text.translate(PLAIN), [], 0
    while start < len(plain):
        end = plain.find(b" ", start + SPLIT_BYTES)
        end = len(plain) if end < 0 else end
        words = plain[start:end].split()
        parts.append(np.fromiter(map(known.get, words, repeat(UNKNOWN_WORD)), np.int32, len(words)))
        start = end
    return np.concatenate(parts) if parts else np.empty(0, np.int32)
