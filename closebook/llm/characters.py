"""Convert text to code point arrays, normalizing case and punctuation."""

import sys
import unicodedata
from functools import cache

import numpy as np
import pyarrow as pa

from closebook.llm.arrays import lengths_to_offsets

SEPARATOR = 0

# Unicode general categories for letters, marks and numbers.
WORD_CATEGORIES = "LMN"

# There are no letters or numbers beyond the first four Unicode planes.
LAST_WORD_CODE_POINT = 0x3FFFF


@cache
def _build_case_fold_table() -> np.ndarray:
    table = np.full(sys.maxunicode + 1, SEPARATOR, np.uint32)
    for character in map(chr, range(LAST_WORD_CODE_POINT + 1)):
        if unicodedata.category(character)[0] in WORD_CATEGORIES:
            table[ord(character)] = ord(character.lower()[0])
    return table


def decode_texts(texts: pa.Array) -> list[str]:
    """Decode texts to Python strings, substituting the replacement character for invalid UTF-8."""
    return [
        text.decode(errors="replace")
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]


def to_folded_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points, with a ``SEPARATOR`` after each text, and the offsets of the texts.

    Letters are lowercased, and non-word characters are replaced with ``SEPARATOR``.
    """
    strings = decode_texts(texts)
    code_points = np.frombuffer("\n".join([*strings, ""]).encode("utf-32-le"), "<u4")
    return _build_case_fold_table().take(code_points), lengths_to_offsets(
        np.fromiter(map(len, strings), np.int64) + 1
    )
