"""Convert texts to code point arrays and normalise case and punctuation."""

from __future__ import annotations

import functools
import sys
import unicodedata

import numpy as np

from staycast.llm.kernels import sizes_to_offsets

SEPARATOR_CODE = ord(" ")
# Unicode assigns letters and digits in its first four planes only.
_LETTER_PLANES_END = 0x40000


def to_code_points(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points, with a newline after each text, and the text offsets."""
    decoded = [text.decode(errors="replace") + "\n" for text in texts]
    code_points = np.frombuffer("".join(decoded).encode("utf-32-le"), "<u4")
    return code_points, sizes_to_offsets([len(text) for text in decoded])


def fold(code_points: np.ndarray) -> np.ndarray:
    """Case-fold letters, marks and digits, and map everything else to `SEPARATOR_CODE`."""
    return _case_fold_table().take(code_points)


@functools.cache
def _case_fold_table() -> np.ndarray:
    table = np.full(sys.maxunicode + 1, SEPARATOR_CODE, np.uint32)
    for char in map(chr, range(_LETTER_PLANES_END)):
        if unicodedata.category(char)[0] in "LMN":
            table[ord(char)] = ord(char.casefold()[0])
    return table
