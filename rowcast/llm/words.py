"""Vectorised word tokenisation and hashing for batches of texts, using NumPy."""

import sys
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rowcast.llm.batches import lengths_to_offsets, splitmix64

LETTERS = r"\p{L}\p{M}"
LETTERS_AND_DIGITS = r"\p{L}\p{M}\p{N}"

_HASH_BASE = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class TokenizedTexts:
    """Words in a batch of texts, as spans of `codes` (lowercase code points, 0 for separators)."""

    codes: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    per_text: np.ndarray

    def hashes(self) -> np.ndarray:
        """Compute a polynomial hash of each word.

        All words share one sequence of powers; the power at each word's start is divided out.
        """
        if not len(self.starts):
            return np.empty(0, np.uint64)
        terms = _powers(_HASH_BASE, len(self.codes))
        terms *= self.codes
        sums = np.add.reduceat(terms, self.starts)
        return splitmix64(
            sums * _powers(pow(_HASH_BASE, -1, 1 << 64), len(self.codes))[self.starts]
        )


def split_words(texts: Sequence[str], char_class: str) -> TokenizedTexts:
    """Split texts into runs matching `char_class`, a regex character class without brackets."""
    codes = normalised_code_points(f" {' '.join(texts)} ", char_class)
    is_word_char = codes != 0
    bounds = np.flatnonzero(is_word_char[1:] != is_word_char[:-1]) + 1
    starts = bounds[::2]
    text_starts = lengths_to_offsets([len(text) + 1 for text in texts])
    return TokenizedTexts(
        codes,
        starts,
        bounds[1::2] - starts,
        np.diff(np.searchsorted(starts, text_starts)),
    )


def window_hashes(values: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Hash the window of `width` values at each offset in `starts`."""
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(width):
        hashes += values[offset:][starts]
        hashes *= np.uint64(_HASH_BASE)
    return splitmix64(hashes)


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def normalised_code_points(text: str, char_class: str) -> np.ndarray:
    return _case_folding_table(char_class).take(code_points(text))


@cache
def _case_folding_table(char_class: str) -> np.ndarray:
    """Map each code point to its lowercase form, or to 0 if it is not in `char_class`."""
    table = np.zeros(sys.maxunicode + 1, np.uint32)
    all_codes = np.r_[0:0xD800, 0xE000 : len(table)].astype("<u4")
    all_chars = pa.array([all_codes.tobytes().decode("utf-32-le")])
    word_chars = pc.replace_substring_regex(all_chars, f"[^{char_class}]+", "")
    folded = pc.utf8_lower(pc.utf8_upper(word_chars))
    table[code_points(word_chars[0].as_py())] = code_points(folded[0].as_py())
    return table


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    return np.cumprod(powers, out=powers)
