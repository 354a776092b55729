"""Word tokenization and shingling as native column expressions, which run in the JVM.

A word is a lowercased run of letters, marks and digits. A shingle is `width` consecutive words.
A text with fewer words yields one shingle, and a text without words has none.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SHINGLE_WORDS = 5


def split_words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def build_shingles(words_col: str, width: int) -> Column:
    """Build an ordered array of shingles from a word array column, each a struct of its words."""
    if width < 1:
        raise ValueError(f"a shingle needs at least one word, got {width}")
    n_shingles = F.greatest(F.size(words_col) - (width - 1), F.lit(1))
    return F.arrays_zip(
        *(F.slice(words_col, offset + 1, n_shingles) for offset in range(width))
    )
