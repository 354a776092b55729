"""Synthetic test texts and tables, and reference implementations of shared logic."""

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import table

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "one",
    "  two   spaces\tand a tab ",
    "nul\x00inside",
    "naïve Straße ΟΔΟΣ é",
    "日本語のテキスト",
    "🙂 emoji 👩‍👩‍👧 \U0010ffff",
    "▁marks▁▁already <s> </s> <unk> <0x41> <|endoftext|>",
    "no break 　wide  em \u0085next",
    "12345 !!! ...",
    "a" * 5000,
    " " * 300 + "x",
]


def generate_text(n_words: int, seed: int) -> str:
    """Generate random words, so that texts from different seeds share no shingles."""
    rng = random.Random(seed)
    words = (rng.choices("aeioulmnrst", k=rng.randint(2, 8)) for _ in range(n_words))
    return " ".join(map("".join, words))


def replace_random_words(text: str, n_edits: int, seed: int) -> str:
    """Replace `n_edits` randomly chosen words with unique tokens."""
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def create_docs_from_texts(
    spark: SparkSession, texts: Iterable[str | None]
) -> DataFrame:
    return create_docs_from_rows(spark, enumerate(texts))


def create_docs_from_rows(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return table(spark, rows, "doc_id bigint, text string")


def add_extra_columns(df: DataFrame, names: str) -> DataFrame:
    """Add a literal column for each space-separated name, using the name as its value."""
    return df.withColumns({name: F.lit(name) for name in names.split()})


def read_parquet_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def get_shingles(text: str | None, width: int = 5) -> list[tuple[str, ...]]:
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    n_shingles = max(len(words) - width + 1, 1) if words else 0
    return [tuple(words[start : start + width]) for start in range(n_shingles)]


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node ID in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
