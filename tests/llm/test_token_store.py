import struct
import zlib
from itertools import accumulate, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rowcast.llm import rans
from rowcast.llm.byte_tokens import TextTokenizer
from rowcast.llm.queries import token_store_round_trip, resolve_tokenizer_path
from rowcast.llm.segments import SegmentEncoder
from rowcast.llm.token_store import (
    read_token_range,
    read_token_store,
    write_token_store,
)
from tests.comparisons import to_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_docs_from_texts,
    generate_text,
    create_docs_from_rows,
    read_parquet_rows,
    add_extra_columns,
)


@pytest.fixture(scope="module")
def library(byte_tokenizer) -> Tokenizer:
    return Tokenizer.from_file(byte_tokenizer)


@pytest.fixture(scope="module")
def tokenizer(byte_tokenizer) -> TextTokenizer:
    return TextTokenizer(Path(byte_tokenizer).read_bytes())


def encode_text(reference_tokenizer: Tokenizer, text: str | None) -> list[int]:
    return reference_tokenizer.encode(text or "", add_special_tokens=False).ids


FRAGMENTS = [*"  \n\t\x1c\u0085  　a1.,!é日'", "'s", " the", "'ll", "<|endoftext|>"]


@settings(max_examples=1000, deadline=None, database=None)
@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), max_size=4)
)
@example(["end\n\n", "start", "\n", "\nx", "\n\n<|endoftext|>"])
def test_per_word_encoding_matches_full_text_encoding(tokenizer, library, texts):
    actual = tokenizer.encode(pa.array(texts, pa.string())).to_pylist()
    assert actual == [encode_text(library, text) for text in texts]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    path = resolve_tokenizer_path("word_bpe_49k.json")
    texts = EDGE_CASE_TEXTS[1:]
    actual = TextTokenizer(Path(path).read_bytes()).encode(pa.array(texts)).to_pylist()
    reference_tokenizer = Tokenizer.from_file(path)
    assert actual == [encode_text(reference_tokenizer, text) for text in texts]


def test_cache_reuses_recent_segments_and_evicts_old_ones():
    cache_misses = []

    def encode_as_lengths(segments: pa.StringArray) -> pa.ListArray:
        cache_misses.extend(segments.to_pylist())
        return pa.array(
            [[len(text)] for text in segments.to_pylist()], pa.list_(pa.int32())
        )

    encoder = SegmentEncoder(
        lambda data, _: data == ord(" "), encode_as_lengths, memo_bytes=6
    )
    actual = [
        encoder.encode(pa.array([text]))[0].as_py()
        for text in (" a bb a", " a ccc", " bb a")
    ]
    assert actual == [[2, 3, 2], [2, 4], [3, 2]]
    assert cache_misses == [" a", " bb", " ccc", " bb"]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.integers(0, 3) | st.integers(0, 900)),
    *[st.integers(1, 5)] * 2,
    st.data(),
)
def test_any_block_slice_decodes_to_original_symbols(symbols, lanes, steps, data):
    symbols = np.array(symbols, np.int32)
    freq_table = rans.FrequencyTable.from_counts(np.bincount(symbols, minlength=1))
    block = rans.encode_block(symbols, freq_table, lanes, steps)
    freq_table = rans.FrequencyTable.from_bytes(freq_table.to_bytes())
    start, stop = (data.draw(st.integers(0, len(symbols) + 1)) for _ in range(2))
    assert rans.decode_block(block, freq_table).tolist() == symbols.tolist()
    assert (
        rans.decode_block(block, freq_table, start, stop).tolist()
        == symbols[start:stop].tolist()
    )


def test_compressed_block_size_is_near_entropy_bound():
    symbols = np.random.default_rng(0).zipf(1.2, 2_200_000) % 50_000
    counts = np.bincount(symbols)
    entropy_bytes = -(np.log2(counts[symbols] / len(symbols))).sum() / 8
    freq_table = rans.FrequencyTable.from_counts(counts)
    block = rans.encode_block(symbols, freq_table)
    assert entropy_bytes < len(block) < 1.03 * entropy_bytes
    assert np.array_equal(rans.decode_block(block, freq_table), symbols)


def test_corruption_is_isolated_to_one_span():
    symbols = np.random.default_rng(0).integers(0, 200, 4000)
    freq_table = rans.FrequencyTable.from_counts(np.bincount(symbols))
    block = bytearray(
        rans.encode_block(symbols, freq_table, max_lanes=4, steps_per_span=250)
    )
    # Deliberately corrupt one byte in the first span.
    block[500] ^= 0xFF
    with pytest.raises(rans.CorruptDataError):
        rans.decode_block(block, freq_table)
    assert np.array_equal(rans.decode_block(block, freq_table, 1000), symbols[1000:])
    with pytest.raises(rans.CorruptDataError, match="another frequency table"):
        rans.decode_block(block, rans.FrequencyTable.from_counts(np.ones(200)))


def test_edge_case_documents_are_stored_in_doc_id_order(
    spark, path, byte_tokenizer, library
):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(150_000, 0),
        *(generate_text(40, seed) for seed in range(200)),
    ]
    rows = [
        (-(2**63), "lowest"),
        *[(-1, "twice")] * 2,
        *enumerate(texts),
        (None, "no id"),
    ]
    docs = add_extra_columns(
        create_docs_from_rows(spark, reversed(rows)), "origin block ids start"
    )
    write_token_store(
        docs, path("a store"), byte_tokenizer, end_id=70_000, block_bytes=2000
    )

    expected_ids = [[*encode_text(library, text), 70_000] for _, text in rows]
    actual = read_token_store(spark, path("a store")).orderBy("start").collect()
    assert [(row.doc_id, row.ids) for row in actual] == [
        (doc_id, ids) for (doc_id, _), ids in zip(rows, expected_ids)
    ]
    assert [row.start for row in actual] == [0, *accumulate(map(len, expected_ids))][
        :-1
    ]

    token_stream = list(chain(*expected_ids))
    for start, stop in [
        (0, 1),
        (100_000, len(token_stream) - 777),
        (len(token_stream), len(token_stream) + 5),
    ]:
        chunks = to_sorted_tuples(read_token_range(spark, path("a store"), start, stop))
        assert list(chain(*(chunk for _, chunk in chunks))) == token_stream[start:stop]

    index_df = spark.read.parquet(path("a store/blocks"))
    assert index_df.count() > 20
    assert (
        index_df.orderBy("file", "offset").collect()
        == index_df.orderBy("start").collect()
    )


def test_read_raises_on_corrupt_file(spark, path, byte_tokenizer):
    write_token_store(
        create_docs_from_texts(spark, [generate_text(100, 0)]),
        path("store"),
        byte_tokenizer,
        end_id=0,
    )
    (file,) = Path(path("store")).glob("*.rans")
    # Deliberately corrupt the document ID.
    file.write_bytes(file.read_bytes()[:8] + b"\x07" + file.read_bytes()[9:])
    with pytest.raises(Exception, match="is damaged"):
        read_token_store(spark, path("store")).collect()


def test_empty_input_writes_empty_store(spark, path, byte_tokenizer):
    write_token_store(
        create_docs_from_texts(spark, []), path("store"), byte_tokenizer, end_id=0
    )
    assert read_token_store(spark, path("store")).collect() == []


def test_round_trip_query_matches_reference_tokenizer(
    spark, sample_dir, library, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    expected, start = [], 0
    for doc in sorted(
        read_parquet_rows(sample_dir, "documents"), key=lambda doc: doc["doc_id"]
    ):
        ids = [*encode_text(library, doc["text"]), 0]
        checksum = zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))
        expected.append((doc["doc_id"], start, len(ids), checksum))
        start += len(ids)
    assert to_sorted_tuples(token_store_round_trip(spark, sample_dir)) == expected
