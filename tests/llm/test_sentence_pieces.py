import hashlib
import struct
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from rowcast.llm.merge_agenda import MergeTable
from rowcast.llm.queries import piece_round_trip
from rowcast.llm.sentence_pieces import (
    PieceCodec,
    load_codec,
    with_decoded_text,
    with_piece_ids,
)
from rowcast.llm.words import code_points
from tests.builders import table
from tests.comparisons import to_sorted_tuples, get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_docs_from_texts,
    generate_text,
    create_docs_from_rows,
    read_parquet_rows,
    add_extra_columns,
)


@pytest.fixture(scope="module")
def library(piece_model) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=piece_model)


@pytest.fixture(scope="module")
def codec(piece_model) -> PieceCodec:
    return PieceCodec(Path(piece_model).read_bytes())


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.text() | st.text("the an▁\n=é日", max_size=120), max_size=5))
def test_encoded_ids_match_sentencepiece(codec, library, texts):
    actual = codec.encode(pa.array(texts, pa.string())).to_pylist()
    assert actual == [library.encode(text) for text in texts]


def build_model_without_byte_fallback() -> bytes:
    """Build a synthetic BPE model protobuf with no byte pieces and no EOS ID."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text: str, score: float, piece_type: int) -> bytes:
        return encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )

    vocab = ["ab", "▁a", "bé", "abab", "▁ab", "▁", "a", "b", "é"]
    normal_pieces = b"".join(
        encode_piece(piece, -rank, 1) for rank, piece in enumerate(vocab)
    )
    return (
        encode_piece("<unk>", 0, 2)
        + normal_pieces
        + encode_field(2, b"\x18\x02")
        + encode_field(3, encode_field(1, b"identity"))
    )


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.text("abé x日🙂", max_size=80), max_size=5))
def test_consecutive_unknown_characters_encode_to_one_id_without_byte_fallback(texts):
    model = build_model_without_byte_fallback()
    actual = load_codec(model).encode(pa.array(texts, pa.string())).to_pylist()
    assert actual == list(map(SentencePieceProcessor(model_proto=model).encode, texts))


def test_appending_eos_raises_when_model_has_no_eos_id(spark, path):
    Path(path("small.model")).write_bytes(build_model_without_byte_fallback())
    docs = create_docs_from_texts(spark, ["ab xx"])
    assert with_piece_ids(docs, path("small.model"), end_id=False).first().ids == [
        5,
        6,
        0,
    ]
    with pytest.raises(ValueError, match="no end id"):
        with_piece_ids(docs, path("small.model"))


@pytest.mark.parametrize("length", [1, 2, 47, 48, 49, 50, 3000])
def test_matrix_and_heap_merges_match_sentencepiece(codec, library, length):
    texts = [
        generate_text(length, length).replace(" ", "")[:length],
        "=" * length,
        " " * length,
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == library.encode(texts)


@pytest.mark.parametrize("padding", [0, 100])
def test_merge_prefers_highest_score_then_leftmost_pair(padding):
    scores = {"a": 0, "b": 0, "c": 0, "-": 0, "ab": -2, "bc": -1, "aa": -3}
    vocab = list(scores)
    merge_table = MergeTable(
        {piece: (vocab.index(piece), scores[piece]) for piece in vocab}, len(vocab)
    )
    text = "abcaaa" + "-" * padding
    symbols, _ = merge_table.merge(code_points(text), np.array([0, len(text)]))
    assert [vocab[symbol] for symbol in symbols[:4]] == ["a", "bc", "aa", "a"]


def test_check_raises_on_mismatched_ids(codec):
    with pytest.raises(ValueError, match="does not reproduce"):
        codec.check(pa.array(["one two"]), codec.encode(pa.array(["one three"])))


def test_edge_case_encoding_and_decoding_match_sentencepiece(
    spark, piece_model, library
):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(200_000, 1)]),
        (None, "no id"),
        (4, "one"),
    ]
    docs = add_extra_columns(create_docs_from_rows(spark, rows), "ids decoded other")
    encoded_df = with_piece_ids(docs, piece_model, decode=True)
    assert encoded_df.columns == docs.columns
    expected = [
        (doc_id, [*library.encode(text or ""), library.eos_id()])
        for doc_id, text in rows
    ]
    assert [tuple(row) for row in encoded_df.drop("text").collect()] == [
        (doc_id, ids, library.decode(ids), "other") for doc_id, ids in expected
    ]


def test_stored_ids_decode_to_original_text(spark, piece_model):
    encoded_df = with_piece_ids(
        create_docs_from_texts(spark, ["Grüße 🙂", ""]), piece_model, end_id=False
    )
    ids_df = encoded_df.select("ids").union(
        table(spark, [(None,), ([None, 2],)], "ids array<int>")
    )
    decoded_df = with_decoded_text(ids_df, piece_model).select("decoded")
    assert to_sorted_tuples(decoded_df) == [("",), ("",), ("",), ("Grüße 🙂",)]


def test_invalid_utf8_bytes_are_replaced(spark, piece_model):
    # The text deliberately contains an invalid UTF-8 byte.
    docs = spark.sql("SELECT 1L AS doc_id, string(x'61ff62') AS text")
    assert with_piece_ids(docs, piece_model, decode=True).first().decoded == "a�b"


def test_downstream_filter_does_not_reevaluate_udf_or_shuffle(spark, piece_model):
    encoded_df = with_piece_ids(
        create_docs_from_texts(spark, ["a"]), piece_model
    ).filter("size(ids) > 1")
    plan = get_physical_plan(encoded_df)
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_empty_input_returns_no_rows(spark, piece_model):
    assert (
        with_piece_ids(create_docs_from_texts(spark, []), piece_model).collect() == []
    )


def test_query_digests_match_sentencepiece(spark, sample_dir, library):
    def build_expected_row(row: dict) -> tuple:
        ids = library.encode(row["text"], add_eos=True)
        texts = " ".join(map(str, ids)), library.decode(ids)
        return (
            row["doc_id"],
            len(ids),
            *(hashlib.sha256(t.encode()).hexdigest() for t in texts),
        )

    expected = sorted(
        map(build_expected_row, read_parquet_rows(sample_dir, "documents"))
    )
    assert to_sorted_tuples(piece_round_trip(spark, sample_dir)) == expected
