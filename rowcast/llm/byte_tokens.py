"""Encode text as token IDs with the Hugging Face `tokenizers` library."""

import json
import string
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from rowcast.llm import batches
from rowcast.llm.segments import SegmentEncoder

SLICE_BYTES = 4 << 20

_SEGMENTS_PER_CALL = 512
_TRAILING_PUNCTUATION = ".,;:!?"


def _byte_lookup_table(members: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(members))


# Leading bytes of all UTF-8 sequences that may encode whitespace.
_MAY_BE_SPACE = _byte_lookup_table(bytes(range(0x21)) + b"\xc2\xe1\xe2\xe3")
_IS_SPACE = _byte_lookup_table(b" \n")
_IS_LETTER = _byte_lookup_table(string.ascii_letters.encode())
_IS_TRAILING_PUNCTUATION = _byte_lookup_table(_TRAILING_PUNCTUATION.encode())


class TextTokenizer:
    """Produces the same IDs as `tokenizers` does on full texts, without adding special tokens.

    A plain byte-level BPE starts a new token at the space before a word and at the punctuation
    after it. For these tokenizers, only the distinct words in a batch are encoded, which is
    several times faster. All other tokenizers encode the full texts.
    """

    def __init__(self, definition: bytes) -> None:
        self._library = Tokenizer.from_buffer(definition)
        self._library.no_truncation()
        self._library.no_padding()
        vocabulary = self._library.get_vocab()
        self.n_ids = max(vocabulary.values()) + 1
        self._token_bytes = np.zeros(self.n_ids, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        added_tokens = self._library.get_added_tokens_decoder().values()
        self._starts_word = ~_MAY_BE_SPACE
        self._starts_word[[token.content.encode()[0] for token in added_tokens]] = False
        self._by_words = None
        if _is_plain_byte_level(json.loads(definition)):
            self._by_words = SegmentEncoder(self._word_edges, self._encode_segments)

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        if self._by_words:
            return self._by_words.encode(texts)
        return pa.array(map(self._ids, texts.to_pylist()), pa.list_(pa.int32()))

    def _ids(self, text: str) -> np.ndarray:
        (encoding,) = self._library.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoding.ids, np.int32)

    def _word_edges(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of the word boundaries in `data`.

        Whitespace is not split before an added token or at the end of a text.
        """
        positions = np.flatnonzero(data[1:-1] < ord("A")) + 1
        before_word = (
            _IS_SPACE[data[positions]] & self._starts_word[data[positions + 1]]
        )
        after_word = (
            _IS_TRAILING_PUNCTUATION[data[positions]] & _IS_LETTER[data[positions - 1]]
        )
        is_boundary = np.zeros(len(data), bool)
        is_boundary[positions] = before_word | after_word
        is_boundary[offsets[offsets > 0] - 1] = False
        return is_boundary

    def _encode_segments(self, segments: pa.StringArray) -> pa.ListArray:
        """Encode segments in chunks, then split the IDs back into segments by byte offset.

        Adjacent segments share a chunk only if they meet at a word boundary.
        """
        data, offsets = batches.utf8_bytes(segments)
        is_chunk_start = ~self._word_edges(data, offsets)[offsets[:-1]]
        is_chunk_start[::_SEGMENTS_PER_CALL] = True
        chunks = np.split(data, offsets[:-1][is_chunk_start][1:])
        ids = np.concatenate([self._ids(chunk.tobytes().decode()) for chunk in chunks])
        token_offsets = batches.lengths_to_offsets(self._token_bytes[ids])
        return batches.to_list_array(ids, np.searchsorted(token_offsets, offsets))


@lru_cache(maxsize=4)
def load_tokenizer(definition: bytes) -> TextTokenizer:
    """Build a tokenizer from its JSON definition, cached per worker process."""
    return TextTokenizer(definition)


def _is_plain_byte_level(definition: dict) -> bool:
    """Return whether each token character maps to one input byte and spaces delimit words."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    unsupported_settings = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
    )
    return (
        definition.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and model.get("type") == "BPE"
        and not any(model.get(setting) for setting in unsupported_settings)
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and all(
            all(
                "!" <= char <= "~" and char not in _TRAILING_PUNCTUATION
                for char in token["content"]
            )
            and not (token["lstrip"] or token["rstrip"] or token["single_word"])
            for token in definition.get("added_tokens", [])
        )
    )
