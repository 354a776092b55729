"""Detection and redaction of personal data (PII) in documents."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowcast.llm.anchors import Span, find_spans
from rowcast.llm.batches import Columns, with_text_derived_columns
from rowcast.llm.columns import temp_column_name

_SLICE_BYTES = 2 << 20


def with_personal_spans(docs: DataFrame) -> DataFrame:
    """Add `spans`: the `kind`, `start` and `end` of every PII match in the full text.

    Offsets are in code points, and `end` is exclusive. Spans are sorted by start, then by kind in
    `anchors.KINDS` order. Spans can overlap only if their kinds differ. A null or empty text has no
    spans. Requires no shuffle and runs in time linear in the text length.
    """

    def detect_batch(texts: pa.StringArray) -> Columns:
        return [[find_spans(text) for text in texts.to_pylist()]]

    schema = "spans array<struct<kind: string, start: int, end: int>>"
    return with_text_derived_columns(docs, detect_batch, schema, _SLICE_BYTES)


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """Replace PII in `text` with placeholders such as `[EMAIL]`, keeping every row.

    Overlapping spans are merged and use the first span's placeholder. Null texts and texts without
    PII are left unchanged.
    """

    def redact_batch(texts: pa.StringArray) -> Columns:
        texts_with_spans = ((text, find_spans(text)) for text in texts.to_pylist())
        return [
            [
                _redact_spans(text, spans) if spans else None
                for text, spans in texts_with_spans
            ]
        ]

    redacted_col = temp_column_name()
    redacted_df = with_text_derived_columns(
        docs, redact_batch, f"{redacted_col} string", _SLICE_BYTES
    )
    return redacted_df.withColumn("text", F.coalesce(redacted_col, "text")).drop(
        redacted_col
    )


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
