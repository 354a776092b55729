"""All addresses, numbers and credentials in this file are made up for the test."""

import hashlib
import re
import time
from itertools import permutations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rowcast.llm.anchors import BASE_KINDS, find_spans
from rowcast.llm.personal_data import redact_personal_data, with_personal_spans
from rowcast.llm.queries import personal_data_report
from tests.comparisons import to_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_docs_from_texts,
    generate_text,
    create_docs_from_rows,
    read_parquet_rows,
    add_extra_columns,
)


def extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def passes_luhn(value: str) -> bool:
    weighted_digits = (
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(extract_digits(value)))
    )
    return sum(number - 9 * (number > 9) for number in weighted_digits) % 10 == 0


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda v: 14 <= len(extract_digits(v)) <= 19 and passes_luhn(v),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def find_pii_spans_reference(text: str) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


UNTERMINATED_PRIVATE_KEY = "-----BEGIN EC PRIVATE KEY-----" + f"\n{'MadeUp+/' * 8}" * 2
COMPLETE_PRIVATE_KEY = f"{UNTERMINATED_PRIVATE_KEY}\nAA==\n-----END EC PRIVATE KEY-----"

FRAGMENTS = [*"@.+- ()aZ_%:01é🙂٣\n", "255", "256", "1.2.", "a@b.c"]
FRAGMENTS += ["4111", "1111 ", "+1 555", "0" * 7]


@settings(max_examples=3000, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join))
def test_anchor_expansion_matches_full_regex_scan(text):
    assert [
        span for span in find_spans(text) if span[0] in BASE_KINDS
    ] == find_pii_spans_reference(text)


@pytest.mark.parametrize(
    ("kind", "before", "value", "after"),
    [
        ("email", "🙂 é<", "a.b+c@mail.example.com", ">."),
        ("ip", "at ", "192.0.2.001", ".5"),
        ("card", "pay ", "4111-1111-1111-1111", "."),
        ("phone", "", "+1 (202) 555-0143", " ()"),
        ("adjoined_card", "pay ", "4111 1111 1111 1111", " 12/29"),
        ("adjoined_card", "order 2024 ", "3782-822463-10005", " 1234"),
        ("adjoined_card", "3000 ", "5555555555554444", ""),
        ("adjoined_phone", "call ", "+1 (202) 555-0143", " 2024-01-31"),
        ("adjoined_phone", "", "+44 20 7946 0018", ". 12345 people did"),
        ("spelled_email", "to ", "jo [at] example [dot] org", " now"),
        ("spelled_email", "?to=", "jo%40example.org", "&x=1"),
        ("ipv6", "from ", "2001:db8::8a2e:370:7334", ": refused"),
        ("ipv6", "source:", "2001:db8:0:0:0:0:2:1", "."),
        ("login", "ftp://", "jo:hunter2", "@host/x"),
        ("street", "at ", "221B Old Mill Street", ", town"),
        ("iban", "IBAN: ", "GB82 WEST 1234 5698 7654 32", " and more words"),
        ("iban", "send it to ", "GB82 WEST 1234 5698 7654 32", " now"),
        ("iban", "(", "NL91ABNA0417164300", ")"),
        ("dialled_number", "Tel. ", "(020) 7946 0018", "."),
        ("dialled_number", "<a href=tel:", "5550143", ">"),
        ("account", "Account no. ", "1234-5678-90", ""),
        ("national_id", "SSN is ", "078-05-1120", ""),
        ("secret", 'API_TOKEN = "', "0a1b2c3d4e5f6a7b", '"'),
        ("secret", "Authorization: Bearer ", "abc123def456ghi789jkl0", "\n"),
        ("secret", "é id ", "AKIA" + "TEST" * 4, ","),
        ("secret", "", "ASIA" + "TEST2345" * 2, "."),
        ("secret", "use ", "ghp_" + "madeUp" * 6, " to push"),
        ("secret", "token=", "ghp_" + "made0p" * 6, ""),
        ("secret", "?jwt=", "eyJtYWRl.eyJ1cA.c2lnbg", "&x"),
        ("secret", "key:\n", COMPLETE_PRIVATE_KEY, "\nand more"),
        ("secret", "", UNTERMINATED_PRIVATE_KEY, "\nwas cut off here"),
    ],
)
def test_detects_each_pii_kind_with_exact_offsets(kind, before, value, after):
    assert find_spans(before + value + after) == [
        (kind, len(before), len(before + value))
    ]


@pytest.mark.parametrize(
    "text",
    [
        "meet @ noon, me@home",
        "999.1.2.3.4 is not tried again",
        "4111 1111 1111 1112",
        "+1 555 01",
        "std::vector at 12:30:45, a::b::c",
        "https://example.org:8080/a",
        "the 3 long street and 10 Big Streets",
        "IBAN GB82 WEST 1234 5698 7654 33",
        "to NL91ABNA0417164301 or xNL91ABNA0417164300",
        "4111 1111 1111 1112 12/29",
        " ".join(map(str, range(1990, 2030))),
        "ASIAPACIFICEXCHANGES in Asia, ghp_short, eyJust.so",
        "it starts with -----BEGIN PRIVATE KEY----- and goes on",
        "hotel 5550143",
        "account 12",
        "ssn 000-12-3456",
        "the token: something",
        "look (at) this",
    ],
)
def test_no_false_positives_on_pii_like_text(text):
    assert find_spans(text) == []


@pytest.mark.parametrize(
    "unit",
    ["a", "@", "a@", "1", "1.", "+1", "+1 ", ":", "a%40", "token=", "road"]
    + ["4", "4111 ", "de1", "eyJ", "eyJa.", "ghp_", "-----BEGIN PRIVATE KEY----- "],
)
def test_adversarial_input_is_scanned_in_linear_time(unit):
    start_time = time.process_time()
    find_spans(unit * 100_000 + "@")
    assert time.process_time() - start_time < 10


def test_edge_case_rows_preserve_columns_and_have_no_spans(spark):
    docs = add_extra_columns(
        create_docs_from_texts(spark, EDGE_CASE_TEXTS), "spans kind start"
    )
    actual_df = with_personal_spans(docs).select("spans", "kind", "start")
    assert to_sorted_tuples(actual_df) == [([], "kind", "start")] * len(EDGE_CASE_TEXTS)
    assert to_sorted_tuples(redact_personal_data(docs)) == to_sorted_tuples(docs)
    assert with_personal_spans(docs.limit(0)).collect() == []


def test_redaction_handles_overlapping_spans_and_long_texts(spark):
    long_text = generate_text(300_000, 1)
    rows = [(None, "é root@192.0.2.1, +1 202 555 0143!")] * 2 + [
        (1, f"{long_text} a@example.org")
    ]
    redacted_texts = [
        row.text
        for row in redact_personal_data(create_docs_from_rows(spark, rows)).collect()
    ]
    assert redacted_texts == ["é [EMAIL], [PHONE]!"] * 2 + [f"{long_text} [EMAIL]"]


def test_adjacent_numbers_are_fully_redacted(spark):
    numbers = [
        "+1 (202) 555-0143",
        "198.51.100.23",
        "4111111111111111",
        "5555 5555 5555 4444",
    ]
    docs = create_docs_from_texts(spark, map(" ".join, permutations(numbers, 3)))
    assert [
        extract_digits(row.text) for row in redact_personal_data(docs).collect()
    ] == [""] * 24


def test_query_reports_base_span_counts_and_digests(spark, larger_sample_dir):
    report = {
        row.doc_id: row
        for row in personal_data_report(spark, larger_sample_dir).collect()
    }
    for doc in read_parquet_rows(larger_sample_dir, "documents"):
        spans, row = find_pii_spans_reference(doc["text"]), report[doc["doc_id"]]
        formatted_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in PATTERNS
        )
        assert set(formatted_spans) <= set(row.spans.split(","))
    assert any("secret" in row.spans for row in report.values())
