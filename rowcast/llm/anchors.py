"""PII detection in a single text by anchor expansion.

A single Aho-Corasick pass finds all anchors: at-signs, URL schemes, digits and keywords. Each
anchor triggers a local parser, which expands to the boundaries of a candidate and validates it.
Text without anchors is never rescanned.

For each PII kind, scanning resumes after the last candidate, whether or not it was valid.
Candidates are therefore leftmost and non-overlapping, and no part of a rejected candidate is
retried for that kind. A card or phone number adjacent to another number, such as an expiry date,
is reported as a separate kind.
"""

import ipaddress
import re
import string
from collections import defaultdict
from collections.abc import Callable, Container, Iterable
from functools import cache
from typing import NamedTuple

import ahocorasick

type Span = tuple[str, int, int]


class _Anchor(NamedTuple):
    """An anchor match in text normalised to lower-case ASCII. `floor` bounds leftward expansion."""

    text: str
    original: str
    start: int
    end: int
    floor: int

    def back_over(self, characters: str) -> int:
        """Return the start index of the run of `characters` immediately before the anchor."""
        start = self.start
        while start > self.floor and self.text[start - 1] in characters:
            start -= 1
        return start

    def starts_word(self) -> bool:
        return self.start == 0 or not self.original[self.start - 1].isalpha()


class _Candidate(NamedTuple):
    start: int
    end: int
    is_valid: bool


type _Parser = Callable[[_Anchor], _Candidate | None]

_EMAIL_LOCAL_CHARS = string.ascii_lowercase + string.digits + "._%+-"
_DOMAIN = re.compile(r"[a-z0-9-]++(?:\.[a-z0-9-]++)++")
_OBFUSCATED_DOMAIN = re.compile(
    r" ?[a-z0-9-]++(?:(?:\.| ?[\[(]dot[\])] ?)[a-z0-9-]++)++"
)
_IPV4 = re.compile(r"[0-9]++(?:\.[0-9]++){3}")
_DIGIT_RUN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LEADING_PHONE = re.compile(r"\+[0-9](?:[ ().-]{0,3}[0-9]){9,14}(?=[).-]{0,2} )")
# Starts with an issuer prefix; the digits are contiguous or grouped as printed on cards.
_FORMATTED_CARD = re.compile(
    r"(?<![0-9a-z])(?=[3-6]|2[2-7])"
    r"(?:[0-9]{14,19}|[0-9]{4}([ -])(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{4,5}))"
    r"(?![0-9a-z])"
)
_ADJACENT_NUMBER = re.compile(r"(?<=[0-9][ -])|(?=[ -][0-9])")
_IPV6 = re.compile(r"[0-9a-f:]++(?:\.[0-9]++)*+")
_URL_CREDENTIALS = re.compile(r"([^\s/@:]{1,256}+:[^\s/@]{1,256}+)@[a-z0-9\[]")
_STREET_PREFIX = re.compile(
    r"(?<![\w.,-])[0-9]{1,5}[A-Za-z]?(?: [A-Z][\w'.-]{0,20}){1,3} \Z"
)
_MAX_STREET_PREFIX_LENGTH = 73

# Matched after a keyword: an optional label such as "no.", a separator, and the value in group 1.
_LABEL_SUFFIX = r"\.?(?: (?:number|no|nr|id)\b\.?)?(?: is)?[ :=#]{1,4}"
_LABELLED_PHONE = re.compile(_LABEL_SUFFIX + r"(\(?[0-9][ ().0-9/-]{5,22}[0-9])")
_ACCOUNT = re.compile(_LABEL_SUFFIX + r"([0-9](?:[ -]?[0-9])++)")
_NATIONAL_ID = re.compile(
    _LABEL_SUFFIX + r"([0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4})(?![0-9])"
)
_BARE_IBAN = re.compile(r"(?<![a-z0-9])([a-z]{2}[0-9]{2}(?: ?[a-z0-9]){11,30})")
_LABELLED_IBAN = re.compile(_LABEL_SUFFIX + _BARE_IBAN.pattern)
_ASSIGNED_SECRET = re.compile(r"""["']? {0,3}[:=] {0,3}["']?([^\s"',;]{8,}+)""")
_BEARER = re.compile(r" ([a-z0-9._~+/-]{20,}+=*)")

# IBAN length by country in the Single Euro Payments Area (ISO 13616).
_IBAN_LENGTHS = {entry[:2]: int(entry[2:]) for entry in """
        ad24 at20 be16 bg22 ch21 cy28 cz24 de22 dk18 ee20 es24 fi18 fr27 gb22 gi23 gr27 hr21 hu28
        ie22 is26 it27 li21 lt20 lu20 lv21 mc27 mt31 nl18 no15 pl28 pt25 ro24 se24 si19 sk24 sm27
        va22
    """.split()}

# Credential formats with known prefixes, mapped to the pattern that follows the prefix.
_CREDENTIALS = {
    ("AKIA",): r"[A-Z0-9]{16}\b",
    ("ASIA",): r"(?=[A-Z]{0,15}[0-9])[A-Z0-9]{16}\b",
    ("AIza",): r"[\w-]{35}(?![\w-])",
    ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "github_pat_"): r"\w{36,}+",
    ("sk_live_", "rk_live_"): r"\w{24,}+",
    ("xoxb-", "xoxp-"): r"[0-9][\w-]{20,}+",
    ("eyJ",): r"[\w-]++\.eyJ[\w-]++\.[\w-]++",
    ("-----BEGIN ",): (
        r"[A-Z ]{0,12}PRIVATE KEY-----"
        r"(?:(?:[^-]|-(?!----))++-----END [A-Z ]{11,23}-----|(?:\s++[\w+/=]{32,}+)++)"
    ),
}


def _extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character.isdigit()]


def _passes_luhn(digits: list[int]) -> bool:
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return (sum(digits[-1::-2]) + sum(doubled)) % 10 == 0


def _passes_mod_97(iban: str) -> bool:
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
        == 1
    )


def _parse_email(anchor: _Anchor) -> _Candidate | None:
    start = anchor.back_over(_EMAIL_LOCAL_CHARS)
    domain = _DOMAIN.match(anchor.text, anchor.end)
    return (
        _Candidate(start, domain.end(), True)
        if domain and start < anchor.start
        else None
    )


def _parse_ipv4(anchor: _Anchor) -> _Candidate | None:
    if not (match := _IPV4.match(anchor.text, anchor.back_over(string.digits))):
        return None
    octets = (octet.lstrip("0") or "0" for octet in match[0].split("."))
    return _Candidate(
        *match.span(), all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)
    )


def _parse_card(anchor: _Anchor) -> _Candidate | None:
    """Parse a card number: 14 to 19 digits that pass the Luhn check."""
    if not (match := _DIGIT_RUN.match(anchor.text, anchor.start)):
        return None
    digits = _extract_digits(match[0])
    return _Candidate(*match.span(), 14 <= len(digits) <= 19 and _passes_luhn(digits))


def _parse_phone(anchor: _Anchor) -> _Candidate | None:
    if not (match := _PHONE.match(anchor.text, anchor.start)):
        return None
    return _Candidate(*match.span(), 10 <= len(_extract_digits(match[0])) <= 15)


def _parse_embedded_card(anchor: _Anchor) -> _Candidate | None:
    """Parse a card number within a longer digit sequence, using its grouping to find its bounds."""
    match = _FORMATTED_CARD.match(anchor.text, anchor.start)
    if not match or not _passes_luhn(_extract_digits(match[0])):
        return None
    has_adjacent_number = any(
        _ADJACENT_NUMBER.match(anchor.text, pos) for pos in match.span()
    )
    return _Candidate(*match.span(), has_adjacent_number)


def _parse_embedded_phone(anchor: _Anchor) -> _Candidate | None:
    """Parse a phone number from an overlong sequence, keeping as many whole digit groups as fit."""
    match = _LEADING_PHONE.match(anchor.text, anchor.start)
    return (
        _Candidate(*match.span(), not _parse_phone(anchor).is_valid) if match else None
    )


def _parse_obfuscated_email(anchor: _Anchor) -> _Candidate | None:
    """Parse an email address whose at-sign is spelled out or percent-encoded."""
    start = anchor.back_over(_EMAIL_LOCAL_CHARS)
    domain = _OBFUSCATED_DOMAIN.match(anchor.text, anchor.end)
    if not domain or start == anchor.start:
        return _Candidate(start, anchor.end, False)
    return _Candidate(start, domain.end(), domain[0][-2:].isalpha())


def _parse_ipv6(anchor: _Anchor) -> _Candidate | None:
    """Parse an IPv6 address, requiring at least three groups to exclude `::` scope operators."""
    match = _IPV6.match(anchor.text, anchor.back_over(string.hexdigits))
    start, end = match.span()
    if anchor.original[start - 1 : start].isalnum():
        start = anchor.end
    if match[0].endswith(":") and not match[0].endswith("::"):
        end -= 1
    address = anchor.text[start:end]
    is_plausible = sum(map(bool, address.split(":"))) >= 3 and bool(
        _extract_digits(address)
    )
    if not is_plausible or anchor.original[end : end + 1].isalnum():
        return _Candidate(*match.span(), False)
    try:
        ipaddress.IPv6Address(address)
    except ValueError:
        return _Candidate(*match.span(), False)
    return _Candidate(start, end, True)


def _parse_url_credentials(anchor: _Anchor) -> _Candidate | None:
    """Parse the username and password between a URL's scheme and its host."""
    match = _URL_CREDENTIALS.match(anchor.text, anchor.end)
    return _Candidate(*match.span(1), True) if match else None


def _parse_street_address(anchor: _Anchor) -> _Candidate | None:
    """Parse a house number and up to three capitalised words before a suffix such as "Street"."""
    search_start = max(anchor.start - _MAX_STREET_PREFIX_LENGTH, anchor.floor)
    match = _STREET_PREFIX.search(anchor.original, search_start, anchor.start)
    if not match or anchor.original[anchor.end : anchor.end + 1].isalnum():
        return None
    return _Candidate(
        match.start(), anchor.end, anchor.original[anchor.start].isupper()
    )


def _parse_labelled_iban(anchor: _Anchor) -> _Candidate | None:
    """Parse an IBAN that follows its keyword, accepting any country code."""
    match = anchor.starts_word() and _LABELLED_IBAN.match(anchor.text, anchor.end)
    return _find_longest_iban(match, range(15, 35)) if match else None


def _parse_bare_iban(anchor: _Anchor) -> _Candidate | None:
    """Parse an IBAN without a keyword, requiring the exact length for its country."""
    match = _BARE_IBAN.match(anchor.text, anchor.start)
    return _find_longest_iban(match, [_IBAN_LENGTHS[match[1][:2]]]) if match else None


def _find_longest_iban(
    match: re.Match, valid_lengths: Container[int]
) -> _Candidate | None:
    """Return the longest prefix of whole groups that has a valid length and mod-97 checksum."""
    text, start = match.string, match.start(1)
    for end in range(match.end(1), start, -1):
        iban = text[start:end].replace(" ", "")
        at_group_boundary = text[end - 1] != " " and not text[end : end + 1].isalnum()
        if at_group_boundary and len(iban) in valid_lengths and _passes_mod_97(iban):
            return _Candidate(start, end, True)
    return None


def _make_credential_parser(prefixes: Iterable[str], suffix_pattern: str) -> _Parser:
    pattern = re.compile(
        rf"(?<![\w-])(?:{'|'.join(prefixes)}){suffix_pattern}", re.ASCII
    )

    def parse(anchor: _Anchor) -> _Candidate | None:
        match = pattern.match(anchor.original, anchor.start)
        return _Candidate(*match.span(), True) if match else None

    return parse


def _make_keyword_parser(
    pattern: re.Pattern, is_valid: Callable[[str], bool]
) -> _Parser:
    def parse(anchor: _Anchor) -> _Candidate | None:
        match = anchor.starts_word() and pattern.match(anchor.text, anchor.end)
        return _Candidate(*match.span(1), is_valid(match[1])) if match else None

    return parse


def _mixes_letters_and_digits(value: str) -> bool:
    return any(map(str.isdigit, value)) and any(map(str.isalpha, value))


def _is_valid_ssn(number: str) -> bool:
    """Return whether a social security number falls within the issued ranges."""
    digits = "".join(filter(str.isdigit, number))
    area = digits[:3]
    group = digits[3:5]
    serial = digits[5:]
    return "000" < area < "900" and area != "666" and group != "00" and serial != "0000"


# Detection rules as (PII kind, lower-case anchors, parser).
_RULES: tuple[tuple[str, Iterable[str], _Parser], ...] = (
    ("email", ["@"], _parse_email),
    ("ip", [f"{digit}." for digit in string.digits], _parse_ipv4),
    ("card", string.digits, _parse_card),
    ("phone", [f"+{digit}" for digit in string.digits], _parse_phone),
    ("adjoined_card", "23456", _parse_embedded_card),
    ("adjoined_phone", [f"+{digit}" for digit in string.digits], _parse_embedded_phone),
    (
        "spelled_email",
        [" [at]", " (at)", "[at]", "(at)", "%40"],
        _parse_obfuscated_email,
    ),
    ("ipv6", [":"], _parse_ipv6),
    ("login", ["://"], _parse_url_credentials),
    (
        "street",
        ["street", "avenue", "road", "boulevard", "lane"],
        _parse_street_address,
    ),
    ("iban", ["iban"], _parse_labelled_iban),
    (
        "iban",
        [country + digit for country in _IBAN_LENGTHS for digit in string.digits],
        _parse_bare_iban,
    ),
    (
        "dialled_number",
        ["tel", "telephone", "phone", "mobile", "fax", "sms"],
        _make_keyword_parser(
            _LABELLED_PHONE, lambda value: 7 <= len(_extract_digits(value)) <= 15
        ),
    ),
    (
        "account",
        ["account", "acct", "routing"],
        _make_keyword_parser(
            _ACCOUNT, lambda value: 8 <= len(_extract_digits(value)) <= 17
        ),
    ),
    (
        "national_id",
        ["ssn", "social security"],
        _make_keyword_parser(_NATIONAL_ID, _is_valid_ssn),
    ),
    (
        "secret",
        [
            "token",
            "secret",
            "password",
            "passwd",
            "api_key",
            "api-key",
            "apikey",
            "access_key",
        ],
        _make_keyword_parser(_ASSIGNED_SECRET, _mixes_letters_and_digits),
    ),
    ("secret", ["bearer"], _make_keyword_parser(_BEARER, _mixes_letters_and_digits)),
    *(
        (
            "secret",
            [prefix.lower() for prefix in prefixes],
            _make_credential_parser(prefixes, suffix_pattern),
        )
        for prefixes, suffix_pattern in _CREDENTIALS.items()
    ),
)

KINDS = tuple(dict.fromkeys(kind for kind, _, _ in _RULES))
BASE_KINDS = KINDS[:4]


def find_spans(text: str) -> list[Span]:
    """Return (kind, start, end) for every PII span in `text`, ordered by start and kind."""
    # Each non-ASCII character becomes one question mark, which preserves the original offsets.
    normalised = text.encode("ascii", "replace").lower().decode()
    spans = []
    resume_offsets = dict.fromkeys(KINDS, 0)
    for last_index, (length, rules) in _build_automaton().iter(normalised):
        start = last_index + 1 - length
        for kind, parse in rules:
            if start < resume_offsets[kind]:
                continue
            if candidate := parse(
                _Anchor(normalised, text, start, last_index + 1, resume_offsets[kind])
            ):
                resume_offsets[kind] = candidate.end
                if candidate.is_valid:
                    spans.append((kind, candidate.start, candidate.end))
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


@cache
def _build_automaton() -> ahocorasick.Automaton:
    rules_by_anchor = defaultdict(list)
    for kind, anchors, parse in _RULES:
        for anchor in anchors:
            rules_by_anchor[anchor].append((kind, parse))
    automaton = ahocorasick.Automaton()
    for anchor, rules in rules_by_anchor.items():
        automaton.add_word(anchor, (len(anchor), rules))
    automaton.make_automaton()
    return automaton
