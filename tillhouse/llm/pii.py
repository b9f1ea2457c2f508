"""Detect personally identifiable information (PII) by anchor expansion.

A single Aho-Corasick pass over the text finds every anchor that could indicate PII: at signs, digits,
URL schemes and keywords. A small parser expands each anchor to the boundaries of the candidate value
and validates it. Parsers never rescan text they have consumed, so runtime is linear in the text length.
"""

import ipaddress
import re
import string
from collections.abc import Callable, Iterable
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import make_text_udf

Span = tuple[str, int, int]

# Takes the text, the anchor's start and end, and the lowest offset it may read. Returns the candidate's
# (start, end, is_valid), or None if the pattern does not match.
Parser = Callable[[str, int, int, int], tuple[int, int, bool] | None]

_EMAIL_LOCAL_CHARS = frozenset(string.ascii_letters + string.digits + "._%+-")
_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
)


class PiiRecognizer(NamedTuple):
    name: str
    anchors: Iterable[str]
    parse: Parser


def _find_run_start(
    text: str, pos: int, floor: int, allowed_chars: Iterable[str]
) -> int:
    while pos > floor and text[pos - 1] in allowed_chars:
        pos -= 1
    return pos


def _make_pattern_parser(
    value_pattern: str,
    is_valid: Callable[[str], bool] = bool,
    back_over: Iterable[str] = "",
) -> Parser:
    """Build a parser that scans back from the anchor over ``back_over`` characters, then matches ``value_pattern``."""
    pattern = re.compile(value_pattern)

    def parse(
        text: str, start: int, end: int, floor: int
    ) -> tuple[int, int, bool] | None:
        match = pattern.match(text, _find_run_start(text, start, floor, back_over))
        return match and (*match.span(), is_valid(match[0]))

    return parse


def _make_keyword_parser(
    separator_pattern: str, value_pattern: str, is_valid: Callable[[str], bool] = bool
) -> Parser:
    """Build a parser for a value that follows a keyword and separator. The keyword itself is not treated as PII."""
    pattern = re.compile(f"(?i:{separator_pattern})({value_pattern})")

    def parse(
        text: str, start: int, end: int, floor: int
    ) -> tuple[int, int, bool] | None:
        match = pattern.match(text, end)
        return match and (*match.span(1), is_valid(match[1]))

    return parse


def _parse_street_address(
    text: str, start: int, end: int, floor: int
) -> tuple[int, int, bool] | None:
    """Match a house number and up to three capitalized words before the anchor."""
    search_start = max(floor, start - 80)
    match = re.compile(r"\b[0-9]{1,5}[a-z]?(?: [A-Z][a-z]{1,20}){1,3}\Z").search(
        text, search_start, start
    )
    return match and (match.start(), end, not text[end : end + 1].isalpha())


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _is_ipv4(value: str) -> bool:
    octets = [octet.lstrip("0") for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_ipv6(value: str) -> bool:
    """Validate an IPv6 address, requiring at least three groups to avoid matching ``a::b`` in source code."""
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return False
    return sum(map(bool, value.split(":"))) >= 3 and bool(_extract_digits(value))


def _is_card(value: str) -> bool:
    """Return whether the value has 12 to 19 digits and passes the Luhn check."""
    digits = _extract_digits(value)
    if not 12 <= len(digits) <= 19:
        return False
    doubled = [sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _is_iban(value: str) -> bool:
    """Validate an IBAN's minimum length and mod-97 checksum."""
    compact = value.replace(" ", "")
    return (
        len(compact) >= 15
        and int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97
        == 1
    )


def _is_phone(value: str) -> bool:
    return 9 <= len(_extract_digits(value)) <= 15


def _looks_like_secret(value: str) -> bool:
    return 0 < len(_extract_digits(value)) and not value.startswith(("$", "<", "{"))


def _expand_case_variants(*words: str) -> set[str]:
    return {
        variant
        for word in words
        for variant in (word, word.capitalize(), word.title(), word.upper())
    }


_LABEL_SEPARATOR_PATTERN = r"(?: number| no\.?)?(?: is)?[ :#]{1,4}"

RECOGNIZERS = (
    PiiRecognizer(
        "email",
        ["@"],
        _make_pattern_parser(
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
            back_over=_EMAIL_LOCAL_CHARS,
        ),
    ),
    PiiRecognizer(
        "ip",
        [f"{digit}." for digit in string.digits],
        _make_pattern_parser(r"[0-9]+(?:\.[0-9]+){3}", _is_ipv4, string.digits),
    ),
    PiiRecognizer(
        "card", string.digits, _make_pattern_parser("[0-9]+(?:[ -][0-9]+)*", _is_card)
    ),
    PiiRecognizer(
        "phone",
        [f"+{digit}" for digit in string.digits],
        _make_pattern_parser(r"\+[0-9][ ().0-9-]+[0-9]", _is_phone),
    ),
    PiiRecognizer(
        "ipv6",
        [":"],
        _make_pattern_parser(
            "[0-9A-Za-z:]+", _is_ipv6, string.ascii_letters + string.digits
        ),
    ),
    PiiRecognizer(
        "address",
        [" Street", " Avenue", " Road", " Lane", " Boulevard", " Drive"],
        _parse_street_address,
    ),
    PiiRecognizer(
        "iban",
        [
            letter + digit
            for letter in string.ascii_uppercase
            for digit in string.digits
        ],
        _make_pattern_parser(
            r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
            _is_iban,
            string.ascii_uppercase,
        ),
    ),
    PiiRecognizer(
        "account",
        _expand_case_variants("account", "acct"),
        _make_keyword_parser(_LABEL_SEPARATOR_PATTERN, r"[0-9][0-9-]{5,20}[0-9]\b"),
    ),
    PiiRecognizer(
        "ssn",
        _expand_case_variants("ssn", "social security"),
        _make_keyword_parser(
            _LABEL_SEPARATOR_PATTERN, r"(?!000|666|9)[0-9]{3}-?[0-9]{2}-?[0-9]{4}\b"
        ),
    ),
    PiiRecognizer(
        "login", ["://"], _make_keyword_parser("", r"[^\s/@:]+:[^\s/@]+(?=@)")
    ),
    PiiRecognizer(
        "key",
        ["AKIA", "ghp_", "xoxb-"],
        _make_pattern_parser(
            r"\b(?:AKIA[A-Z0-9]{16}\b|(?:ghp_|xoxb-)[A-Za-z0-9-]{20,})"
        ),
    ),
    PiiRecognizer(
        "secret",
        _expand_case_variants(
            "password", "passwd", "secret", "token", "api_key", "apikey"
        ),
        _make_keyword_parser(
            """["']? ?[:=] ?["']?""", r"""[^\s"']{8,}""", _looks_like_secret
        ),
    ),
)


def _build_automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for index, recognizer in enumerate(RECOGNIZERS):
        for anchor in recognizer.anchors:
            automaton.add_word(anchor, (index, len(anchor)))
    automaton.make_automaton()
    return automaton


def _find_spans(text: str, automaton: ahocorasick.Automaton) -> list[Span]:
    scan_offsets = [0] * len(RECOGNIZERS)
    matches = []
    for last_pos, (index, anchor_length) in automaton.iter(text):
        anchor_start = last_pos + 1 - anchor_length
        floor = scan_offsets[index]
        if anchor_start >= floor and (
            parsed := RECOGNIZERS[index].parse(text, anchor_start, last_pos + 1, floor)
        ):
            start, scan_offsets[index], is_valid = parsed
            if is_valid:
                matches.append((start, index, scan_offsets[index]))
    return [
        (RECOGNIZERS[index].name, start, end) for start, index, end in sorted(matches)
    ]


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind}>"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Add a ``spans`` column with the ``kind``, ``start`` and ``end`` of each PII match in ``text``.

    Offsets are in code points and ends are exclusive. Spans are sorted by start, then by ``RECOGNIZERS`` order.
    Matches of the same kind are leftmost and non-overlapping, and substrings of an invalid value are not retried.

    Null and empty texts have no spans, and long texts are scanned in full. Rows, including duplicates, are
    processed independently with no shuffle. Empty input gives an empty result. An existing ``spans`` column
    is overwritten.
    """

    def detect(texts: pa.Array) -> pa.Array:
        automaton = _build_automaton()
        return pa.array(
            [_find_spans(text, automaton) for text in texts.to_pylist()], _SPANS_TYPE
        )

    spans_udf = make_text_udf(
        detect, "array<struct<kind: string, start: int, end: int>>"
    )
    return documents.withColumn("spans", spans_udf("text"))


def redact_personal_data(documents: DataFrame) -> DataFrame:
    """Replace each PII span in ``text`` with ``<kind>``, merging overlapping spans. Null texts stay null."""

    def redact(texts: pa.Array) -> pa.Array:
        automaton = _build_automaton()
        return pa.array(
            [
                _redact_spans(text, _find_spans(text, automaton))
                for text in texts.to_pylist()
            ],
            pa.string(),
        )

    return documents.withColumn(
        "text",
        F.when(F.col("text").isNotNull(), make_text_udf(redact, "string")("text")),
    )
