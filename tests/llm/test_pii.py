"""All addresses, numbers and secrets in this module are synthetic test data."""

import random
import re

from tests.llm.corpora import (
    documents,
    get_executed_plan,
    generate_prose,
    add_conflicting_columns,
)
from tests.support import rows
from tillhouse.llm.pii import find_personal_data, redact_personal_data


def extract_digits(text):
    return [int(char) for char in text if char.isdigit()]


def passes_luhn(text):
    total = sum(
        sum(extract_digits(str(digit * (1 + i % 2))))
        for i, digit in enumerate(reversed(extract_digits(text)))
    )
    return 12 <= len(extract_digits(text)) <= 19 and total % 10 == 0


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", passes_luhn),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def collect_spans(spark, texts):
    results = (
        find_personal_data(documents(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    return [list(map(tuple, row.spans)) for row in results]


def test_base_pii_types_match_reference_regex_scan(spark):
    rng = random.Random(9)
    tokens = [
        *"0123456789",
        "25",
        "007",
        "1.2",
        "4111",
        *"...--  ++@@()",
        "a",
        "b.c",
        "é",
        "😀",
        "_",
        "\n",
        "A1",
        ":",
    ]
    texts = [
        "".join(rng.choices(tokens[: rng.choice([17, 23, 99])], k=rng.randint(0, 80)))
        for _ in range(4000)
    ]
    seen_kinds = set()
    for text, spans in zip(texts, collect_spans(spark, texts), strict=True):
        expected = [
            (kind, *match.span())
            for kind, (pattern, is_valid) in PATTERNS.items()
            for match in re.finditer(pattern, text)
            if is_valid(match[0])
        ]
        assert [span for span in spans if span[0] in PATTERNS] == sorted(
            expected, key=lambda span: span[1]
        ), text
        seen_kinds.update(kind for kind, _, _ in expected)
    assert seen_kinds == PATTERNS.keys()


def test_detects_additional_pii_types_by_context_and_format(spark):
    cases = {
        "from 2001:db8::8a2e:7334.": [("ipv6", "2001:db8::8a2e:7334")],
        "lives at 12 Old Mill Road, here": [("address", "12 Old Mill Road")],
        "pay GB82 WEST 1234 5698 7654 32 now": [
            ("iban", "GB82 WEST 1234 5698 7654 32")
        ],
        "Account no. 1234-5678": [("account", "1234-5678")],
        "SSN: 123-45-6780": [("ssn", "123-45-6780")],
        "ftp://ann:opensesame@host/x": [("login", "ann:opensesame")],
        "use AKIA" + "X" * 16: [("key", "AKIA" + "X" * 16)],
        'TOKEN = "0123abcd0123abcd"': [("secret", "0123abcd0123abcd")],
        "at 12:30:45 std::vector, my password is safe, GB00 WEST 1234 5698 7654 32, http://host:80/": [],
    }
    for (text, expected), spans in zip(
        cases.items(), collect_spans(spark, cases), strict=True
    ):
        assert [(kind, text[start:end]) for kind, start, end in spans] == expected


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    long_text = generate_prose(random.Random(0), 20_000)
    pathological_texts = [
        "1" * 200_000,
        "1." * 100_000 + "x",
        "a" * 200_000 + "@" * 200_000,
        "+1" + " " * 200_000,
        "A1:" * 100_000,
    ]
    spans = collect_spans(
        spark, [None, "", "a@b.c", "a@b.c", f"{long_text} a@b.c", *pathological_texts]
    )
    assert spans[:5] == [
        [],
        [],
        [("email", 0, 5)],
        [("email", 0, 5)],
        [("email", len(long_text) + 1, len(long_text) + 6)],
    ]
    assert list(map(len, spans[5:])) == [0, 25_000, 0, 0, 0]

    result_df = find_personal_data(
        add_conflicting_columns(documents(spark, [(None, "x")]), "spans", "kind")
    )
    assert rows(result_df, "doc_id", "kind", "spans") == [
        (None, "kind", ())
    ] and "Exchange" not in get_executed_plan(result_df)
    assert find_personal_data(documents(spark, [])).collect() == []


def test_redaction(spark):
    df = documents(spark, [(1, "é a@b.c and 1.2.3.4@x.y."), (2, None), (3, "clean")])
    assert rows(redact_personal_data(df)) == [
        (1, "é <email> and <email>."),
        (2, None),
        (3, "clean"),
    ]
