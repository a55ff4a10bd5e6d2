"""All addresses, numbers and credentials in this file are synthetic test data."""

import random
import re

from crewhouse.llm.personal_data import PATTERN_PII_KINDS, find_personal_data, masked
from tests.llm.support import make_documents_df, make_edge_case_rows
from tests.support import collect_sorted_rows


def extract_digits(text):
    return [int(char) for char in text if char.isdigit()]


def is_card(text):
    luhn_values = [
        digit * (1 + pos % 2)
        for pos, digit in enumerate(reversed(extract_digits(text)))
    ]
    return (
        16 <= len(luhn_values) <= 19
        and sum(value - 9 * (value > 9) for value in luhn_values) % 10 == 0
    )


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 8 <= len(extract_digits(text)) <= 15,
    ),
}


def test_anchor_based_search_matches_full_text_regex_scan(spark):
    rng = random.Random(16)
    fragments = [
        *"@@..  -+()a1é\U0001f600",
        "b.c",
        "x@y.z",
        "1.2",
        ".255",
        "0007",
        "256",
        "+1 ",
        "4111 1111 1111 1111",
    ]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(3000)]
    expected = [
        [
            (kind, *match.span())
            for kind, (pattern, is_valid) in REFERENCE_PII_RULES.items()
            for match in re.finditer(pattern, text)
            if is_valid(match[0])
        ]
        for text in texts
    ]
    actual = sorted(
        find_personal_data(make_documents_df(spark, enumerate(texts))).collect()
    )
    assert [
        [span for span in spans if span["kind"] in PATTERN_PII_KINDS]
        for _, spans in actual
    ] == expected
    assert {kind for spans in expected for kind, _, _ in spans} == set(
        PATTERN_PII_KINDS
    )


def test_masking(spark):
    pii_cases = {
        "Write to ann.lee@mail.example.org.": "Write to [EMAIL].",
        "root@10.0.0.1 or 10.0.0.2": "[EMAIL] or [IP]",
        "\U0001f600 +1 (555) 010-0199, 4111-1111-1111-1111": "\U0001f600 [PHONE], [CARD]",
        "ftp://ann:pw@files/x http://[2001:db8::1]:80/": "ftp://[ADDRESS]/x http://[ADDRESS]/",
        "Call tel:555-0100.": "Call tel:[ADDRESS].",
        "IBAN: GB82 WEST 1234 5698 7654 32 BIC X": "IBAN: [ACCOUNT] BIC X",
        "Account no. 12345678, SSN 000-12-3456": "Account no. [ACCOUNT], SSN [ACCOUNT]",
        'db_password=notreal1. token = "0123abcd"': 'db_password=[SECRET]. token = "[SECRET]"',
        "key AKIA" + "X" * 16: "key [SECRET]",
    }
    clean_texts = [
        "Version 2.0, 300.1.1.1, +1 23 and 4111111111111112",
        "Meet @ noon, see https://example.org/a, hotel:lobby",
        "The secret: patience. A token of thanks. Account 42. IBAN GB00 WEST 1234 5698 7654 32",
    ]
    docs = make_documents_df(spark, enumerate([*pii_cases, *clean_texts]))
    assert [
        text for _, text in collect_sorted_rows(docs.select("doc_id", masked("text")))
    ] == [*pii_cases.values(), *clean_texts]


def test_finds_no_pii_in_edge_case_or_adversarial_texts(spark):
    adversarial = [
        "1" * 100_000,
        "@" * 100_000,
        "a" * 100_000 + "@",
        "+1" + " " * 100_000,
        "://" * 30_000,
        "ssn " * 30_000,
    ]
    rows = [*make_edge_case_rows(0), *enumerate(adversarial, 10), (None, "no id")]
    assert collect_sorted_rows(find_personal_data(make_documents_df(spark, rows))) == [
        (doc_id, []) for doc_id, _ in rows
    ]
    assert collect_sorted_rows(find_personal_data(make_documents_df(spark, []))) == []
