"""Detects and masks personally identifiable information (PII) using anchor expansion.

A single Aho-Corasick pass finds the anchors: at-signs, digits, plus signs, URI schemes, and account or secret keywords.
A small parser then expands each anchor into a candidate match and validates it. Parsers never rescan text they have
consumed, so runtime is linear in the text length, and text without anchors only costs the initial pass.
"""

import ipaddress
import re
import string
from collections.abc import Callable, Iterator
from functools import partial

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from crewhouse.llm.batches import prepare_corpus, apply_text_udf

# The first four kinds are detected by pattern alone; the rest require a preceding keyword or prefix.
PATTERN_PII_KINDS = ("email", "ip", "card", "phone")
PII_KINDS = (*PATTERN_PII_KINDS, "address", "account", "secret")

# URI schemes that identify a person, keywords that precede an identifier or secret, and access key prefixes.
CONTACT_SCHEMES = ("mailto:", "tel:", "sms:", "sip:", "skype:", "xmpp:")
ACCOUNT_KEYWORDS = (
    "account",
    "acct",
    "customer id",
    "passport",
    "ssn",
    "tax id",
    "user id",
    "user_id",
)
SECRET_KEYWORDS = (
    "api key",
    "api-key",
    "api_key",
    "apikey",
    "access_key",
    "passwd",
    "password",
    "secret",
    "token",
)
ACCESS_KEY_PREFIXES = ("AKIA", "ghp_", "sk_live_", "xoxb-")

_SPANS_ARROW_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
)

_EMAIL_LOCAL_CHARS = frozenset(string.ascii_letters + string.digits + "._%+-")
_DOMAIN_PATTERN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_DIGITS_PATTERN = re.compile(r"[0-9]++")
_IPV4_PATTERN = re.compile(r"[0-9]++(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])*+")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_URL_AUTHORITY_PATTERN = re.compile(r"[^\s/?#\"'<>]*+")
_CONTACT_PATTERN = re.compile(r"[\w+][\w.%+@()-]+\w")
_IBAN_PATTERN = re.compile(r"[ :=#]{1,4}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})")
_IDENTIFIER_PATTERN = re.compile(
    r"(?i:[ _](?:number|no\.?|id))?[ :=#]{1,4}([A-Za-z0-9]++(?:-[A-Za-z0-9]++)*+)"
)
_SECRET_ASSIGNMENT_PATTERN = re.compile(
    r"""(?i:_key)?["']? {0,3}[:=] {0,3}["']?([^\s"',;]*[^\s"',;.])"""
)
_ACCESS_KEY_PATTERN = re.compile(r"[A-Za-z0-9-]*+")

# (start, end, is_valid): the span a parser consumed and whether it is PII.
MatchResult = tuple[int, int, bool]


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and PII `spans` for each row of `docs`. Spans are sorted in `PII_KINDS` order, then by start.

    Each span has a `kind`, a `start` and an exclusive `end`, measured in code points. Spans of different kinds may
    overlap. When candidates for the same pattern overlap, the leftmost is parsed; if it fails validation, no part of
    it is retried.

    - `email`: a local part, an at-sign and a domain containing a dot.
    - `ip`: four dot-separated numbers from 0 to 255.
    - `card`: 16 to 19 digits that pass the Luhn check, optionally separated by single spaces or hyphens.
    - `phone`: a plus sign followed by 8 to 15 digits.
    - `address`: a URL authority with user info or an IPv6 host, or the value after a scheme such as `tel:`.
    - `account`: a valid IBAN or another identifier that follows an account keyword.
    - `secret`: the value assigned to a password or token, or an access key with a known prefix.

    Null and empty texts have no spans. Long texts are never truncated, and ids are passed through unchanged.
    """
    spans = apply_text_udf(
        partial(_find_spans_batch, _PiiScanner()),
        "array<struct<kind:string,start:int,end:int>>",
        "text",
    )
    return prepare_corpus(docs).select("doc_id", spans.alias("spans"))


def masked(text: Column | str) -> Column:
    """Replace each PII span with a placeholder for its kind, such as `[EMAIL]`. Null text becomes an empty string.

    Overlapping spans are merged into one placeholder, which uses the kind of the earliest span.
    """
    return apply_text_udf(partial(_mask_batch, _PiiScanner()), "string", text)


class _PiiScanner:
    def __init__(self):
        self._anchors = ahocorasick.Automaton()
        self._parsers = []
        for parser_id, (kind, parse, anchors) in enumerate(_parsers()):
            self._parsers.append((PII_KINDS.index(kind), parse))
            for anchor in anchors:
                self._anchors.add_word(
                    anchor, (*self._anchors.get(anchor, ()), (parser_id, len(anchor)))
                )
        self._anchors.make_automaton()

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        matches, cursors = set(), [0] * len(self._parsers)
        for last_index, candidates in self._anchors.iter(text):
            for parser_id, length in candidates:
                if last_index + 1 - length >= cursors[parser_id]:
                    kind_index, parse = self._parsers[parser_id]
                    start, cursors[parser_id], is_valid = parse(
                        text,
                        last_index + 1 - length,
                        last_index + 1,
                        cursors[parser_id],
                    )
                    if is_valid:
                        matches.add((kind_index, start, cursors[parser_id]))
        return [
            (PII_KINDS[kind_index], start, end)
            for kind_index, start, end in sorted(matches)
        ]

    def masked(self, text: str) -> str:
        parts, cursor = [], 0
        for kind, start, end in sorted(self.spans(text), key=lambda span: span[1]):
            if start >= cursor:
                parts += [text[cursor:start], f"[{kind.upper()}]"]
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]])


def _find_spans_batch(scanner: _PiiScanner, texts: pa.Array) -> pa.Array:
    return pa.array(
        [scanner.spans(text) for text in texts.to_pylist()], _SPANS_ARROW_TYPE
    )


def _mask_batch(scanner: _PiiScanner, texts: pa.Array) -> pa.Array:
    return pa.array([scanner.masked(text) for text in texts.to_pylist()], pa.string())


def _parsers() -> (
    Iterator[tuple[str, Callable[[str, int, int, int], MatchResult], set[str]]]
):
    """Yield (kind, parser, anchors). A parser takes the text, the anchor's start and end, and its current offset."""

    def get_case_variants(*keywords: str) -> set[str]:
        return {
            to_case(keyword)
            for keyword in keywords
            for to_case in (str.lower, str.upper, str.title, str.capitalize)
        }

    yield "email", _match_email, {"@"}
    yield "ip", _match_ipv4, set(string.digits)
    yield "card", _match_card, set(string.digits)
    yield "phone", _match_phone, {"+"}
    yield "address", _match_url_authority, {"://"}
    yield "address", _match_contact, get_case_variants(*CONTACT_SCHEMES)
    yield "account", _match_iban, get_case_variants("iban")
    yield "account", _match_identifier, get_case_variants(*ACCOUNT_KEYWORDS)
    yield "secret", _match_secret_assignment, get_case_variants(*SECRET_KEYWORDS)
    yield "secret", _match_access_key, set(ACCESS_KEY_PREFIXES)


def _match_email(text: str, at: int, after: int, cursor: int) -> MatchResult:
    start = at
    while start > cursor and text[start - 1] in _EMAIL_LOCAL_CHARS:
        start -= 1
    domain = _DOMAIN_PATTERN.match(text, after)
    return (start, domain.end(), True) if domain and start < at else (at, after, False)


def _match_ipv4(text: str, at: int, after: int, cursor: int) -> MatchResult:
    match = _IPV4_PATTERN.match(text, at)
    if not match:
        return at, _DIGITS_PATTERN.match(text, at).end(), False
    octets = [octet.lstrip("0") for octet in match[0].split(".")]
    return (
        at,
        match.end(),
        all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets),
    )


def _match_card(text: str, at: int, after: int, cursor: int) -> MatchResult:
    match = _CARD_PATTERN.match(text, at)
    digits = [int(char) for char in reversed(match[0]) if char.isdigit()]
    luhn_sum = sum(digits[0::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return at, match.end(), 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _match_phone(text: str, at: int, after: int, cursor: int) -> MatchResult:
    match = _PHONE_PATTERN.match(text, at)
    return (
        (at, match.end(), 8 <= _count_digits(match[0]) <= 15)
        if match
        else (at, after, False)
    )


def _match_url_authority(text: str, at: int, after: int, cursor: int) -> MatchResult:
    authority = _URL_AUTHORITY_PATTERN.match(text, after)[0].rstrip(".,;)")
    userinfo, _, host = authority.rpartition("@")
    return after, after + len(authority), bool(userinfo and host) or _is_ipv6_host(host)


def _match_contact(text: str, at: int, after: int, cursor: int) -> MatchResult:
    match = _is_word_start(text, at) and _CONTACT_PATTERN.match(text, after)
    return (after, match.end(), True) if match else (at, after, False)


def _match_iban(text: str, at: int, after: int, cursor: int) -> MatchResult:
    match = _is_word_start(text, at) and _IBAN_PATTERN.match(text, after)
    groups = match[1].split(" ") if match else []
    # The match may include unrelated capitals or digits, so drop trailing groups until the mod-97 checksum passes.
    while len(iban := "".join(groups)) >= 15:
        if int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1:
            return match.start(1), match.start(1) + len(" ".join(groups)), True
        groups.pop()
    return at, after, False


def _match_identifier(text: str, at: int, after: int, cursor: int) -> MatchResult:
    match = _is_word_start(text, at) and _IDENTIFIER_PATTERN.match(text, after)
    return (
        (*match.span(1), _count_digits(match[1]) >= 6) if match else (at, after, False)
    )


def _match_secret_assignment(
    text: str, at: int, after: int, cursor: int
) -> MatchResult:
    match = _SECRET_ASSIGNMENT_PATTERN.match(text, after)
    if not match:
        return at, after, False
    # A plain word after a colon is more likely to be prose than a secret.
    is_prose = match[1].isalpha() and text[after : match.start(1)].strip() == ":"
    return *match.span(1), len(match[1]) >= 6 and not is_prose


def _match_access_key(text: str, at: int, after: int, cursor: int) -> MatchResult:
    end = _ACCESS_KEY_PATTERN.match(text, after).end()
    return at, end, _is_word_start(text, at) and end - after >= 16


def _is_ipv6_host(host: str) -> bool:
    try:
        return (
            host.startswith("[")
            and not ipaddress.IPv6Address(host[1:].partition("]")[0]).is_loopback
        )
    except ValueError:
        return False


def _is_word_start(text: str, at: int) -> bool:
    return at == 0 or not text[at - 1].isalnum()


def _count_digits(text: str) -> int:
    return sum(map(str.isdigit, text))
