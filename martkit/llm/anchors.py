"""Detect personally identifiable information (PII) in a text by expanding anchor matches.

One Aho-Corasick pass finds every at-sign, URL scheme, digit and keyword. Each anchor triggers the
parsers of its PII types, which scan left and right to the span's boundaries and then validate it.
A parser never rescans text it has consumed, so the running time is linear in the text length.
"""

import re
import string
from collections import defaultdict
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import ahocorasick


class Anchor(NamedTuple):
    """An anchor's span in a text. ``floor`` is the lowest offset its parser may scan back to."""

    text: str
    start: int
    end: int
    floor: int

    def left_over(self, characters: str) -> int:
        """Return the start offset of the run of ``characters`` immediately before the anchor."""
        start = self.start
        while start > self.floor and self.text[start - 1] in characters:
            start -= 1
        return start

    def starts_word(self) -> bool:
        """Return whether the anchor is not immediately preceded by a letter or digit."""
        return not self.text[self.start - 1 : self.start].isalnum()


class ParseResult(NamedTuple):
    """The span that a parser consumed, and whether it passed validation."""

    start: int
    end: int
    valid: bool = True


Parser = Callable[[Anchor], ParseResult | None]

_EMAIL_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_PATTERN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_OBFUSCATED_DOMAIN_PATTERN = re.compile(
    r" ?[A-Za-z0-9-]++(?:(?:\.| ?[\[(](?i:dot)[\])] ?)[A-Za-z0-9-]++)++"
)
_IPV4_TAIL_PATTERN = re.compile(r"(?:\.[0-9]++){3}")
_DIGIT_GROUPS_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_INTERNATIONAL_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_HANDLE_PATTERN = re.compile(r"[A-Za-z_]\w{2,29}+(?![\w@(]|\.\w)", re.ASCII)
_STREET_ADDRESS_PATTERN = re.compile(
    r"\b[0-9]{1,5}[A-Za-z]?(?: (?:[A-Z][\w'.-]*|[0-9]+[a-z]{2})){1,4}\Z"
)
_CITY_STATE_ZIP_PATTERN = re.compile(
    r"\b(?:\.?,(?: [A-Z][a-z]+){1,3},? [A-Z]{2} [0-9]{5}(?:-[0-9]{4})?\b)?"
)
_MAX_STREET_LENGTH = 80
_STREET_SUFFIXES = (
    "Street St Avenue Ave Road Rd Lane Drive Boulevard Blvd Square Terrace".split()
)
# Optional text between a keyword and its value, as in 'Account no.: 123'.
_LABEL_PATTERN = r"\.?(?i: (?:number|no|nr|id)\b\.?)?(?: is)?[ \t]{0,3}[:#=]?[ \t]{0,3}"

# IBAN lengths for countries in the Single Euro Payments Area (SEPA).
_IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK FI NL",
    19: "SI",
    20: "AT EE LT LU",
    21: "CH HR LI LV",
    22: "BG DE GB IE VA",
    24: "AD CZ ES RO SE SK",
    25: "PT",
    26: "IS",
    27: "FR GR IT MC SM",
    28: "CY HU PL",
    31: "MT",
}
_IBAN_LENGTH_BY_COUNTRY = {
    code: length
    for length, codes in _IBAN_COUNTRIES_BY_LENGTH.items()
    for code in codes.split()
}


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _parse_email(anchor: Anchor) -> ParseResult | None:
    start = anchor.left_over(_EMAIL_LOCAL_PART_CHARS)
    domain = _DOMAIN_PATTERN.match(anchor.text, anchor.end)
    return ParseResult(start, domain.end()) if domain and start < anchor.start else None


def _parse_ip(anchor: Anchor) -> ParseResult | None:
    start = anchor.left_over(string.digits)
    tail = _IPV4_TAIL_PATTERN.match(anchor.text, anchor.start)
    if not tail or start == anchor.start:
        return None
    octets = (octet.lstrip("0") for octet in anchor.text[start : tail.end()].split("."))
    return ParseResult(
        start, tail.end(), all((len(octet), octet) <= (3, "255") for octet in octets)
    )


def _parse_card(anchor: Anchor) -> ParseResult | None:
    if not (match := _DIGIT_GROUPS_PATTERN.match(anchor.text, anchor.start)):
        return None
    digits = _extract_digits(match[0])
    return ParseResult(*match.span(), 13 <= len(digits) <= 19 and _passes_luhn(digits))


def _parse_phone(anchor: Anchor) -> ParseResult | None:
    match = _INTERNATIONAL_PHONE_PATTERN.match(anchor.text, anchor.start)
    return match and ParseResult(
        *match.span(), 9 <= len(_extract_digits(match[0])) <= 15
    )


def _parse_obfuscated_email(anchor: Anchor) -> ParseResult | None:
    anchor = anchor._replace(start=anchor.left_over(" "))
    start = anchor.left_over(_EMAIL_LOCAL_PART_CHARS)
    domain = _OBFUSCATED_DOMAIN_PATTERN.match(anchor.text, anchor.end)
    return ParseResult(start, domain.end()) if domain and start < anchor.start else None


def _parse_handle(anchor: Anchor) -> ParseResult | None:
    has_left_boundary = not anchor.text[anchor.start - 1 : anchor.start].strip("( \n")
    match = _HANDLE_PATTERN.match(anchor.text, anchor.end)
    return (
        ParseResult(anchor.start, match.end()) if match and has_left_boundary else None
    )


def _parse_iban(anchor: Anchor) -> ParseResult | None:
    length = _IBAN_LENGTH_BY_COUNTRY[anchor.text[anchor.start : anchor.start + 2]]
    pattern = re.compile(rf"[A-Z]{{2}}[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}\b")
    if not anchor.starts_word() or not (
        match := pattern.match(anchor.text, anchor.start)
    ):
        return None
    iban = match[0].replace(" ", "")
    rotated = "".join(str(int(character, 36)) for character in iban[4:] + iban[:4])
    return ParseResult(*match.span(), int(rotated) % 97 == 1)


def _parse_address(anchor: Anchor) -> ParseResult | None:
    search_start = max(anchor.floor, anchor.start - _MAX_STREET_LENGTH)
    locality = _CITY_STATE_ZIP_PATTERN.match(anchor.text, anchor.end)
    street = locality and _STREET_ADDRESS_PATTERN.search(
        anchor.text, search_start, anchor.start
    )
    return street and ParseResult(street.start(), locality.end())


def _make_keyword_parser(
    value_pattern: str, digit_range: range | None = None, label: str = _LABEL_PATTERN
) -> Parser:
    """Build a parser for the value after a keyword, optionally validating its digit count."""
    pattern = re.compile(f"{label}({value_pattern})")

    def parse(anchor: Anchor) -> ParseResult | None:
        if not anchor.starts_word() or not (
            match := pattern.match(anchor.text, anchor.end)
        ):
            return None
        return ParseResult(
            *match.span(1),
            digit_range is None or len(_extract_digits(match[1])) in digit_range,
        )

    return parse


def _case_variants(keywords: str, template: str = "{}") -> tuple[str, ...]:
    case_fns = (str.lower, str.capitalize, str.upper)
    return tuple(
        template.format(case_fn(keyword))
        for keyword in keywords.split()
        for case_fn in case_fns
    )


def _with_digit_suffixes(prefixes: Iterable[str]) -> tuple[str, ...]:
    return tuple(prefix + digit for prefix in prefixes for digit in string.digits)


@dataclass(frozen=True)
class PiiType:
    """A type of PII, with its parser and the anchors that trigger it."""

    name: str
    anchors: tuple[str, ...]
    parse: Parser


PII_TYPES = (
    PiiType("email", ("@",), _parse_email),
    PiiType("ip", _with_digit_suffixes("."), _parse_ip),
    PiiType("card", tuple(string.digits), _parse_card),
    PiiType("phone", _with_digit_suffixes("+"), _parse_phone),
    PiiType(
        "mailbox",
        _case_variants("at", "[{}]") + _case_variants("at", "({})"),
        _parse_obfuscated_email,
    ),
    PiiType("handle", ("@",), _parse_handle),
    PiiType(
        "login",
        _case_variants(
            "http https ftp sftp ssh smtp imap redis mysql postgresql mongodb", "{}://"
        ),
        _make_keyword_parser(r"[^\s/@?#]++(?=@)", label=""),
    ),
    PiiType(
        "telephone",
        _case_variants("tel telephone phone mobile cell fax sms"),
        _make_keyword_parser(r"\(?[0-9][ ()./0-9-]{5,20}[0-9]\b", range(7, 16)),
    ),
    PiiType("iban", _with_digit_suffixes(_IBAN_LENGTH_BY_COUNTRY), _parse_iban),
    PiiType(
        "account",
        _case_variants("account acct routing passport customer patient"),
        _make_keyword_parser(r"\b[A-Z]{0,3}-?[0-9](?:[ -]?[0-9])++\b", range(6, 21)),
    ),
    PiiType(
        "ssn",
        (
            *_case_variants("ssn"),
            "social security",
            "Social security",
            "Social Security",
        ),
        _make_keyword_parser(
            r"(?!000|666|9)[0-9]{3}[ -]?(?!00)[0-9]{2}[ -]?(?!0000)[0-9]{4}\b"
        ),
    ),
    PiiType(
        "address", tuple(f" {suffix}" for suffix in _STREET_SUFFIXES), _parse_address
    ),
)


@cache
def _build_automaton() -> ahocorasick.Automaton:
    type_ids_by_anchor = defaultdict(list)
    for type_id, pii_type in enumerate(PII_TYPES):
        for anchor in pii_type.anchors:
            type_ids_by_anchor[anchor].append(type_id)
    automaton = ahocorasick.Automaton()
    for anchor, type_ids in type_ids_by_anchor.items():
        automaton.add_word(anchor, (len(anchor), type_ids))
    automaton.make_automaton()
    return automaton


def find_pii_spans(text: str) -> list[tuple[str, int, int]]:
    """Return ``(type, start, end)`` for each valid span, in ``PII_TYPES`` order, then by start."""
    consumed_until = [0] * len(PII_TYPES)
    spans = []
    for last_index, (length, type_ids) in _build_automaton().iter(text):
        start = last_index + 1 - length
        for type_id in type_ids:
            if start < consumed_until[type_id]:
                continue
            if result := PII_TYPES[type_id].parse(
                Anchor(text, start, last_index + 1, consumed_until[type_id])
            ):
                consumed_until[type_id] = result.end
                if result.valid:
                    spans.append((type_id, result.start, result.end))
    return [
        (PII_TYPES[type_id].name, start, end) for type_id, start, end in sorted(spans)
    ]
