"""Detection of personally identifiable information (PII) in a single text."""

from __future__ import annotations

import ipaddress
import unicodedata
from collections.abc import Iterable, Iterator
from itertools import pairwise, starmap
from typing import NamedTuple

import regex

from opstally.llm.name_finding import (
    NAME_PATTERN,
    SURE,
    NameCandidate,
    find_name_spans,
    find_name_candidates,
    stem,
)
from opstally.llm.person_names import GENDER_BY_NAME
from opstally.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

_OCTET_PATTERN = r"(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"

# Each pattern has one named group per entity kind and only runs if its cheap prefilter matches.
_DETECTORS = [
    (regex.compile(prefilter), regex.compile(pattern, regex.VERBOSE))
    for prefilter, pattern in {
        "@": r"""
            :// [^\s/:@]*+ : (?P<secret> [^\s/@]++ ) @
            | (?<![\w.%+-]) [.%+-]*+ (?P<email> \w[\w.%+-]*+ @ [\w-]++ (?:\.[\w-]++)++ )""",
        "[:=]": r"""
            (?i: token | secret | passw(?:or)?d | (?:api|access|secret)[_-]?key )
            ["']? [ ]? [:=] [ ]? (?: ["'] | (?=\S{0,200}?[0-9]) ) (?P<secret> [\w+/.-]{7,}\w )
            | (?<![\w:]) (?P<ipv6> (?:[0-9A-Fa-f]{0,4}:){3,7} [0-9A-Fa-f]{1,4} ) (?![\w:])""",
        "AKIA": r"\b AKIA (?P<secret> [A-Z0-9]{16} ) \b",
        "Bearer": r"\b Bearer [ ] (?=\S{0,200}?[0-9]) (?P<secret> [\w+/.~-]{15,}\w )",
        "[_-]": r"\b (?: gh[pousr]_ | sk- | sk_live_ | xox[abp]- ) (?P<secret> [\w-]{20,} )",
        r"\d": rf"""(?=[\dA-Z+(]) (?<!\w) (?:
              (?P<iban> [A-Z]{{2}}[0-9]{{2}} (?:[ ]?[A-Z0-9]{{4}}){{2,7}} (?:[ ]?[A-Z0-9]{{1,3}})? )
            | (?<!\d\.) (?P<ipv4> {_OCTET_PATTERN} (?:\.{_OCTET_PATTERN}){{3}} ) (?!\.\d)
            | (?<!\d[.,]) (?P<card> \d{{13,19}}
                | \d{{4}} (?:[ -]\d{{4}}){{3}} | \d{{4}}[ -]\d{{6}}[ -]\d{{5}} )
            | (?P<ssn> \d{{3}}-\d\d-\d{{4}} )
            | (?P<phone> (?:\+\d{{1,3}}[ .-]?)? (?: \(\d{{2,4}}\)[ .-]? | \d{{3}}[.-] )
                  \d{{3,4}} [ .-] \d{{4}}
                | (?<!\d[ ]) \d{{3}} [ ] \d{{3,4}} [ ] \d{{4}} (?![ ]\d)
                | \+\d (?:[ .-]?\d){{7,14}} )
            | (?P<street> [0-9]{{1,5}} (?:[ ]{NAME_PATTERN}){{1,3}} )
                (?=[ ] (?: Street | Road | Avenue | Boulevard | Lane | Drive ) \b)
            ) (?!\w)""",
    }.items()
]
_NAMED_EMAIL_RE = regex.compile(
    r"""(?P<given_name> \L<given> ) [._-]
        (?P<family_name> [\p{Latin}\p{Cyrillic}\p{Greek}]{2,}+ ) (?= [\d._-]*+ [@+] )""",
    regex.VERBOSE | regex.IGNORECASE,
    given=list(GENDER_BY_NAME),
)
_COUNTRY_CODE_RE = regex.compile(r"\+(?:\d{1,3}\b|[17]|\d\d)")
# Prefixes and lengths issued by card networks, and context keywords that precede a card number.
_CARD_NUMBER_RE = regex.compile(
    r"2[2-7]\d{14}|3\d{13,15}|4\d{12}(?:\d{3}){0,2}|[56]\d{15,18}"
)
_CARD_KEYWORD_RE = regex.compile(
    r"(?i)\b(?:cards?|visa|mastercard|amex|carte|\w*karte|tarjeta)\b"
)
_CARD_KEYWORD_WINDOW = 40


class Mention(NamedTuple):
    """An entity span in a text. All spellings of an entity share the same ``kind`` and ``value``.

    ``gender`` is inferred from an honorific in the text when the given name is uncommon.
    """

    start: int
    end: int
    kind: str
    value: str
    gender: str | None = None


def find_mentions(
    text: str, confirmed_names: Iterable[NameCandidate] | None = None
) -> list[Mention]:
    """Return the text's mentions in order. On overlap, keep the earliest, then the longest.

    ``confirmed_names`` are the text's name candidates to treat as names. It defaults to those with
    ``SURE`` evidence.
    """
    pattern_mentions = list(_find_pattern_mentions(text))
    email_names = [
        NameCandidate((given.value,), (family.value,), SURE)
        for given, family in pairwise(pattern_mentions)
        if given.kind == "given_name"
    ]
    if confirmed_names is None:
        confirmed_names = [
            candidate
            for candidate in find_name_candidates(text)
            if candidate.evidence == SURE
        ]
    name_mentions = starmap(
        Mention, find_name_spans(text, [*email_names, *confirmed_names])
    )
    mentions, last_end = [], 0
    for mention in sorted(
        [*pattern_mentions, *name_mentions], key=lambda m: (m.start, -m.end)
    ):
        if mention.start >= last_end:
            mentions.append(mention)
            last_end = mention.end
    return mentions


def email_contains_name(address: str) -> bool:
    """Return whether an email address starts with a common given name and a family name."""
    return bool(_NAMED_EMAIL_RE.match(address))


def iban_remainder(iban: str) -> int:
    """Return the ISO 7064 mod-97 remainder of an IBAN without spaces; 1 means it is valid."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum modulo 10, which is 0 for a valid card number."""
    doubled = [sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[::-2]))) % 10


def _find_pattern_mentions(text: str) -> Iterator[Mention]:
    for prefilter, pattern in _DETECTORS:
        for match in pattern.finditer(text) if prefilter.search(text) else ():
            kind = match.lastgroup
            value = _canonicalize(kind, match[kind])
            if value and (kind != "card" or _is_card_number(value, match)):
                yield from _split_email_mention(
                    Mention(*match.span(kind), kind, value), text
                )


def _is_card_number(digits: str, match: regex.Match) -> bool:
    """Return whether the digits are a card number rather than a timestamp, ISBN or order number.

    A mistyped number that fails the Luhn check still counts if it is formatted like a card number
    or follows a card keyword.
    """
    preceding_text = match.string[
        max(match.start() - _CARD_KEYWORD_WINDOW, 0) : match.start()
    ]
    has_card_context = not match["card"].isdecimal() or _CARD_KEYWORD_RE.search(
        preceding_text
    )
    return bool(
        _CARD_NUMBER_RE.fullmatch(digits)
        and (has_card_context or not luhn_remainder(digits))
    )


def _split_email_mention(mention: Mention, text: str) -> list[Mention]:
    """Split an email that contains a name into given name, family name and remaining address."""
    name_match = mention.kind == "email" and _NAMED_EMAIL_RE.match(
        text, mention.start, mention.end
    )
    if not name_match:
        return [mention]
    return [
        Mention(
            *name_match.span("given_name"),
            "given_name",
            name_match["given_name"].lower(),
        ),
        Mention(
            *name_match.span("family_name"),
            "family_name",
            stem(name_match["family_name"].lower()),
        ),
        Mention(
            name_match.end(),
            mention.end,
            "email",
            text[name_match.end() : mention.end].lower(),
        ),
    ]


def _canonicalize(kind: str, raw_value: str) -> str | None:
    """Return the normalized value, or ``None`` if it fails validation for ``kind``."""
    match kind:
        case "secret":
            return raw_value if any(map(str.isalnum, raw_value)) else None
        case "email":
            return raw_value.lower() if raw_value[-1].isalpha() else None
        case "street":
            return raw_value.lower()
        case "iban":
            iban = raw_value.replace(" ", "")
            return iban if iban_remainder(iban) == 1 else None
        case "ipv4":
            return ".".join(str(int(octet)) for octet in raw_value.split("."))
        case "ipv6":
            try:
                return ipaddress.IPv6Address(raw_value).compressed
            except ValueError:
                return None
    national_number = _COUNTRY_CODE_RE.sub("", raw_value)
    return "".join(
        str(unicodedata.decimal(char)) for char in national_number if char.isdecimal()
    )
