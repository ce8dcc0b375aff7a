"""Detect person names in a single text using capitalization and context cues.

Some cues, such as a preceding title, confirm a name outright. Any other word pair that could be
a name only gets an evidence level, and is classified later using evidence from the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import regex

from opstally.llm.person_names import (
    CUES_AFTER,
    CUES_BEFORE,
    GENDERED_SUFFIXES,
    GENDER_BY_NAME,
    HAN_FAMILY_NAMES,
    HAN_TITLES,
    INTRODUCTIONS,
    COMMON_WORD_SUFFIXES,
    COMMON_WORDS,
    PARTICLES,
    NON_PERSON_MARKERS,
    TITLES,
)
from opstally.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

UNLIKELY, POSSIBLE, LIKELY, SURE = -1, 0, 1, 2

NAME_PATTERN = r"(?=[\p{Latin}\p{Cyrillic}\p{Greek}])(?:Ma?c|O['’])?\p{Lu}\p{Ll}++"
_UPPERCASE_NAME_PATTERN = r"(?=[\p{Latin}\p{Cyrillic}\p{Greek}])(?:O['’])?\p{Lu}{2,}+"
_UNCASED_NAME_PATTERN = (
    r"(?:(?=[\p{Arabic}\p{Hebrew}\p{Devanagari}])\p{Lo}\p{M}*+){2,}+"
)
_NAME_PART_PATTERN = (
    rf"(?:{NAME_PATTERN}|{_UPPERCASE_NAME_PATTERN}|{_UNCASED_NAME_PATTERN})"
)

# Uppercase titles require a trailing period, so that ordinary abbreviations do not match.
_TITLE_VARIANTS = [*TITLES, *[f"{title.upper()}." for title in TITLES]]
_GIVEN_NAME_VARIANTS = [
    *map(str.capitalize, GENDER_BY_NAME),
    *map(str.upper, GENDER_BY_NAME),
]
_INTRODUCTION_VARIANTS = [*INTRODUCTIONS, *map(str.capitalize, INTRODUCTIONS)]
_NAME_START_WORDS = frozenset(
    word.rstrip(".") for word in [*_TITLE_VARIANTS, *_GIVEN_NAME_VARIANTS]
)

_UNCASED_LETTER_RE = regex.compile(r"\p{Lo}")
_WORD_BEFORE_CAPITAL_RE = regex.compile(
    r"\p{Lu}(?<![\w'’].)[\p{L}'’]++(?=([.,]?) (?:\L<particles> ){0,2}\p{Lu})",
    particles=PARTICLES,
)
_PERSON_RE = regex.compile(
    rf"""\b (?: (?: (?P<title>\L<titles>) \.?[ ] ){{1,3}}+
              | \L<introductions> [ ]
              | (?P<given>\L<given>) [ -] )
        (?: (?P<given>\L<given>) [ -] ){{0,3}} (?: (?P<given>{_NAME_PART_PATTERN}) [ ] )? (?: \p{{Lu}} \.[ ] )?
        (?: \L<particles> [ ] ){{0,2}} (?! \L<titles> \b )
        (?P<family>{_NAME_PART_PATTERN}) (?: - (?P<family>{_NAME_PART_PATTERN}) )? \b""",
    regex.VERBOSE,
    titles=_TITLE_VARIANTS,
    introductions=_INTRODUCTION_VARIANTS,
    given=_GIVEN_NAME_VARIANTS,
    particles=PARTICLES,
)
_NAME_PAIR_RE = regex.compile(
    rf"""(?: (?P<given>{_NAME_PART_PATTERN}) [ ] (?P<initial> \p{{Lu}} \.[ ] )? (?: \L<particles> [ ] ){{0,2}}
             (?P<family>{_NAME_PART_PATTERN}) (?: - (?P<family>{_NAME_PART_PATTERN}) )?
           | (?P<family>{_NAME_PART_PATTERN}) (?P<comma>,) [ ] (?P<given>{_NAME_PART_PATTERN}) ) \b""",
    regex.VERBOSE,
    particles=PARTICLES,
)
_UNCASED_PAIR_RE = regex.compile(
    rf"\b({_UNCASED_NAME_PATTERN})(?= ({_UNCASED_NAME_PATTERN})\b)"
)
_HAN_PERSON_RE = regex.compile(
    rf"""(?: \b (?P<title>\L<titles>) \.?[ ]? | 我叫 | 姓名[:：][ ]? )
            (?P<family>\p{{Han}}) (?P<given>\p{{Han}}{{0,2}})
        | (?P<family>[{HAN_FAMILY_NAMES}]) (?P<given>\p{{Han}}{{0,2}}?) (?P<title>\L<after>)""",
    regex.VERBOSE,
    titles=_TITLE_VARIANTS,
    after=list(HAN_TITLES),
)
_HAN_PAIR_RE = regex.compile(rf"([{HAN_FAMILY_NAMES}])(?=(\p{{Han}}{{1,2}}))")
_HAN_CHAR_RE = regex.compile(r"\p{Han}")
_WORD_BEFORE_RE = regex.compile(r"(?r)(\w*)([:,]?)[ \n]\Z")
_WORD_AFTER_RE = regex.compile(r",? (<|\w*)")
_NAME_WORD_RE = regex.compile(
    rf"\b(?:(?:O['’])?\p{{Lu}}\p{{L}}++|{_UNCASED_NAME_PATTERN})"
)


class NameCandidate(NamedTuple):
    """A lowercased candidate name, its evidence level, and the gender implied by its title."""

    given: tuple[str, ...]
    family: tuple[str, ...]
    evidence: int
    gender: str | None = None

    @property
    def person(self) -> str:
        """The normalized key shared by all variants of the same full name."""
        return " ".join([*self.given[:1], *map(stem, self.family[:1])])


def find_name_candidates(text: str) -> list[NameCandidate]:
    """Return the distinct name candidates in a text, in deterministic order."""
    start_words = list(_WORD_BEFORE_CAPITAL_RE.finditer(text))
    has_uncased = _UNCASED_LETTER_RE.search(text)
    candidates = [
        _candidate_from_capitalization(text, word.start())
        for word in start_words
        if word[1] != "."
    ]
    if (
        has_uncased
        or any(word[0] in _NAME_START_WORDS for word in start_words)
        or any(phrase in text for phrase in _INTRODUCTION_VARIANTS)
    ):
        candidates += map(_candidate_from_cue, _PERSON_RE.finditer(text))
    if has_uncased:
        candidates += _find_uncased_candidates(text)
    return [
        c for c in dict.fromkeys(candidates) if c and set(c.given).isdisjoint(c.family)
    ]


def find_name_spans(text: str, people: Iterable[NameCandidate]) -> Iterator[tuple]:
    """Yield (start, end, kind, value, title gender) for each occurrence of a part of these names."""
    kinds, genders, han_names = {}, {}, set()
    for given, family, _, gender in people:
        if gender:
            genders |= dict.fromkeys(set(given).difference(GENDER_BY_NAME), gender)
        if _HAN_CHAR_RE.match(family[0]):
            han_names.add("".join([*family, *given]))
        else:
            kinds |= dict.fromkeys(map(stem, family), "family_name")
            kinds |= dict.fromkeys(given, "given_name")
    for match in _NAME_WORD_RE.finditer(text) if kinds else ():
        name = match[0].lower()
        if kinds.get(name) == "given_name":
            yield *match.span(), "given_name", name, genders.get(name)
        elif stem(name) in kinds:
            yield *match.span(), kinds[stem(name)], stem(name), None
    # A single Han character is ambiguous, so a family name only matches with a given name or title.
    titled_starts = (
        {match.start("family") for match in _HAN_PERSON_RE.finditer(text)}
        if han_names
        else ()
    )
    for pos in range(len(text)) if han_names else ():
        name = next(
            (ngram for n in (3, 2) if (ngram := text[pos : pos + n]) in han_names), ""
        )
        if name[1:] or pos in titled_starts:
            yield pos, pos + 1, "family_name", text[pos], None
        if name[1:]:
            yield pos + 1, pos + len(name), "given_name", name[1:], genders.get(
                name[1:]
            )


def stem(family_name: str) -> str:
    """Strip the gendered suffix, if any, from a family name."""
    for suffix in GENDERED_SUFFIXES:
        if family_name.endswith(suffix) and len(family_name) > len(suffix) + 1:
            return family_name.removesuffix(suffix)
    return family_name


def _extract_name_parts(match: regex.Match) -> list[tuple[str, ...]]:
    captures = map(match.captures, ("given", "family"))
    return [tuple(name.lower() for name in names if name) for names in captures]


def _candidate_from_cue(match: regex.Match) -> NameCandidate:
    titles = [title.rstrip(".").capitalize() for title in match.captures("title")]
    genders = [TITLES.get(title) or HAN_TITLES.get(title) for title in titles]
    return NameCandidate(
        *_extract_name_parts(match), SURE, next(filter(None, genders), None)
    )


def _candidate_from_capitalization(text: str, start: int) -> NameCandidate | None:
    """Score a capitalized word pair by its adjacent words, rejecting pairs with a common word."""
    pair = _NAME_PAIR_RE.match(text, start)
    if not pair:
        return None
    given, family = _extract_name_parts(pair)
    if any(map(_is_common_word, [*given, *family])):
        return None
    before = _WORD_BEFORE_RE.match(text[max(start - 30, 0) : start])
    after = _WORD_AFTER_RE.match(text, pair.end(), pair.end() + 30)
    prev_word = before[1] if before else ""
    next_word = after[1] if after else ""
    adjacent_word = prev_word if before and before[0] == f"{prev_word} " else ""
    in_longer_name = (
        adjacent_word[:1].isupper() and not _is_common_word(adjacent_word.lower())
    ) or (
        next_word[:1].isupper()
        and next_word[1:].islower()
        and not after[0].startswith(",")
    )
    if (
        next_word.lower() in CUES_AFTER
        and not pair["comma"]
        and adjacent_word.lower() not in NON_PERSON_MARKERS
    ):
        evidence = SURE
    elif (
        in_longer_name
        or adjacent_word.lower() in NON_PERSON_MARKERS
        or adjacent_word.isdecimal()
    ):
        evidence = UNLIKELY
    elif pair["comma"]:
        evidence = (
            SURE
            if given[0] in GENDER_BY_NAME and family[0] not in GENDER_BY_NAME
            else POSSIBLE
        )
    elif pair["initial"] or prev_word.lower() in CUES_BEFORE:
        evidence = SURE
    elif pair["given"].isupper() or pair["family"].isupper():
        evidence = POSSIBLE
    else:
        # Capitalization is evidence except at the start of a sentence, where any word has it.
        boundary_chars = text[start - 1 : start] + text[pair.end() : pair.end() + 1]
        evidence = (
            LIKELY
            if prev_word[:1].islower() or not boundary_chars.strip("\r\n")
            else POSSIBLE
        )
    return NameCandidate(given, family, evidence)


def _is_common_word(word: str) -> bool:
    return word in COMMON_WORDS or (
        len(word) > 7 and word.endswith(COMMON_WORD_SUFFIXES)
    )


def _find_uncased_candidates(text: str) -> Iterator[NameCandidate]:
    """Yield candidates in uncased scripts, where any word pair may be a name confirmed elsewhere."""
    yield from map(_candidate_from_cue, _HAN_PERSON_RE.finditer(text))
    for given, family in _UNCASED_PAIR_RE.findall(text):
        yield NameCandidate((given,), (family,), POSSIBLE)
    for family, next_chars in _HAN_PAIR_RE.findall(text):
        for given in next_chars[0], next_chars:
            yield NameCandidate((given,), (family,), POSSIBLE)
