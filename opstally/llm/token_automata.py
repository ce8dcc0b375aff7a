"""Compile templates with optional and replaceable regions into word-level automata.

A template is literal text with three kinds of markup, the first two of which can be nested:

- ``[[ text ]]`` is optional.
- ``{{ this | that }}`` matches one of the listed alternatives.
- ``<<holder 1-20>>`` matches any 1 to 20 words and captures them under that name.

All other text is required and must match word for word. A word is a run of digits, letters and
non-ASCII characters. All other characters are separators, and matching ignores ASCII case.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from opstally.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

WORD_PATTERN = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")

_CASE_FOLD_TABLE = bytes(
    byte if WORD_PATTERN.match(chr(byte)) else ord(" ") for byte in range(256)
).lower()
_MARKUP_PATTERN = re.compile(r"(\[\[|\]\]|\{\{|\}\}|\||<<[^<>]*>>|<<|>>)")
_REPLACEABLE_PATTERN = re.compile(r"<<(\w+)\s+(\d+)-(\d+)>>")


def split_lowercase_words(text: bytes) -> list[bytes]:
    """Split UTF-8 text into words, lowercasing ASCII letters."""
    return text.translate(_CASE_FOLD_TABLE).split()


class Match(NamedTuple):
    """A template match over the word positions from ``start`` to ``end`` (exclusive).

    ``wording`` is the number of literal template words matched. ``regions`` holds a (region name,
    position) pair for each word captured by a replaceable region.
    """

    wording: int
    start: int
    end: int
    regions: tuple[tuple[str, int], ...] = ()


@dataclass(frozen=True)
class _Fragment:
    """A compiled template fragment with its possible first and last states."""

    first: frozenset[int] = frozenset()
    last: frozenset[int] = frozenset()
    skippable: bool = True
    mandatory: frozenset[bytes] = frozenset()
    most_wording: int = 0


@dataclass
class _State:
    """An automaton state that matches ``word``, or any word if it is in a replaceable ``region``."""

    word: bytes | None = None
    region: str | None = None
    successors: set[int] = field(default_factory=set)


class TokenAutomaton:
    """The position automaton (Glushkov, 1961) of a template.

    ``mandatory`` holds the words that every match must contain, and ``most_wording`` is the maximum
    number of literal template words in a match.
    """

    def __init__(self, template: str):
        self._states: list[_State] = []
        root, delimiter = self._compile(iter(_MARKUP_PATTERN.split(template)))
        if delimiter:
            raise ValueError(
                f"{delimiter!r} closes nothing in the template {template!r}"
            )
        self._first = sorted(root.first)
        self._accepting = root.last
        self.mandatory = root.mandatory
        self.most_wording = root.most_wording
        if root.skippable or self.find([b""] * len(self._states)):
            raise ValueError(f"The template {template!r} has no mandatory wording")

    def find(self, words: Sequence[bytes]) -> list[Match]:
        """Find all matches of the template in a single pass over the words.

        A match is dropped as a duplicate if it is contained in one with more literal words, or if
        it only extends another match with replaceable words.
        """
        matches: list[Match] = []
        for candidate in self._readings(words):
            while matches and candidate.start <= matches[-1].start:
                if candidate.wording <= matches[-1].wording:
                    break
                matches.pop()
            else:
                matches.append(candidate)
        return matches

    def _readings(self, words: Sequence[bytes]) -> Iterator[Match]:
        """Yield the best match at each accepting position: most literal words, then shortest."""
        start_words = {self._states[state].word for state in self._first}
        active: dict[int, Match] = {}
        for position, word in enumerate(words):
            if not active and word not in start_words and None not in start_words:
                continue
            transitions = [
                (self._states[state].successors, match)
                for state, match in active.items()
            ]
            active = {}
            for targets, match in [
                *transitions,
                (self._first, Match(0, position, position)),
            ]:
                for target in targets:
                    extended = self._advance(match, self._states[target], word)
                    if extended and (target not in active or extended > active[target]):
                        active[target] = extended
            if accepted := [
                match for state, match in active.items() if state in self._accepting
            ]:
                yield max(accepted)

    @staticmethod
    def _advance(match: Match, state: _State, word: bytes) -> Match | None:
        if state.region:
            regions = (*match.regions, (state.region, match.end))
            return Match(match.wording, match.start, match.end + 1, regions)
        if state.word == word:
            return Match(match.wording + 1, match.start, match.end + 1, match.regions)
        return None

    def _compile(self, parts: Iterator[str]) -> tuple[_Fragment, str | None]:
        """Compile up to the first unmatched delimiter; return the fragment and that delimiter."""
        fragment = _Fragment()
        for part in parts:
            if part in ("]]", "}}", "|", ">>"):
                return fragment, part
            if part == "[[":
                fragment = self._then(
                    fragment, _union_fragments([self._choice(parts, "]]"), _Fragment()])
                )
            elif part == "{{":
                fragment = self._then(fragment, self._choice(parts, "}}"))
            elif part.startswith("<<"):
                fragment = self._then(fragment, self._replaceable(part))
            else:
                for word in split_lowercase_words(part.encode()):
                    fragment = self._then(fragment, self._single(_State(word=word)))
        return fragment, None

    def _choice(self, parts: Iterator[str], expected_delimiter: str) -> _Fragment:
        alternatives, delimiter = [], "|"
        while delimiter == "|":
            alternative, delimiter = self._compile(parts)
            alternatives.append(alternative)
        if delimiter != expected_delimiter:
            raise ValueError(
                f"A region of the template lacks its {expected_delimiter!r}"
            )
        return _union_fragments(alternatives)

    def _replaceable(self, markup: str) -> _Fragment:
        parsed = _REPLACEABLE_PATTERN.fullmatch(markup)
        if not parsed or int(parsed[2]) > int(parsed[3]):
            raise ValueError(f"{markup!r} is not of the form <<name least-most>>")
        fragment = _Fragment()
        for position in range(int(parsed[3]), 0, -1):
            fragment = self._then(self._single(_State(region=parsed[1])), fragment)
            if position > int(parsed[2]):
                fragment = _union_fragments([fragment, _Fragment()])
        return fragment

    def _single(self, state: _State) -> _Fragment:
        self._states.append(state)
        state_ids = frozenset([len(self._states) - 1])
        literals = frozenset([state.word]) - {None}
        return _Fragment(state_ids, state_ids, False, literals, len(literals))

    def _then(self, left: _Fragment, right: _Fragment) -> _Fragment:
        for state in left.last:
            self._states[state].successors |= right.first
        return _Fragment(
            left.first | right.first if left.skippable else left.first,
            left.last | right.last if right.skippable else right.last,
            left.skippable and right.skippable,
            left.mandatory | right.mandatory,
            left.most_wording + right.most_wording,
        )


def _union_fragments(fragments: Sequence[_Fragment]) -> _Fragment:
    return _Fragment(
        frozenset.union(*[fragment.first for fragment in fragments]),
        frozenset.union(*[fragment.last for fragment in fragments]),
        any(fragment.skippable for fragment in fragments),
        frozenset.intersection(*[fragment.mandatory for fragment in fragments]),
        max(fragment.most_wording for fragment in fragments),
    )
