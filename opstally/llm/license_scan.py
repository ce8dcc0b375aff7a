"""Detect license texts and notices in documents by matching marked-up templates."""

from __future__ import annotations

import functools
import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_sort,
    coalesce,
    col,
    lit,
)
from pyspark.sql.pandas.types import from_arrow_schema

from opstally.llm.batches import split_batches
from opstally.llm.corpus import select_texts
from opstally.llm.license_templates import TEMPLATES, Template
from opstally.llm.token_automata import (
    WORD_PATTERN,
    Match,
    TokenAutomaton,
    split_lowercase_words,
)
from opstally.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

_BATCH_BYTES = 2 << 20
# In UTF-8: no-break space, guillemets and middle dot; U+2000 to U+203F; the byte order mark.
_TYPOGRAPHIC_CHARS_RE = re.compile(
    rb"\xC2[\xA0\xAB\xB7\xBB]|\xE2\x80[\x80-\xBF]|\xEF\xBB\xBF"
)
_MATCH_TYPE = pa.struct(
    {
        "label": pa.string(),
        "kind": pa.string(),
        "start_word": pa.int64(),
        "end_word": pa.int64(),
        "start": pa.int64(),
        "end": pa.int64(),
        "coverage": pa.float64(),
        "regions": pa.map_(pa.string(), pa.string()),
    }
)
_SCAN_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "n_words": pa.int64(), "matches": pa.list_(_MATCH_TYPE)}
)


class _TokenizedText:
    """A UTF-8 text split into ``words``. ``present`` holds the mandatory words it contains."""

    def __init__(self, text: bytes, mandatory_words: set[bytes]):
        self._text = text
        self.words = split_lowercase_words(text)
        self.present = mandatory_words.intersection(self.words)

    @functools.cached_property
    def text(self) -> str:
        return self._text.decode()

    @functools.cached_property
    def spans(self) -> list[tuple[int, int]]:
        return [word.span() for word in WORD_PATTERN.finditer(self.text)]

    def word_at(self, char_offset: int) -> int:
        return bisect_right(self.spans, char_offset, key=itemgetter(0)) - 1


class LicenseMatcher:
    """Match texts against license templates, using one token automaton per template.

    An automaton runs only on texts that contain all of its mandatory words.

    Typographic quotes, dashes, bullets and spaces delimit words like their ASCII equivalents, so
    licenses copied from web pages or word processors also match. ``phrase`` templates are the
    exception: they match the original text, where every non-ASCII character is a word character.
    """

    def __init__(self, templates: Iterable[Template]):
        self._automata = [
            (
                label,
                kind,
                TokenAutomaton(
                    markup if kind == "phrase" else _normalize_markup(markup)
                ),
            )
            for label, kind, markup in templates
        ]
        self._mandatory = {
            word for *_, automaton in self._automata for word in automaton.mandatory
        }

    def scan(self, text: bytes) -> tuple[int, list[dict]]:
        """Return the word count of a UTF-8 text and its matches, sorted by position."""
        original = _TokenizedText(text, self._mandatory)
        normalized_text, n_replaced = (
            (text, 0) if text.isascii() else _TYPOGRAPHIC_CHARS_RE.subn(b" ", text)
        )
        normalized = (
            _TokenizedText(normalized_text, self._mandatory) if n_replaced else original
        )
        matches = []
        for label, kind, automaton in self._automata:
            searched = original if kind == "phrase" else normalized
            if automaton.mandatory <= searched.present:
                matches += [
                    {
                        "label": label,
                        "kind": kind,
                        "coverage": match.wording / automaton.most_wording,
                    }
                    | _locate_match(match, searched, original)
                    for match in automaton.find(searched.words)
                ]
        return len(original.words), sorted(matches, key=itemgetter("start", "end"))


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, license ``matches``, ``labels`` and ``score`` for each row.

    Each match has its template's ``label`` and ``kind``, plus word offsets (``start_word``,
    ``end_word``) and character offsets (``start``, ``end``), both zero-based and end-exclusive.
    ``regions`` maps each replaceable region to its text; for a repeated name, the first is used.
    ``coverage`` is the fraction of the template's wording that matched, including optional parts.
    Matches from different templates may overlap; those with the same span are in template order.

    ``labels`` are distinct and sorted, and ``score`` is the highest coverage. A null or empty text
    has no words, no matches and a score of 0. Texts are scanned in full, and each duplicate row
    gets its own result. No shuffle is required.
    """
    matcher = LicenseMatcher(templates)

    def scan_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", _BATCH_BYTES):
            encoded_texts = batch["text"].cast(pa.large_binary()).to_pylist()
            n_words, matches = zip(*map(matcher.scan, encoded_texts))
            yield pa.record_batch(
                [batch["doc_id"], n_words, matches], schema=_SCAN_SCHEMA
            )

    scanned = select_texts(docs).mapInArrow(
        scan_batches, from_arrow_schema(_SCAN_SCHEMA)
    )
    score = coalesce(array_max("matches.coverage"), lit(0.0))
    return scanned.withColumns(
        {"labels": distinct_labels(col("matches")), "score": score}
    )


def distinct_labels(matches: Column) -> Column:
    """Return the sorted, distinct labels in an array of matches."""
    return array_sort(array_distinct(matches["label"]))


def _normalize_markup(markup: str) -> str:
    return _TYPOGRAPHIC_CHARS_RE.sub(b" ", markup.encode()).decode()


def _locate_match(
    match: Match, searched: _TokenizedText, original: _TokenizedText
) -> dict:
    """Map a match in ``searched`` to ``original``. Both must have the same character offsets."""
    regions: dict[str, list[int]] = {}
    for name, word_index in match.regions:
        word_range = regions.setdefault(name, [word_index, word_index])
        if word_index == word_range[1] + 1:
            word_range[1] = word_index
    text, spans = original.text, searched.spans
    start = spans[match.start][0]
    end = spans[match.end - 1][1]
    return {
        "start_word": original.word_at(start),
        "end_word": original.word_at(end - 1) + 1,
        "start": start,
        "end": end,
        "regions": [
            (name, text[spans[first][0] : spans[last][1]])
            for name, (first, last) in regions.items()
        ],
    }
