"""Counts that tell prose from junk, computed inside each row with DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    btrim,
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from opstally.llm.corpus import WHITESPACE, bind_once, split_lines, words

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 8
UNIQUE_WORD_BLOCK_SIZE = 100


def text_statistics(text: Column) -> Column:
    """A struct of counts over a whole, non-null text; all are 0 for an empty one.

    - ``n_words``, and ``word_chars``, the characters in words.
    - ``n_fresh_words``: the distinct words of each stretch of a hundred, summed.
    - ``n_symbols``: characters of ``SYMBOL``. ``n_marks``: all punctuation and symbols.
    - ``n_capitals``: capital letters.
    - ``n_lines``: lines with a word. ``n_dup_lines``: those equal to an earlier line.
    - ``n_repeat_words``: words in any eight-word window that occurs more than once.
    """
    filled = F.filter(
        split_lines(text), lambda line: btrim(line, lit(WHITESPACE)) != ""
    )

    def counts(all_words: Column, hashes: Column, all_lines: Column) -> Column:
        fields = {
            "n_words": size(all_words),
            "word_chars": length(concat_ws("", all_words)),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_dup_lines": size(all_lines) - size(array_distinct(all_lines)),
            "n_repeat_words": bind_once(_window_hashes(hashes), _count_repeated_words),
            "n_lines": size(all_lines),
            "n_fresh_words": size(
                array_distinct(transform(hashes, _salt_hash_by_block))
            ),
            "n_marks": regexp_count(text, lit(r"[\p{P}\p{S}]")),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        }
        return struct(
            *[count.cast("long").alias(name) for name, count in fields.items()]
        )

    return bind_once(
        words(text),
        lambda all_words: bind_once(
            transform(all_words, lambda word: xxhash64(word)),
            lambda hashes: bind_once(
                filled, lambda all_lines: counts(all_words, hashes, all_lines)
            ),
        ),
    )


def _salt_hash_by_block(word_hash: Column, at: Column) -> Column:
    return word_hash.bitwiseXOR(at - at % UNIQUE_WORD_BLOCK_SIZE)


def _window_hashes(hashes: Column) -> Column:
    starts = F.slice(hashes, 1, greatest(size(hashes) - REPEAT_WINDOW + 1, lit(0)))
    return transform(
        starts,
        lambda first, at: xxhash64(
            first, *[hashes[at + k] for k in range(1, REPEAT_WINDOW)]
        ),
    )


def _count_repeated_words(windows: Column) -> Column:
    """Sorting puts equal windows side by side; most texts have none and are spared it."""
    numbered = transform(
        windows, lambda value, at: struct(value.alias("hash"), at.alias("at"))
    )
    covered = bind_once(
        bind_once(sort_array(numbered), _find_repeated_window_starts),
        _count_covered_words,
    )
    return when(size(array_distinct(windows)) == size(windows), 0).otherwise(covered)


def _find_repeated_window_starts(ordered: Column) -> Column:
    def has_twin(window: Column, at: Column) -> Column:
        before = get(ordered, at - 1)
        after = get(ordered, at + 1)
        return window["hash"].eqNullSafe(before["hash"]) | window["hash"].eqNullSafe(
            after["hash"]
        )

    return sort_array(F.filter(ordered, has_twin)["at"])


def _count_covered_words(starts: Column) -> Column:
    gains = transform(
        starts, lambda start, at: least(get(starts, at + 1) - start, lit(REPEAT_WINDOW))
    )
    return aggregate(gains, lit(0), lambda total, gain: total + gain)
