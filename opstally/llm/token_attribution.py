"""Token counts per field or section that sum to the document's total token count.

Tokenizing sections separately produces different tokens from those a model sees. Instead, each
document is tokenized once and the tokens' character spans are interval-joined to the sections. Both
lists are sorted and belong to the same row, so the join is a task-local merge with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_prepend,
    col,
    concat_ws,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    struct,
    substr,
    transform,
    when,
)

from opstally.functions.basics import ColumnOrName
from opstally.llm.batches import split_batches, lengths_to_offsets, concat_ranges
from opstally.llm.corpus import bind_once, sanitize_text
from opstally.llm.tokenizing import CHUNK_BYTES, Encoder, BroadcastEncoder
from opstally.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

ATTRIBUTION_RULES = (
    "largest_overlap",
    "first_character",
    "last_character",
    "proportional",
)
_FIRST_SENTENCE_PATTERN = r"\A[^\n]*?(?:[.!?] ++\n*+|\n++|\z)"
_PARAGRAPH_PATTERN = r"[^\n]++\n*+"
_SCHEMA = """
    doc_id long, section long, name string, start long, end long, tokens double,
    n_crossing long, doc_tokens long"""


def split_prose_sections(text: ColumnOrName) -> Column:
    """Split a text into a ``lead`` section (its first sentence) and ``paragraph`` sections.

    Any remainder of the first paragraph becomes its own ``paragraph`` section. Spaces and newlines
    between two sections belong to the preceding one.
    """
    text = sanitize_text(text)

    def build_sections(lead: Column) -> Column:
        paragraph_texts = regexp_extract_all(
            substr(text, length(lead) + 1), lit(_PARAGRAPH_PATTERN), 0
        )
        paragraphs = transform(
            paragraph_texts, lambda part: _build_section(lit("paragraph"), part)
        )
        return array_prepend(paragraphs, _build_section(lit("lead"), lead))

    return bind_once(regexp_extract(text, _FIRST_SENTENCE_PATTERN, 0), build_sections)


def build_field_sections(fields: Sequence[str], separator: str = "\n\n") -> Column:
    """Build one section per column, named after it, interleaved with ``separator`` sections."""
    separator_section = _build_section(lit("separator"), lit(separator))
    sections = [
        _build_section(lit(field), col(field).cast("string")) for field in fields
    ]
    return array(
        *[part for section in sections for part in (separator_section, section)][1:]
    )


def attribute_tokens(
    docs: DataFrame,
    sections: Column,
    tokenizer_file: str,
    rule: str = "largest_overlap",
) -> DataFrame:
    """Return token counts with one row per section of each row in ``docs``, including duplicates.

    ``sections`` is an array of ``name`` and ``text`` structs whose concatenated texts form the
    document. The output has ``doc_id``, ``section`` (zero-based), ``name``, the ``start`` and
    ``end`` character offsets, the attributed ``tokens``, and the document total ``doc_tokens``.
    ``n_crossing`` counts the section's tokens that cross a section boundary. ``rule`` determines
    where such a token is attributed:

    - ``largest_overlap``: the section containing most of its characters; ties go to the earliest.
    - ``first_character`` or ``last_character``: the section in which it starts or ends.
    - ``proportional``: all overlapping sections, weighted by character overlap.

    A section with null or empty text gets no tokens. A null or empty array is treated as a single
    empty section with a null name.
    """
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(f"The rule must be one of {', '.join(ATTRIBUTION_RULES)}")
    encoder = BroadcastEncoder(docs.sparkSession, tokenizer_file)

    def attribute_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for portion in split_batches(batches, "text", CHUNK_BYTES // 2):
            yield _attribute_batch(portion, encoder.get(), rule)

    default_sections = array(_build_section(lit(None).cast("string"), lit("")))
    sanitized_sections = transform(
        "parts", lambda part: _build_section(part["name"], part["text"])
    )
    return (
        docs.filter(col("doc_id").isNotNull())
        .select(col("doc_id").cast("long"), sections.alias("parts"))
        .withColumn(
            "parts",
            when(size("parts") > 0, sanitized_sections).otherwise(default_sections),
        )
        .select(
            "doc_id",
            concat_ws("", "parts.text").alias("text"),
            col("parts.name").alias("names"),
            transform("parts.text", lambda text: length(text)).alias("lengths"),
        )
        .mapInArrow(attribute_batches, _SCHEMA)
    )


def _build_section(name: Column, text: Column) -> Column:
    return struct(name.alias("name"), sanitize_text(text).alias("text"))


def _attribute_batch(
    portion: pa.RecordBatch, encoder: Encoder, rule: str
) -> pa.RecordBatch:
    starts, ends, doc_token_offsets = encoder.spans(portion["text"])
    bounds = lengths_to_offsets(portion["lengths"].flatten().to_numpy())
    token_counts, crossing_counts = _allocate_tokens(starts, ends, bounds, rule)

    sections_per_doc = pc.list_value_length(portion["lengths"]).to_numpy()
    doc_idx = np.repeat(np.arange(len(portion)), sections_per_doc)
    doc_starts = bounds[lengths_to_offsets(sections_per_doc)[doc_idx]]
    return pa.record_batch(
        {
            "doc_id": portion["doc_id"].take(doc_idx),
            "section": concat_ranges(0, sections_per_doc),
            "name": portion["names"].flatten(),
            "start": bounds[:-1] - doc_starts,
            "end": bounds[1:] - doc_starts,
            "tokens": token_counts,
            "n_crossing": crossing_counts,
            "doc_tokens": np.diff(doc_token_offsets)[doc_idx],
        }
    )


def _allocate_tokens(
    starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray, rule: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the attributed and boundary-crossing token counts for each section in ``bounds``."""
    num_sections = len(bounds) - 1
    first_section = np.searchsorted(bounds[1:-1], starts, side="right")
    is_crossing = ends > bounds[first_section + 1]
    token_counts = np.bincount(
        first_section[~is_crossing], minlength=num_sections
    ).astype(np.float64)

    # Build a (token, section) pair for every section that a boundary-crossing token overlaps.
    starts = starts[is_crossing]
    ends = ends[is_crossing]
    first_section = first_section[is_crossing]
    num_spanned = np.searchsorted(bounds, ends) - first_section
    token_idx, section_idx = np.repeat(
        np.arange(len(first_section)), num_spanned
    ), concat_ranges(first_section, num_spanned)
    low = np.maximum(starts[token_idx], bounds[section_idx])
    high = np.minimum(ends[token_idx], bounds[section_idx + 1])
    token_idx, section_idx, low, high = (
        values[low < high] for values in (token_idx, section_idx, low, high)
    )

    if rule == "proportional":
        weights = (high - low) / (ends - starts)[token_idx]
    elif rule == "first_character":
        weights = low == starts[token_idx]
    elif rule == "last_character":
        weights = high == ends[token_idx]
    else:
        overlap_order = np.lexsort((section_idx, low - high, token_idx))
        weights = np.zeros(len(token_idx))
        weights[overlap_order[np.diff(token_idx, prepend=-1) > 0]] = 1
    return token_counts + np.bincount(section_idx, weights, num_sections), np.bincount(
        section_idx, minlength=num_sections
    )
