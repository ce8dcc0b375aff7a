"""Pseudonymize personal data (PII) with keyed surrogates, consistently across a corpus.

The first pass extracts all entities and candidate person names. Corpus-wide aggregation then
confirms which candidates are people, infers the gender of uncommon given names by majority vote
over their titles, and assigns an unused value to any entity whose surrogate collides with a real
value or another surrogate. Only these decisions are joined back to the texts, which the second pass
rewrites. Materialized tables contain keyed digests and formats, never raw PII.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    expr,
    flatten,
    isnotnull,
    map_from_entries,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from opstally.llm.batches import split_batches
from opstally.llm.corpus import select_texts
from opstally.llm.entities import find_mentions
from opstally.llm.lookalikes import SurrogateGenerator, infer_format, match_formatting
from opstally.llm.name_finding import LIKELY, SURE, find_name_candidates, stem
from opstally.llm.spare_values import assign_unused_values
from opstally.operators.joins import skew_join
from opstally.runtime import materialize, materialize_result, register_pickle_by_value

register_pickle_by_value(__name__)

_CHUNK_BYTES = 2 << 20
# Each row is either an entity found in a text or that text's evidence for a ``person``. An entity
# linked to a person only counts if the name is confirmed at corpus level. The first given name and
# first family name occur in every text that mentions the person, so their ``row_key`` is null.
_FINDING_SCHEMA = pa.schema(
    {
        "row_key": pa.int64(),
        "entity": pa.binary(),
        "spelling": pa.binary(),
        "kind": pa.string(),
        "shape": pa.string(),
        "vote": pa.string(),
        "person": pa.binary(),
        "evidence": pa.int32(),
    }
)
_SPANS_SCHEMA = "array<struct<kind string, start long, end long>>"


def rewrite_text(
    text: str,
    surrogator: SurrogateGenerator,
    exceptions: Mapping[bytes, Mapping],
    people: Collection[bytes] = (),
) -> tuple[str, list[tuple]]:
    """Return the pseudonymized text and the (kind, start, end) span of each surrogate in it.

    ``exceptions`` maps entity digests to corpus-level ``shape`` and ``attempt`` overrides.
    ``people`` holds the digests of the names confirmed at corpus level.
    """
    confirmed_names = [
        candidate
        for candidate in find_name_candidates(text)
        if candidate.evidence == SURE
        or (people and surrogator.digest("person", candidate.person) in people)
    ]
    parts, spans, input_pos, output_pos = [], [], 0, 0
    for start, end, kind, value, _ in find_mentions(text, confirmed_names):
        entity = surrogator.digest(kind, value)
        draw_params = exceptions.get(entity) or {
            "shape": infer_format(kind, value),
            "attempt": 0,
        }
        surrogate = match_formatting(
            text[start:end], kind, value, surrogator.draw(entity, kind, **draw_params)
        )
        parts += [text[input_pos:start], surrogate]
        input_pos, output_pos = end, output_pos + start - input_pos + len(surrogate)
        spans.append((kind, output_pos - len(surrogate), output_pos))
    return "".join([*parts, text[input_pos:]]), spans


def replace_personal_data(docs: DataFrame, key: bytes) -> DataFrame:
    """Replace PII in ``text`` with surrogates and add their ``spans``, dropping rows without an id.

    Names, street, email and IP addresses, phone, card, bank account and social security numbers,
    and secrets are replaced with values of the same kind, format, script and gender. Each entity
    maps to one surrogate across all its spellings and documents. Surrogates are unique and never
    equal a real value in the corpus. The result is deterministic for a given key and corpus. An
    address such as ``given.family@host`` with a common given name is rewritten to match that
    person's surrogate name.

    A full name is replaced in every text if any text identifies it with certainty, or if more texts
    rate it likely than unlikely. Partial names are replaced only in texts that also contain the
    full name. If the title vote on a given name's gender is tied, its suffix breaks the tie. When
    real values occupy more than half of a format, the overflow uses a wider format of the same
    kind, with a warning. Card, bank account and social security numbers have no wider format, so
    the job fails instead.

    ``spans`` lists each surrogate's ``kind`` and its ``start`` and ``end`` character offsets in the
    new text, replacing any existing column of that name. Other columns, null texts and texts
    without PII are unchanged. Duplicate rows are preserved and rewritten identically.
    """
    if not key:
        raise ValueError("The key must not be empty")
    surrogator = SurrogateGenerator(key)
    row_key = xxhash64("doc_id", "text").alias("row_key")
    findings_df = _detect_pii(select_texts(docs, row_key), surrogator)
    decisions_df = materialize_result(
        lambda: _resolve_replacements(findings_df, surrogator), "decisions"
    )

    def rewrite_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span_type = pa.struct(
            {"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}
        )
        for chunk in split_batches(batches, "text", _CHUNK_BYTES):
            columns = [chunk[name].to_pylist() for name in ("text", "terms", "people")]
            results = [
                rewrite_text(text, surrogator, dict(overrides or ()), set(people or ()))
                for text, overrides, people in zip(*columns)
            ]
            rewritten_texts, spans = zip(*results)
            yield (
                chunk.select(["row", "has_text"])
                .append_column("text", pa.array(rewritten_texts))
                .append_column("spans", pa.array(spans, pa.list_(span_type)))
            )

    passthrough_struct = struct("*").dropFields("text").alias("row")
    texts_df = select_texts(
        docs, row_key, passthrough_struct, col("text").isNotNull().alias("has_text")
    )
    schema = f"{texts_df.select('row', 'has_text', 'text').schema.toDDL()}, spans {_SPANS_SCHEMA}"
    rewritten_df = texts_df.join(decisions_df, "row_key", "left").mapInArrow(
        rewrite_batches, schema
    )
    new_text = when(col("has_text"), col("text"))
    input_columns = [name for name in docs.columns if name.lower() != "spans"]
    return rewritten_df.select(
        *[
            (new_text if name == "text" else col("row")[name]).alias(name)
            for name in input_columns
        ],
        "spans",
    )


def _detect_pii(texts_df: DataFrame, surrogator: SurrogateGenerator) -> DataFrame:
    def detect_in_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, "text", _CHUNK_BYTES // 8):
            findings = [
                {"row_key": row["row_key"], **finding}
                for row in chunk.to_pylist()
                for finding in _detect_pii_in_text(row["text"], surrogator)
            ]
            if findings:
                yield pa.RecordBatch.from_pylist(findings, _FINDING_SCHEMA)

    return texts_df.select("row_key", "text").mapInArrow(
        detect_in_batches, from_arrow_schema(_FINDING_SCHEMA)
    )


def _detect_pii_in_text(text: str, surrogator: SurrogateGenerator) -> Iterator[dict]:
    """Yield the entity and person-evidence records for one text.

    ``spelling`` is a digest of the value regardless of kind; ``vote`` is the shape a title implies.
    """

    def build_entity_record(kind: str, value: str, gender: str | None = None) -> dict:
        return {
            "entity": surrogator.digest(kind, value),
            "spelling": surrogator.digest(value),
            "kind": kind,
            "shape": infer_format(kind, value),
            "vote": gender and infer_format(kind, value, gender),
        }

    candidates = find_name_candidates(text)
    mentions = find_mentions(
        text, [candidate for candidate in candidates if candidate.evidence == SURE]
    )
    yield from (
        build_entity_record(*fields) for fields in {mention[2:] for mention in mentions}
    )
    for candidate in candidates:
        person = {"person": surrogator.digest("person", candidate.person)}
        yield person | {"evidence": candidate.evidence}
        for kind, names in ("given_name", candidate.given), (
            "family_name",
            map(stem, candidate.family),
        ):
            for index, name in enumerate(names):
                if index:
                    yield person | build_entity_record(kind, name)
                elif candidate.evidence >= LIKELY:
                    yield person | build_entity_record(kind, name) | {"row_key": None}


def _resolve_replacements(
    findings_df: DataFrame, surrogator: SurrogateGenerator
) -> DataFrame:
    """Return the corpus-confirmed ``people`` and entity overrides (``terms``) per ``row_key``."""
    findings_df = materialize(findings_df, "findings")
    evidence_df = findings_df.where("evidence IS NOT NULL").select(
        "row_key", "person", "evidence"
    )
    is_name = expr(f"max(evidence) = {SURE} OR sum(evidence) > 0 AS is_name")
    classified_df = evidence_df.groupBy("person").agg(is_name)
    people_df = materialize(classified_df.where("is_name").select("person"), "people")
    person_mentions_df = skew_join(
        evidence_df, people_df, ["person"], spread=["row_key"], how="left_semi"
    )
    person_mentions_df = materialize(person_mentions_df, "named-people")

    entity_findings_df = findings_df.where("entity IS NOT NULL").drop("evidence")
    candidate_parts_df = entity_findings_df.where("person IS NOT NULL").distinct()
    name_parts_df = skew_join(
        candidate_parts_df, people_df, ["person"], spread=["row_key"], how="left_semi"
    )
    mentions_df = materialize(
        entity_findings_df.where("person IS NULL").unionByName(name_parts_df),
        "mentions",
    )
    entities_df = materialize(_aggregate_entities(mentions_df), "entities")
    overrides_df = materialize(
        _build_entity_overrides(entities_df, surrogator), "exceptions"
    )

    def get_overrides_by(key_column: str, condition: str) -> DataFrame:
        keyed_df = mentions_df.where(condition).select(key_column, "entity")
        return skew_join(
            keyed_df, overrides_df, ["entity"], spread=[key_column], how="inner"
        )

    person_overrides_df = get_overrides_by("person", "row_key IS NULL")
    joined_df = skew_join(
        person_mentions_df, person_overrides_df, ["person"], spread=["row_key"]
    )
    map_entry = when(isnotnull("entity"), struct("entity", struct("shape", "attempt")))
    return (
        joined_df.where(f"evidence < {SURE} OR entity IS NOT NULL")
        .unionByName(
            get_overrides_by("row_key", "row_key IS NOT NULL"), allowMissingColumns=True
        )
        .groupBy("row_key", "entity", "shape", "attempt")
        .agg(collect_set("person").alias("people"))
        .groupBy("row_key")
        .agg(
            map_from_entries(collect_list(map_entry)).alias("terms"),
            flatten(collect_list("people")).alias("people"),
        )
    )


def _aggregate_entities(mentions_df: DataFrame) -> DataFrame:
    """Return one row per entity with its majority-vote shape; ``outvoted`` flags a changed shape."""
    votes_df = mentions_df.groupBy("entity", "spelling", "kind", "shape").agg(
        expr("count_if(vote != shape) > count_if(vote = shape) AS outvoted"),
        expr("max(nullif(vote, shape)) AS other"),
    )
    return votes_df.withColumn("shape", expr("if(outvoted, other, shape)")).drop(
        "other"
    )


def _build_entity_overrides(
    entities_df: DataFrame, surrogator: SurrogateGenerator
) -> DataFrame:
    """Return ``entity``, ``shape`` and ``attempt`` for entities with a changed shape or collision."""

    def generate_surrogates(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            surrogates = [
                surrogator.draw(**row, attempt=0) for row in batch.to_pylist()
            ]
            yield pa.record_batch(
                {
                    "entity": batch["entity"],
                    "spelling": [surrogator.digest(value) for value in surrogates],
                }
            )

    real_values_df = entities_df.select("spelling")
    accepted_df = materialize(
        entities_df.select("entity", "kind", "shape")
        .mapInArrow(generate_surrogates, "entity binary, spelling binary")
        .groupBy("spelling")
        .agg(F.min("entity").alias("entity"))
        .join(real_values_df, "spelling", "left_anti"),
        "surrogates",
    )
    collided_df = materialize(
        entities_df.join(accepted_df, "entity", "left_anti"), "waiting-entities"
    )
    reassigned_df = assign_unused_values(
        collided_df, real_values_df.union(accepted_df.select("spelling")), surrogator
    )
    changed_shape_df = entities_df.where("outvoted").join(
        accepted_df, "entity", "left_semi"
    )
    return reassigned_df.unionByName(
        changed_shape_df.selectExpr("entity", "shape", "0L AS attempt")
    )
