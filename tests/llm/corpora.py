"""Small test corpora. All text is synthetic."""

import random

import duckdb
import pyarrow as pa
from tokenizers import Tokenizer

from opstally.jobs import get_equivalent_sql
from opstally.llm.tokenizing import tokenizer_path

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Column names that the operators also use, for testing name collisions.
CONFLICTING_COLUMNS = """
    row key count size position keep_runs n_lines fingerprint component_id group cell kept
    row_key spans terms has_text rank shard offset parts ids label score times lot part mask A
    matches labels n_words phrase fan_out bucket""".split()


def generate_text(seed, n_words, line_words=12):
    """Generate synthetic text with almost no repeated word trigrams."""
    rng = random.Random(seed)
    syllables = "ba ce di fo gu la me ni po ru sa te vi än é".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + line_words])
        for start in range(0, n_words, line_words)
    )


def make_documents(spark, rows, n_partitions=3):
    """Create a DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    full_rows = [
        (*row, *("en", "web")[len(row) - 2 :], len(row[1] or "")) for row in rows
    ]
    table = pa.Table.from_pylist(
        [dict(zip(SCHEMA.names, row)) for row in full_rows], SCHEMA
    )
    return spark.createDataFrame(table).repartition(n_partitions)


def with_conflicting_columns(df):
    return df.selectExpr("*", *[f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS])


LONG_TEXT = generate_text("long", 120_000)
EDGE_CASE_ROWS = [
    (None, generate_text("nameless", 60), "en", "web"),
    (-5, None, None, None),
    (1, "", "en", "web"),
    (2, " \n\t\n", "en", None),
    (3, LONG_TEXT, None, "web"),
    (4, generate_text("twice", 80), "en", "web"),
    (4, generate_text("twice", 80), "en", "web"),
    (6, generate_text("tied", 70), "fr", "books"),
    (2**62, generate_text("tied", 70), "fr", "books"),
]
EDGE_CASE_ROWS_WITH_IDS = EDGE_CASE_ROWS[1:]


def make_edge_case_documents(spark):
    """Create documents with nulls, empty and long text, ties, duplicates and column collisions."""
    return with_conflicting_columns(make_documents(spark, EDGE_CASE_ROWS))


def load_reference_tokenizer(name):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return tokenizer


def reference_token_ids(tokenizer, text):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def run_reference_sql(job, data_dir):
    """Run a job's equivalent SQL in DuckDB against ``data_dir`` and return the rows as a set."""
    connection = duckdb.connect()
    for table in "documents", "labels":
        connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    return set(connection.sql(get_equivalent_sql(job)).fetchall())
