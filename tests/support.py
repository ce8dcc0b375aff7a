"""Test helpers for building small tables and comparing results."""

import uuid
from collections import Counter
from contextlib import contextmanager
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import HealthCheck, given, settings
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from opstally.jobs import get_equivalent_sql
from opstally.runtime import ROWS_PER_TASK_CONF
from opstally.sinks.key_ranges import ROWS_PER_FILE_CONF
from opstally.sources.tables import SCHEMAS

# Settings that make a few hundred rows exercise the cluster-scale code paths: salted joins,
# multiple slices and key ranges, and iteration over a graph too large for a single task.
LARGE_DATA_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    ROWS_PER_TASK_CONF: "12",
    ROWS_PER_FILE_CONF: "25",
}


@contextmanager
def session_settings(spark, changes):
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    try:
        for key, value in changes.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def timestamp_at(seconds):
    return datetime(2025, 5, 25, 6, tzinfo=UTC) + timedelta(seconds=seconds)


def make_billing_line(account_id, day, service, cost, **overrides):
    """Build a billing line with equal amortized and unblended costs."""
    return {
        "usage_date": date.fromisoformat(str(day)),
        "account_id": account_id,
        "service": service,
        "amortized_cost": Decimal(str(cost)),
        "unblended_cost": Decimal(str(cost)),
        "unit": "USD",
        "delivered_at": timestamp_at(0),
        **overrides,
    }


def write_tables(data_dir, **rows_by_table):
    """Append one file to each named table in ``data_dir``; create other missing tables empty."""
    for name, schema in SCHEMAS.items():
        table_dir = Path(data_dir) / f"{name}.parquet"
        if name in rows_by_table or not table_dir.exists():
            table_dir.mkdir(parents=True, exist_ok=True)
            arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
            arrow_table = pa.Table.from_pylist(
                rows_by_table.get(name, []), arrow_schema
            )
            # Write to a hidden file and rename it so a running stream never reads a partial file.
            pq.write_table(arrow_table, table_dir / ".arriving")
            (table_dir / ".arriving").rename(table_dir / f"{uuid.uuid4().hex}.parquet")
    return str(data_dir)


def read_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def list_visible_files(root):
    """Return the Parquet files under ``root`` that are visible to table readers."""
    paths = [path.relative_to(root) for path in Path(root).rglob("[!.]*.parquet")]
    return {
        Path(root, path)
        for path in paths
        if not any(p.startswith("_") for p in path.parts)
    }


@contextmanager
def unreadable(files):
    """Temporarily corrupt the given files so that a job fails if it reads one."""
    contents = {file: file.read_bytes() for file in files}
    assert contents
    for file, content in contents.items():
        file.write_bytes(bytes(len(content)))
    yield
    for file, content in contents.items():
        file.write_bytes(content)


def collect_records(df):
    return df.toArrow().to_pylist()


def collect_tuples(df, *columns):
    """Collect rows as a set of tuples, optionally selecting only ``columns``."""
    return {
        tuple(row.values())
        for row in collect_records(df.select(*columns) if columns else df)
    }


def evaluate(spark, column_fn, values, data_type=pa.string()):
    """Apply a column function to each value in a list."""
    df = spark.createDataFrame(pa.table({"value": pa.array(values, data_type)}))
    return df.select(column_fn("value").alias("result")).toArrow()["result"].to_pylist()


def generate_examples(strategy, count):
    """Generate a deterministic batch of examples so Spark can process them in one job."""
    examples = []

    @settings(
        max_examples=count,
        derandomize=True,
        deadline=None,
        suppress_health_check=list(HealthCheck),
    )
    @given(strategy)
    def record_example(value):
        examples.append(value)

    record_example()
    return examples


def capture_executed_plans(spark, action):
    """Run ``action`` and return the physical plans of all queries it executes."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()
    listener_bus.waitUntilEmpty()
    prior_executions = status_store.executionsList()
    first_id = (
        prior_executions.last().executionId() + 1 if prior_executions.size() else 0
    )
    action()
    listener_bus.waitUntilEmpty()
    executions = map(
        status_store.execution,
        range(first_id, status_store.executionsList().last().executionId() + 1),
    )
    return [
        execution.get().physicalPlanDescription()
        for execution in executions
        if execution.isDefined()
    ]


def assert_matches_sql(job, result, data_dir):
    """Assert that an Arrow table matches the output of the job's SQL, ignoring row order."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {name} AS FROM '{files}'")
    expected = pa.table(connection.sql(get_equivalent_sql(job)))
    assert result.column_names == expected.column_names
    actual_rows = _to_multiset(result)
    expected_rows = _to_multiset(expected)
    assert (actual_rows - expected_rows, expected_rows - actual_rows) == (
        Counter(),
        Counter(),
    )


def _to_multiset(table):
    return Counter(
        tuple(
            f"{value + 0:.10g}" if isinstance(value, float) else value
            for value in row.values()
        )
        for row in table.to_pylist()
    )
