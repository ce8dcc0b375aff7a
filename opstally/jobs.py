"""Job registry and lookup of each job's equivalent SQL."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib.resources import files
from types import ModuleType

from pyspark.sql import DataFrame

from opstally.plans.broker import delivery
from opstally.plans.chat import socket_log
from opstally.plans.costs import (
    backlog,
    dashboard,
    insights,
    ledger,
    publication,
    reports,
    summaries,
)
from opstally.plans.deployments import planning, state
from opstally.plans.documents import extraction
from opstally.plans.edge import traffic
from opstally.plans.inventory import resources, stacks
from opstally.plans.pages import reports as page_reports
from opstally.plans.pages import upkeep
from opstally.streaming import operations, queues, sockets

Job = Callable[..., DataFrame]

_JOB_MODULES = (
    reports,
    publication,
    summaries,
    dashboard,
    backlog,
    insights,
    ledger,
    page_reports,
    upkeep,
    extraction,
    stacks,
    resources,
    planning,
    state,
    traffic,
    socket_log,
    delivery,
    sockets,
    queues,
    operations,
)


def get_all_jobs() -> dict[str, Job]:
    """Return all cost and operations jobs, keyed by name."""
    return discover_jobs(*_JOB_MODULES)


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Return the modules' public functions that take ``spark, data_dir`` first, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }


def get_equivalent_sql(job: Job) -> str | None:
    """Return the DuckDB SQL equivalent to a job with default options, or None if there is none."""
    sql_file = files(job.__module__.rpartition(".")[0]) / f"{job.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
