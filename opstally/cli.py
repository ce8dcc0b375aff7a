"""Run a job from the command line, exposing its keyword arguments as CLI options."""

from __future__ import annotations

import argparse
import inspect
import typing
from collections.abc import Mapping, Sequence

from opstally.jobs import Job, get_all_jobs
from opstally.runtime import build_session

_OPTION_STYLES = {
    bool: {"action": argparse.BooleanOptionalAction},
    int: {"type": int},
    float: {"type": float},
    Sequence[str]: {"nargs": "+"},
}

# Help text is shared because each option has the same meaning across jobs.
_OPTION_HELP = {
    "account_id": "the one account to report on; empty for all",
    "as_of": "the day or time that counts as now",
    "bodies": "include the files' contents",
    "bucket": "the bucket that files are served from",
    "charts": "also publish each report's chart and headline",
    "csv": "also write copies for spreadsheets",
    "days": "the number of days to keep",
    "delivered_before": "load the lines delivered before this time",
    "delivered_from": "load the lines delivered from this time on",
    "destination": "an existing folder or bucket to publish to",
    "domain": "the one domain to look up",
    "end": "the day after the window",
    "environment": "the environment stamped on messages",
    "file_target": "the route target that serves files",
    "issue_delay_days": "days from the end of a month to its report",
    "json_folder": "read the pages from this folder of JSON files",
    "keep": "the number of tagged images kept per repository",
    "keep_refund_only": "keep months that have nothing but refunds",
    "key": "the tag's key",
    "keys": "the outputs that are required",
    "minutes": "the length of a window",
    "modes": "how paths become keys: raw, prefix or both",
    "month": "any day of the month to forecast",
    "outbox": "the queue in which texts wait",
    "output": "the folder to write to; scratch space if not given",
    "output_key": "the one output to list",
    "override_queue": "a queue that takes precedence over --queue",
    "pattern": "a glob pattern for file names",
    "prefix": "the key prefix inside the destination",
    "project": "the one project to list",
    "queue": "the queue's name",
    "root_folder": "the folder above pki/ in the bucket; empty for none",
    "segments": "the number of peer groups",
    "sender": "the sender named in envelopes",
    "share": "the share of requests from which a path is frequent",
    "sheets_by_account": "give each account a folder in its services and summary too",
    "stack_name": "the name of the stacks to look at",
    "start": "the window's first day",
    "suite": "the test suite to look for",
    "threshold": "the departure, in standard deviations, that is an anomaly",
    "top": "the number of entries shown by name",
    "tree": "read the objects from this folder, laid out as <bucket>/<key>",
    "upstream": "read the frames from the output of a relay or a producer",
    "value": "the tag's value",
}


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "opstally", description="Run a job on a folder of tables."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in sorted((jobs or get_all_jobs()).items()):
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        _add_options(subparser, job)
    return parser


def _add_options(parser: argparse.ArgumentParser, job: Job) -> None:
    parser.set_defaults(job=job)
    parser.add_argument(
        "data_dir", help="the folder or URI that holds the input tables"
    )
    parser.add_argument(
        "--save", metavar="URI", help="write the result to a new Parquet folder"
    )
    parser.add_argument(
        "--show", metavar="ROWS", type=int, default=20, help="rows to print instead"
    )
    type_hints = typing.get_type_hints(job)
    for name, default in (job.__kwdefaults__ or {}).items():
        default_suffix = "" if default is None else " (default: %(default)s)"
        parser.add_argument(
            f"--{name.replace('_', '-')}",
            default=default,
            help=_OPTION_HELP.get(name, "") + default_suffix,
            **_OPTION_STYLES.get(type_hints[name], {}),
        )


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    options = vars(build_parser(jobs).parse_args(argv))
    job, output_uri, num_rows = (options.pop(name) for name in ("job", "save", "show"))
    result = job(build_session(), **options)
    if output_uri:
        result.write.parquet(output_uri)
    else:
        result.show(num_rows, truncate=60)
