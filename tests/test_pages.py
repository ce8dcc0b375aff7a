"""Tests for saved page ingestion, quarantine and reruns. Malformed pages are synthetic."""

import json
from itertools import count
from pathlib import Path

import pytest

from opstally.plans.pages import reports, upkeep
from opstally.sinks.key_ranges import ROWS_PER_FILE_CONF
from opstally.sinks.store import TableStore
from opstally.storage import Location
from tests.support import (
    timestamp_at,
    capture_executed_plans,
    list_visible_files,
    session_settings,
    collect_tuples,
    unreadable,
    write_tables,
)


def make_page(fetch_id, page_no, costs, month="2025-01", more=False, layout="account"):
    metrics = ("AmortizedCost", "UnblendedCost", "UsageQuantity")
    groups = [
        {
            "Keys": service.split("/"),
            "Metrics": dict.fromkeys(metrics, {"Amount": str(cost)}),
        }
        for service, cost in costs.items()
    ]
    period = {
        "TimePeriod": {"Start": f"{month}-01", "End": f"{month}-28"},
        "Groups": groups,
    }
    body = json.dumps(
        {"ResultsByTime": [period], "NextToken": "next" if more else None}
    )
    keys = {
        "fetch_id": fetch_id,
        "page_no": page_no,
        "layout": layout,
        "account_id": "01",
    }
    return {**keys, "fetched_at": timestamp_at(0), "body": body}


def make_listing_page(fetch_id, *entries, layout="account_list"):
    """Build an account listing page valid in both layouts, or a malformed one if given no entries."""
    accounts = [{"Id": key, "Name": name} for key, name in entries]
    values = [
        {"Value": key, "Attributes": {"description": name}} for key, name in entries
    ]
    body = (
        json.dumps({"Accounts": accounts, "DimensionValues": values})
        if entries
        else "{cut"
    )
    return {**make_page(fetch_id, 1, {}, layout=layout), "body": body}


@pytest.fixture
def run_on(spark, tmp_path, output):
    """Run a job on only the given pages, reusing the same output directory across runs."""
    run_ids = count()

    def run(job, *pages):
        data_dir = write_tables(
            tmp_path / f"run{next(run_ids)}", cost_pages=list(pages)
        )
        return job(spark, data_dir, output=output)

    return run


def test_reads_raw_json_responses(spark, tmp_path):
    fetch_dir = tmp_path / "account" / "007" / "12"
    fetch_dir.mkdir(parents=True)
    (fetch_dir / "1.json").write_text(
        json.dumps(json.loads(make_page(0, 0, {"a": 1})["body"]), indent=2)
    )
    record = {**make_page(13, 1, {"b": 2}), "fetched_at": "2025-05-01T00:00:00Z"}
    (tmp_path / "more.json").write_text(
        json.dumps({**record, "body": json.loads(record["body"])})
    )
    result_df = reports.account_reports_from_pages(
        spark, "unused", json_folder=str(tmp_path)
    )
    assert collect_tuples(result_df, "fetch_id", "account_id", "service") == {
        (12, "007", "a"),
        (13, "01", "b"),
    }


def test_invalid_pages_and_groups_are_quarantined_until_corrected(
    spark, tmp_path, output
):
    def run(name, *pages):
        data_dir = write_tables(tmp_path / name, cost_pages=list(pages))
        return collect_tuples(
            reports.account_reports_from_pages(spark, data_dir, output=output),
            "service",
        )

    def read_column(fetch_id, table, column):
        df = spark.read.parquet(f"{output}/account/{table}").filter(
            f"fetch_id = {fetch_id}"
        )
        return df.orderBy("page_no", "group_no").toArrow()[column].to_pylist()

    bodies = [None, make_page(1, 1, {"cut": 1})["body"][:-1], '{"Error":{}}']
    invalid_pages = [
        {**make_page(1, page_no, {}), "body": body}
        for page_no, body in enumerate(bodies, 2)
    ]
    first_result = run(
        "first",
        make_page(1, 1, {"a": 1, "b": "N/A"}),
        *invalid_pages,
        make_page(2, 1, {"c": 1}),
    )
    assert first_result == {("a",), ("c",)}
    reasons = ["bad_amount", "missing_body", "invalid_json", "no_results"]
    assert read_column(1, "quarantine", "reason") == reasons

    assert run("second", make_page(1, 1, {"a": 1, "b": 2})) == {("a",), ("b",)}
    assert read_column(1, "quarantine", "reason") == []
    assert read_column(1, "details", "service") == ["a", "b"]
    assert read_column(2, "details", "service") == ["c"]


def test_appends_new_fetches_without_rewriting_existing_files(spark, tmp_path, output):
    def run(fetch_id):
        pages = [make_page(fetch_id, 1, {"a": 1, "b": "N/A"})]
        data_dir = write_tables(tmp_path / str(fetch_id), cost_pages=pages)
        return collect_tuples(
            reports.account_reports_from_pages(spark, data_dir, output=output),
            "fetch_id",
        )

    run(1)
    files_before = set(Path(output).rglob("*.parquet"))
    assert run(2) == {(2,)}
    assert (
        files_before
        < list_visible_files(output)
        == set(Path(output).rglob("*.parquet"))
    )
    for table in "details/*/account=01", "quarantine":
        rows = spark.read.parquet(f"{output}/account/{table}").collect()
        assert sorted(row.fetch_id for row in rows) == [1, 2]


def test_identical_rerun_skips_parsing_and_writing(spark, run_on, output):
    pages = [make_page(n, 1, {"a": n}, layout="organization") for n in (1, 2)]
    job, results = reports.org_reports_from_pages, []

    def triggers_parsing(*input_pages):
        plans = capture_executed_plans(
            spark, lambda: results.append(collect_tuples(run_on(job, *input_pages)))
        )
        return any("ResultsByTime" in plan for plan in plans)

    assert triggers_parsing(*pages)
    paths_before = set(Path(output).rglob("*"))
    assert not triggers_parsing(*reversed(pages), pages[0])
    assert results[0] == results[1] and set(Path(output).rglob("*")) == paths_before


def test_account_rename_updates_fetch_without_reading_other_key_ranges(
    spark, run_on, output
):
    job = reports.account_reports_from_pages
    pages = [make_page(n, 1, {"a": n}) for n in range(1, 13)]
    with session_settings(spark, {ROWS_PER_FILE_CONF: "750"}):
        run_on(job, *pages, make_listing_page(20, layout="dimension"))
        quarantine_df = spark.read.parquet(f"{output}/account/quarantine")
        assert collect_tuples(quarantine_df, "fetch_id", "reason") == {
            (20, "invalid_json")
        }

        details = spark.read.parquet(f"{output}/account/details").filter(
            "fetch_id = 12"
        )
        target_range = f"keys_from={details.first().keys_from:019}"
        other_files = {
            f
            for f in list_visible_files(f"{output}/account/details")
            if target_range not in f.parts
        }
        with unreadable(other_files):
            renamed_df = run_on(
                job,
                pages[-1],
                make_listing_page(20, ("01", "Shop"), layout="dimension"),
            )
    assert collect_tuples(renamed_df, "fetch_id", "account_name") == {(12, "Shop")}
    assert other_files < list_visible_files(output)
    details = spark.read.parquet(f"{output}/account/details").collect()
    assert sorted(row.fetch_id for row in details) == list(range(1, 13))
    assert spark.read.parquet(f"{output}/account/quarantine").isEmpty()


def test_dashboard_tables_are_consistent_after_interrupt_and_rerun(
    spark, run_on, output, monkeypatch
):
    def move_or_interrupt(source, target):
        if next(move_counter) == 14:
            raise KeyboardInterrupt
        original_move(source, target)

    def read_sorted_rows(name, *columns):
        return sorted(
            spark.read.parquet(f"{output}/{layout}/{name}").select(*columns).collect()
        )

    job = reports.dashboard_reports_from_pages
    layout = "service_account"
    unchanged_pages = [
        make_listing_page(2, ("A", "Old")),
        *[make_page(n, 1, {"s/A": n}, layout=layout) for n in (1, 5)],
    ]
    run_on(
        job,
        *unchanged_pages,
        make_page(3, 1, {"s/A": 3}, layout=layout),
        make_listing_page(6),
    )
    assert read_sorted_rows("quarantine", "fetch_id", "reason") == [(6, "invalid_json")]

    rerun_pages = [
        *unchanged_pages,
        make_page(3, 1, {"s/A": "N/A"}, layout=layout),
        make_listing_page(6, ("A", "New")),
    ]
    move_counter = count()
    original_move = Location.move_to
    monkeypatch.setattr(Location, "move_to", move_or_interrupt)
    with pytest.raises(KeyboardInterrupt):
        run_on(job, *rerun_pages)
    assert collect_tuples(run_on(job, *rerun_pages), "fetch_id", "account_name") == {
        (1, "Old"),
        (5, "New"),
    }
    assert read_sorted_rows("quarantine", "fetch_id", "reason") == [(3, "bad_amount")]
    table_names = {path.name for path in Path(output, layout).glob("[a-z]*")} - {
        "fetches",
        "quarantine",
    }
    assert len(table_names) == 8
    for name in table_names:
        rows = read_sorted_rows(name, "fetch_id")
        assert rows and rows == [(1,)] * (len(rows) // 2) + [(5,)] * (
            len(rows) // 2
        ), name


def test_account_rename_rewrites_one_account_directory_file(spark, run_on, output):
    job = upkeep.account_directory_load
    accounts = [(str(n), "old") for n in range(200)]
    with session_settings(spark, {ROWS_PER_FILE_CONF: "20"}):
        run_on(job, make_listing_page(5, *accounts))
        files_before = list_visible_files(output)
        directory_df = run_on(
            job, make_listing_page(6, ("7", "new")), make_listing_page(4, *accounts)
        )
    assert (
        len(files_before) > 10 and len(files_before - list_visible_files(output)) == 1
    )
    assert collect_tuples(directory_df, "account_id", "account_name") == {
        *accounts,
        ("7", "new"),
    } - {accounts[7]}


def test_valid_pages_exceeding_parser_limits_get_distinct_quarantine_reason(
    spark, run_on, output
):
    def make_page_with_field(fetch_id, key, value):
        base_page = make_page(fetch_id, 1, {"a/A": 1}, layout="service_account")
        return {**base_page, "body": f'{{"{key}":{value},{base_page["body"][1:]}'}

    pages = [
        make_page_with_field(1, "k" * 50_000, "[" * 990 + "]" * 990),
        make_page_with_field(2, "k" * 50_001, "0"),
        make_page_with_field(3, "k", "[" * 1000 + "]" * 1000),
        make_page_with_field(4, "k", "[" * 1000 + "]" * 999),
    ]
    assert collect_tuples(
        run_on(reports.dashboard_rows_from_pages, *pages), "fetch_id"
    ) == {(1,)}
    quarantine_df = spark.read.parquet(f"{output}/service_account/quarantine")
    reasons = {2: "beyond_parser_limits", 3: "beyond_parser_limits", 4: "invalid_json"}
    assert dict(collect_tuples(quarantine_df, "fetch_id", "reason")) == reasons


def test_builds_summary_and_breakdown_per_organization_fetch(spark, tables, output):
    pages = [
        make_page(1, 1, {"a": 1, "b": 5}, layout="organization"),
        make_page(1, 300, {"a": -3}, month="2025-02", layout="organization"),
        make_page(2, 1, {"a": 9}, month="2024-07", layout="organization"),
    ]
    reports.org_reports_from_pages(spark, tables(cost_pages=pages), output=output)
    summary_df = spark.read.parquet(f"{output}/organization/service_summary").filter(
        "fetch_id = 1"
    )
    expected_ranking = {(1, "b", 0), (2, "a", 3), (3, "TOTAL", 3)}
    assert collect_tuples(summary_df, "rank", "service", "refund") == expected_ranking
    breakdown = spark.read.parquet(f"{output}/organization/monthly_breakdown").collect()
    assert {(row.fetch_id, row.service): row.costs for row in breakdown} == {
        (1, "a"): {"2025-01": 1, "2025-02": -3},
        (1, "b"): {"2025-01": 5},
        (2, "a"): {"2024-07": 9},
    }


def test_builds_dashboard_per_fetch_with_account_names_from_next_payer_listing(
    spark, tables, output
):
    def read_dashboard_table(name):
        return spark.read.parquet(f"{output}/service_account/{name}").filter(
            "fetch_id = 2"
        )

    layout = "service_account"
    pages = [
        make_listing_page(1, ("A", "too early")),
        make_page(2, 1, {"s/B": 700.5, "s/A": 700.4}, layout=layout),
        make_page(2, 2, {"t/A": 0.1, "t/C": -0.9}, month="2025-02", layout=layout),
        {**make_listing_page(3, ("A", "another payer's")), "account_id": "02"},
        make_listing_page(
            4, ("A", "old"), ("A", "Shop"), ("B", ""), ("C", "old"), ("C", None)
        ),
        make_page(5, 1, {"s/A": -5.9}, month="2024-11", layout=layout),
        make_listing_page(6),
        make_listing_page(7, ("A", "too late")),
    ]
    charts_df = reports.dashboard_reports_from_pages(
        spark, tables(cost_pages=pages), output=output
    )
    select_exprs = [
        "fetch_id",
        "account_name",
        "rank",
        "double(cost)",
        "month_label",
        "bar_label",
    ]
    assert collect_tuples(charts_df.selectExpr(*select_exprs)) == {
        (2, "Shop", 1, 700.4, "Jan 2025", "$1,400"),
        (2, "", 2, 700.5, "Jan 2025", "$1,400"),
        (2, "C", 3, 0, "Jan 2025", "$1,400"),
        (2, "Shop", 1, 0.1, "Feb 2025", "$0"),
        (2, "", 2, 0, "Feb 2025", "$0"),
        (2, "C", 3, -0.9, "Feb 2025", "$0"),
        (5, "A", 1, -5.9, "Nov 2024", "$-5"),
    }
    labelled_df = (
        read_dashboard_table("overall_chart")
        .filter("above_5")
        .selectExpr("double(bottom)", "label")
    )
    assert collect_tuples(labelled_df) == {(0, "$700"), (700.4, "$700")}
    summary_values = [
        value
        for _, value in sorted(
            collect_tuples(read_dashboard_table("summary"), "position", "value")
        )
    ]
    assert summary_values == ["$1,400.10", "$700.05", "3", "2"]
    assert collect_tuples(read_dashboard_table("top_services"), "rank", "category") == {
        (1, "s"),
        (2, "t"),
    }
    account_chart_df = read_dashboard_table("account_chart").filter("account_id = 'B'")
    assert collect_tuples(account_chart_df, "month_label", "label", "bar_label") == {
        ("Jan 2025", "$700", "$700")
    }
    assert {
        len(row.costs) for row in read_dashboard_table("monthly_by_account").collect()
    } == {2}


def test_reconciles_only_latest_fetches_per_period(spark, tables):
    org_layout = {"layout": "organization"}
    service_account_layout = {"layout": "service_account"}
    pages = [
        make_page(1, 1, {"dropped": 1}, **org_layout),
        make_page(1, 2, {"alone": 2}, month="2024-12", **org_layout),
        make_page(3, 1, {"close": 3.009, "cent": 1.01, "two/keys": 9}, **org_layout),
        make_page(5, 1, {"unusable": "N/A"}, **org_layout),
        *[
            make_page(
                2,
                1,
                {"close/A": 1, "close/B": 2, "cent/A": 1, "extra/A": 4, "x": 9},
                **service_account_layout,
            )
        ]
        * 2,
    ]
    result_df = reports.billing_fetch_reconciliation(spark, tables(cost_pages=pages))
    select_exprs = [
        "organization_fetch_id",
        "accounts_fetch_id",
        "double(difference)",
        "status",
    ]
    assert collect_tuples(result_df.selectExpr("service", *select_exprs)) == {
        ("alone", 1, None, 2, "unpaired"),
        ("close", 3, 2, 0.009, "agrees"),
        ("cent", 3, 2, 0.01, "differs"),
        ("extra", 3, 2, -4, "differs"),
    }


def test_parses_page_with_duplicate_json_key(spark, tables):
    duplicate_key_page = {
        **make_page(1, 1, {}),
        "body": '{"Accounts":[],"Accounts":[{"Id":"1"}]}',
    }
    audit_df = upkeep.page_chain_audit(spark, tables(cost_pages=[duplicate_key_page]))
    assert collect_tuples(audit_df, "entries", "complete") == {(1, True)}
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys", None) is None


def test_fetch_stays_pending_until_complete_then_overwrites_only_its_months(
    spark, tmp_path, output
):
    def run(name, *pages):
        data_dir = write_tables(tmp_path / name, cost_pages=list(pages))
        costs_df = upkeep.scheduled_cost_refresh(spark, data_dir, output=output)
        pending_df = upkeep.read_pending_pages(TableStore(spark, output))
        return collect_tuples(costs_df, "service", "fetch_id"), collect_tuples(
            pending_df, "fetch_id", "reason"
        )

    initial_pages = make_page(2, 1, {"old": 1}), make_page(
        3, 1, {"kept": 1}, month="2024-12"
    )
    assert run("first", *initial_pages, make_page(5, 1, {"new": 1}, more=True)) == (
        {("old", 2), ("kept", 3)},
        {(5, "open_ended")},
    )
    expected = {("new", 5), ("newer", 5), ("kept", 3)}, set()
    late_page = make_page(1, 1, {"late": 1}, month="2024-12")
    assert run("second", make_page(5, 2, {"newer": 1}), late_page) == expected
    assert (
        run("first again", *initial_pages, make_page(5, 1, {"new": 1}, more=True))
        == expected
    )
