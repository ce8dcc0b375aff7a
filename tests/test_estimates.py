"""Test sketches against exact counts, and models against holdout or synthetic data."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pytest

from opstally.operators import forecasting, segmentation, sketches
from opstally.plans.costs import insights
from opstally.plans.edge import traffic
from opstally.sources.tables import read_table
from tests.support import make_billing_line, read_rows, collect_records, collect_tuples

MAY = date(2025, 5, 1)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def group_lines_by_service_and_month(data_dir):
    groups = defaultdict(list)
    for row in read_rows(data_dir, "cost_ledger"):
        groups[row["service"], f"{row['usage_date']:%Y-%m}"].append(row)
    return groups


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    groups = group_lines_by_service_and_month(data_dir)
    for (service, _), lines in list(groups.items()):
        groups[service, "all"] += lines
    estimates = collect_records(insights.approx_billed_resources(spark, data_dir))
    assert len(estimates) == len(groups)
    for row in estimates:
        lines = groups[row["service"], row["month"]]
        assert row["line_count"] == len(lines)
        for estimate_col, id_col in (
            ("resources", "resource_id"),
            ("accounts", "account_id"),
        ):
            exact = len({line[id_col] for line in lines} - {None})
            assert abs(row[estimate_col] - exact) <= min(exact, max(2, 0.05 * exact))


def test_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    groups = group_lines_by_service_and_month(data_dir)
    estimates = collect_records(insights.approx_line_cost_quantiles(spark, data_dir))
    assert len(estimates) == len(groups)
    for row in estimates:
        costs = sorted(
            line["amortized_cost"] for line in groups[row["service"], row["month"]]
        )
        n = len(costs)
        assert (row["line_count"], row["min_cost"], row["max_cost"]) == (
            n,
            costs[0],
            costs[-1],
        )
        for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            low = max(math.floor((q - 0.005) * n), 1)
            high = min(math.ceil((q + 0.005) * n) + 1, n)
            assert costs[low - 1] <= row[name] <= costs[high - 1]


def assert_frequent(estimates, counts, support):
    total = counts.total()
    assert {row[2] for row in estimates} == {total}
    assert {row[0] for row in estimates} >= {
        key for key, n in counts.items() if n >= support * total
    }
    for value, estimate, _ in estimates:
        assert counts[value] >= support / 2 * total
        assert abs(estimate - counts[value]) <= support / 4 * total


def test_finds_frequent_paths(spark, data_dir):
    paths = [
        row["path"]
        for row in read_rows(data_dir, "edge_requests")
        if row["path"] is not None
    ]
    assert_frequent(
        collect_tuples(traffic.approx_frequent_paths(spark, data_dir)),
        Counter(paths),
        0.002,
    )


def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    value_expr = (
        "CASE WHEN id % 499 < 40 THEN id % 499 WHEN id % 1013 = 0 THEN -1 ELSE id END"
    )
    df = spark.range(0, 400_000, 1, 7).selectExpr(f"string({value_expr}) AS path")
    counts = Counter(df.toArrow()["path"].to_pylist())
    assert_frequent(
        collect_tuples(sketches.find_frequent_values(df, "path", 0.002)), counts, 0.002
    )


def test_forecast_beats_naive_baseline_without_data_leakage(spark, sample_dir):
    forecast = collect_records(insights.account_cost_forecast(spark, sample_dir))
    error = sum(
        abs(row["forecast_cost"] - float(row["actual_cost"])) for row in forecast
    )
    assert error < sum(
        abs(row["previous_cost"] - row["actual_cost"]) for row in forecast
    )

    history_df = read_table(spark, sample_dir, "cost_ledger").filter(
        f"usage_date < '{MAY}'"
    )
    history_df = history_df.repartition(3)
    backtest = collect_tuples(
        forecasting.forecast_month(history_df, MAY), "account_id", "forecast_cost"
    )
    assert backtest == {(row["account_id"], row["forecast_cost"]) for row in forecast}


def test_forecast_includes_new_and_closed_accounts(spark, tables):
    lines = [
        make_billing_line("closed", "2024-06-01", "x", 5),
        make_billing_line("new", "2025-04-30", "x", 7),
        make_billing_line("new", "2025-05-31", "x", 8),
        make_billing_line("new", "2025-06-01", "x", 99),
        make_billing_line("unborn", "2025-05-01", "x", 1),
    ]
    forecast = collect_tuples(
        insights.account_cost_forecast(spark, tables(cost_ledger=lines))
    )
    assert {row[:3] for row in forecast} == {("closed", 0, 0), ("new", 7, 8)}
    assert all(math.isfinite(row[3]) for row in forecast)


def test_accounts_are_assigned_to_nearest_centroid(spark, data_dir):
    charges = defaultdict(Counter)
    for row in read_rows(data_dir, "cost_ledger"):
        if row["amortized_cost"] > 0 and date(2024, 11, 1) <= row["usage_date"] < MAY:
            charges[row["account_id"]][row["service"]] += row["amortized_cost"]
    actual = collect_records(insights.account_spend_segments(spark, data_dir))
    assert {row["account_id"]: row["charges"] for row in actual} == {
        account: costs.total() for account, costs in charges.items()
    }
    services = sorted(set().union(*charges.values()))
    spend_shares = np.array(
        [
            [charges[row["account_id"]][name] / row["charges"] for name in services]
            for row in actual
        ],
        dtype=float,
    )
    segments = np.array([row["segment"] for row in actual])
    assert set(segments) == set(range(5))
    centroids = np.array(
        [spend_shares[segments == segment].mean(axis=0) for segment in range(5)]
    )
    distances = np.linalg.norm(spend_shares[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(actual)), segments]
    assert [row["distance"] for row in actual] == pytest.approx(
        assigned_distances, abs=1e-7
    )
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-12) >= 0.95


def test_segments_do_not_depend_on_partitioning(spark, sample_dir):
    ledger_df = read_table(spark, sample_dir, "cost_ledger")
    expected = collect_tuples(segmentation.segment_accounts(ledger_df))
    assert (
        collect_tuples(segmentation.segment_accounts(ledger_df.repartition(7)))
        == expected
    )


def test_recovers_synthetic_clusters_despite_outlier(spark, tables):
    rng = random.Random(4)
    lines = [make_billing_line("odd", "2025-01-01", "rare", 1)]
    for account in range(200):
        lines.append(
            make_billing_line(
                f"{account}", "2025-01-01", f"main{account % 5}", rng.randint(70, 90)
            )
        )
        lines.append(
            make_billing_line(f"{account}", "2025-01-01", "common", rng.randint(10, 30))
        )
    segments_df = insights.account_spend_segments(spark, tables(cost_ledger=lines))
    pairs = collect_tuples(
        segments_df.filter("account_id != 'odd'").selectExpr(
            "account_id % 5", "segment"
        )
    )
    assert sorted(segment for _, segment in pairs) == [0, 1, 2, 3, 4]


def test_identical_spend_distributions_share_a_segment(spark, tables):
    lines = [
        make_billing_line(f"{n}", "2025-01-01", name, n)
        for n in range(1, 9)
        for name in "abc"[: 1 + n % 3]
    ]
    actual = collect_tuples(
        insights.account_spend_segments(spark, tables(cost_ledger=lines))
    )
    assert len({(int(account) % 3, segment) for account, _, segment, _ in actual}) == 3
    assert {segment for _, _, segment, _ in actual} == {0, 1, 2}


def test_flags_injected_anomalies_but_not_trend_or_seasonality(spark, tables):
    rng = random.Random(2)
    days = [date(2025, 1, 1) + timedelta(days=n) for n in range(120)]
    baseline = {
        day: 100 + 2 * n - 60 * (day.weekday() > 4) + rng.randint(-4, 4)
        for n, day in enumerate(days)
    }
    spike_day, outage_day = days[40], days[77]
    lines = [
        make_billing_line("a", day, "steady", cost)
        for day, cost in baseline.items()
        if day != outage_day
    ]
    lines += [
        make_billing_line("b", spike_day, "steady", 50),
        make_billing_line("a", spike_day, "young", 1000),
    ]
    lines += [make_billing_line("a", day, "flat", 3) for day in days]
    scored = collect_records(
        insights.daily_cost_anomalies(spark, tables(cost_ledger=lines))
    )
    anomalies = {
        (row["service"], row["usage_date"]) for row in scored if row["is_anomaly"]
    }
    assert anomalies == {("steady", spike_day), ("steady", outage_day)}
    steady_rows = [row for row in scored if row["service"] == "steady"]
    assert all(
        abs(row["expected_cost"] - baseline[row["usage_date"]]) < 10
        for row in steady_rows
    )


def test_stopped_spend_and_level_shifts_are_flagged_and_grouped_into_incidents(
    spark, tables
):
    rng = random.Random(3)
    days = [date(2025, 1, 1) + timedelta(days=n) for n in range(120)]
    lines = [make_billing_line("a", day, "stopped", 100) for day in days[:100]]
    lines += [
        make_billing_line("a", day, "risen", 100 + rng.randint(-3, 3)) for day in days
    ]
    lines += [make_billing_line("b", day, "risen", 900) for day in days[100:]]
    lines += [make_billing_line("b", days[60], "stopped", -130)]
    input_dir = tables(cost_ledger=lines, metered_costs=lines)
    anomalies_df = insights.daily_cost_anomalies(spark, input_dir).filter("is_anomaly")
    assert collect_tuples(anomalies_df, "service", "usage_date") == {
        ("stopped", days[60])
    } | {(service, day) for service in ("stopped", "risen") for day in days[100:]}
    incidents_df = insights.metered_cost_incidents(spark, input_dir)
    actual = {
        (row.kind, row.first_day, row.days): row.excess_cost
        for row in incidents_df.collect()
    }
    assert actual == {
        ("credit", days[60], 1): -130,
        ("stop", days[100], 20): -2_000,
        ("rise", days[100], 20): pytest.approx(18_000, rel=0.01),
    }


def test_quantiles_preserve_decimals_beyond_double_precision(spark, tables):
    exact = Decimal("12345678.1234567891")
    step = Decimal("1e-10")
    costs = {
        "equal": [1, 99_999_999] + [exact] * 500,
        "close": [exact] * 60 + [exact + step] * 35 + [exact + 2 * step] * 5,
        "credits": [-exact - step] * 60
        + [-exact] * 35
        + [Decimal("99999.1234567891")] * 5,
    }
    lines = [
        make_billing_line("a", "2025-01-01", name, cost)
        for name in costs
        for cost in costs[name]
    ]
    quantiles_df = insights.approx_line_cost_quantiles(spark, tables(cost_ledger=lines))
    assert collect_tuples(quantiles_df, "service", "p50", "p90", "p99") == {
        ("equal", exact, exact, exact),
        ("close", exact, exact + step, exact + 2 * step),
        ("credits", -exact - step, -exact, Decimal("99999.1234567891")),
    }


def test_segmentation_handles_high_service_cardinality(spark):
    ledger_df = spark.range(300_000).selectExpr(
        "string(id % 10) AS account_id",
        "string(id DIV 2) AS service",
        "1BD AS amortized_cost",
    )
    actual = collect_tuples(
        segmentation.segment_accounts(ledger_df).selectExpr(
            "account_id DIV 2", "segment"
        )
    )
    assert sorted(segment for _, segment in actual) == [0, 1, 2, 3, 4]
