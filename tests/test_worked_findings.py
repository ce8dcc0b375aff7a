"""Test cost drivers, least-privilege rules, latency and KPI sheets against hand-computed results."""

import json
import random
from datetime import date, timedelta
from decimal import Decimal
from fractions import Fraction

from opstally.functions import money
from opstally.plans.broker import delivery
from opstally.plans.costs import dashboard, insights, summaries
from opstally.plans.edge import traffic
from tests.support import (
    assert_matches_sql,
    timestamp_at,
    make_billing_line,
    collect_records,
    collect_tuples,
)


def test_cost_drivers_sum_to_total_change(spark, tables):
    def make_usage_line(day, service, cost, quantity):
        return make_billing_line(
            "01", day, service, cost, usage_quantity=Decimal(quantity)
        )

    lines = [
        make_usage_line("2024-11-01", "compute", 10, 3),
        make_usage_line("2024-12-01", "compute", 15, 4),
        make_billing_line("01", "2024-12-02", "compute", -2),
        make_usage_line("2024-11-01", "old", 7, 1),
        make_usage_line("2024-12-01", "old", 1, 0),
        make_usage_line("2024-12-01", "new", 4, 2),
    ]
    volume_effect = Decimal("3.3333333333")
    assert collect_tuples(
        insights.cost_change_drivers(spark, tables(cost_ledger=lines))
    ) == {
        ("01", "2024-12", 1, volume_effect, 5 - volume_effect, 4, -7, -1),
        ("01", "2025-01", -18, 0, 0, 0, -19, 1),
    }


def test_prorate_is_exact_when_product_exceeds_decimal_precision(spark):
    rng = random.Random(4)
    rows = [
        (1, 1, 2),
        (-1, 1, 2),
        (1, -3, 2),
        (0, 5, 7),
        (10**28 - 1, 10**27, 2 * 10**27),
    ]
    for _ in range(200):
        amount, total = (rng.randrange(1, 10 ** rng.randint(1, 27)) for _ in range(2))
        rows.append(
            (rng.choice([amount, -amount]), rng.randrange(-total, 9 * total), total)
        )
    amounts = [[Decimal(f"{unscaled}E-10") for unscaled in row] for row in rows]
    df = spark.createDataFrame(
        amounts, "a decimal(38,10), b decimal(38,10), c decimal(38,10)"
    )
    for (a, b, c), (actual,) in zip(
        rows, df.select(money.prorate("a", "b", "c")).collect()
    ):
        magnitude = int(Fraction(abs(a * b), c) + Fraction(1, 2))
        assert Fraction(actual) * 10**10 == (magnitude if a * b > 0 else -magnitude)


def test_ingress_rules_are_narrowed_to_observed_flows(spark, tables, output):
    base_rule = {"protocol": "tcp", "from_port": 0, "to_port": 999}
    ingress = [
        {**base_rule, "cidr": "10.0.0.0/8", "source_group": "web"},
        {**base_rule, "cidr": "0.0.0.0/0", "source_group": "unused"},
        {**base_rule, "cidr": "10.0.4.1"},
        {**base_rule, "protocol": "udp", "cidr": "10.0.4.9/30"},
        None,
    ]
    flows = [
        ("tcp", 80, "10.0.4.1", None),
        ("tcp", 443, "10.0.7.255", None),
        ("tcp", 22, "192.0.2.1", "web"),
        ("tcp", 5, "1.2.3.4", None),
        ("tcp", 5, "200.2.3.4", None),
        ("udp", 53, "10.0.4.10", None),
        ("tcp", 1000, "10.9.9.9", "web"),
    ]
    columns = "protocol", "port", "source_ip", "source_group"
    rows = [
        dict(zip(columns, flow), request_id=n, group_id="g")
        for n, flow in enumerate(flows)
    ]
    security_group = {"resource_id": "g", "kind": "security_group", "ingress": ingress}
    data = tables(edge_requests=rows + rows[:1], resource_inventory=[security_group])
    assert collect_tuples(
        traffic.least_privilege_ingress(spark, data, output=output).drop("group_id")
    ) == {
        (1, 3, "tcp", 22, 443, "10.0.4.0/22", "web"),
        (2, 2, "tcp", 5, 5, "0.0.0.0/0", None),
        (3, 0, None, None, None, None, None),
        (4, 1, "udp", 53, 53, "10.0.4.10/32", None),
        (5, 0, None, None, None, None, None),
    }
    proposed_df = spark.read.parquet(f"{output}/proposed_rules").filter("rule_no = 1")
    assert collect_tuples(proposed_df, "old_rule.cidr", "to_port") == {
        ("10.0.0.0/8", 443)
    }


def test_latency_uses_only_first_deliveries_with_valid_timestamps(spark, tables):
    def make_frame(message_id, seconds, body, destination="/queue/a"):
        return dict(
            message_id=message_id,
            ts=timestamp_at(seconds),
            destination=destination,
            body=body,
        )

    def make_body(time_of_day):
        return json.dumps({"timestamp": f"2025-05-25T{time_of_day}Z"})

    frames = [make_frame(n, n, make_body("06:00:00.000")) for n in range(1, 102)]
    frames += [make_frame(1, 9_000, make_body("00:00:00.000")), frames[0]]
    invalid_times = ["06:00:00", "24:00:00.000", "06:00:60.000", "06:00:00.000+00:00"]
    invalid_bodies = [
        *map(make_body, invalid_times),
        f"[{make_body('06:00:00.000')}]",
        '{"timestamp":5}',
        None,
    ]
    frames += [
        make_frame(200 + n, 3_600, body) for n, body in enumerate(invalid_bodies)
    ]
    duplicate_key_body = '{"timestamp":"never","timestamp":"2025-05-25T06:00:02.500Z"}'
    frames += [
        make_frame(1, 0, body, "/queue/b")
        for body in (None, duplicate_key_body, "|later in order")
    ]
    job = delivery.queue_delivery_latency
    data = tables(queue_messages=frames)
    assert collect_tuples(result_df := job(spark, data)) == {
        ("/queue/a", timestamp_at(0), 101, 101, 51_000_000, 100_000_000, 101_000_000),
        ("/queue/a", timestamp_at(3_600), 7, 0, None, None, None),
        ("/queue/b", timestamp_at(0), 1, 1, -2_500_000, -2_500_000, -2_500_000),
    }
    assert_matches_sql(job, result_df.toArrow(), data)


def test_outlier_date_adds_only_one_day_to_cost_anomalies(spark, tables):
    days = [date(2025, 1, 1) + timedelta(days=n) for n in range(60)]
    lines = [
        make_billing_line("a", day, "steady", 5)
        for day in [*days, "2125-01-01", "1925-01-01"]
    ]
    data = tables(cost_ledger=[*lines, make_billing_line("a", days[0], "once", 1)])
    scored_rows = collect_records(insights.daily_cost_anomalies(spark, data))
    assert len(scored_rows) == 2 * 60 + 2
    assert {row["usage_date"].year for row in scored_rows if row["score"] is None} == {
        1925,
        2125,
    }
    assert (
        insights.daily_cost_anomalies(spark, data, as_of="2025-01-10").count()
        == 62 + 10
    )


def test_org_chart_segments_and_kpi_sheets(spark, tables):
    lines = [
        make_billing_line("01", "2024-11-05", "compute", "1200.50"),
        make_billing_line("01", "2024-12-05", "storage", 30),
        make_billing_line("02", "2024-11-09", "storage", 50),
        make_billing_line("02", "2024-12-09", "credit", -56),
    ]
    data = tables(cost_ledger=lines)
    segments_df = summaries.org_chart_segments(spark, data).filter("cost > 0")
    assert collect_tuples(
        segments_df, "month", "category", "rank", "cost", "bottom"
    ) == {
        ("2024-11", "compute", 1, Decimal("1200.5"), 0),
        ("2024-11", "storage", 2, 50, Decimal("1200.5")),
        ("2024-12", "storage", 2, 30, 0),
    }

    def collect_kpi_values(df, key_column):
        return [
            value
            for *_, value in sorted(collect_tuples(df, key_column, "position", "value"))
        ]

    assert collect_kpi_values(summaries.report_kpi_sheets(spark, data), "scope") == [
        *("$1,230.50", "$205.08", "2"),
        *("$-6.00", "$-1.00", "2"),
        *("$1,224.50", "$204.08", "3"),
    ]
    assert collect_kpi_values(
        dashboard.account_kpi_sheets(spark, data), "account_id"
    ) == [
        *("$1,230.50", "$615.25", "2"),
        *("$-6.00", "$-3.00", "2"),
    ]
