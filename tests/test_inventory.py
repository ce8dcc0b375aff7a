"""Test inventory lookup options and graph jobs on edge-case topologies."""

import random

import pytest

from opstally.operators import stack_order
from opstally.plans.inventory import resources, stacks
from opstally.runtime import ROWS_PER_TASK_CONF
from opstally.sources.tables import read_table
from tests.support import (
    assert_matches_sql,
    capture_executed_plans,
    session_settings,
    collect_tuples,
)


def make_stack(stack_id, takes, gives):
    return {
        "stack_id": stack_id,
        "account_id": "1",
        "region_name": "north",
        "stack_name": f"stack-{stack_id}",
        "parameters": [{"parameter_value": str(value)} for value in takes],
        "outputs": [{"output_value": str(value)} for value in gives],
    }


@pytest.mark.parametrize(
    "job, options, condition",
    [
        (resources.running_project_instances, {"project": "a"}, "project = 'a'"),
        (resources.domain_https_listeners, {"domain": "B"}, "domain = 'B'"),
        (stacks.stack_output_listing, {"stack_name": "a"}, "stack_name = 'a'"),
        (
            stacks.stack_output_listing,
            {"output_key": "websgid"},
            "output_key = 'websgid'",
        ),
        (
            stacks.required_stack_outputs,
            {"keys": ["WebSGId", "WebSGId"], "stack_name": "b"},
            "output_key = 'WebSGId' AND stack_name = 'b'",
        ),
    ],
)
def test_options_filter_lookup_results(spark, awkward_dir, job, options, condition):
    expected = collect_tuples(job(spark, awkward_dir).filter(condition))
    assert expected and collect_tuples(job(spark, awkward_dir, **options)) == expected


def test_unknown_domain_returns_status_row(spark, awkward_dir):
    listeners_df = resources.domain_https_listeners(
        spark, awkward_dir, domain="nowhere"
    )
    assert collect_tuples(listeners_df) == {
        (None, None, "nowhere", None, None, "unknown_domain")
    }


def test_key_and_value_must_be_in_the_same_tag(spark, tables):
    tags = [
        {"tag_key": "Team", "tag_value": "a"},
        {"tag_key": "Tier", "tag_value": "b"},
    ]
    data_dir = tables(stack_inventory=[{**make_stack(1, [], []), "tags": tags}])
    assert stacks.stacks_by_tag(spark, data_dir, key="Team", value="a").count() == 1
    assert stacks.stacks_by_tag(spark, data_dir, key="Team", value="b").count() == 0


@pytest.mark.parametrize("most_listed", [0, 3])
def test_dependency_counts_are_exact_for_values_with_many_producers(
    spark, tables, most_listed
):
    rng = random.Random(11)
    rows = [
        make_stack(
            n,
            takes=[n // 6 - rng.choice([0, 1, 2, 2, 3]), f"own{rng.randrange(n + 1)}"],
            gives=[n // 6, n // 6 + rng.randint(0, 1), f"own{n}"][rng.randint(0, 2) :],
        )
        for n in range(60)
    ]
    data_dir = tables(stack_inventory=rows)
    waves_df = stack_order.compute_deploy_waves(
        read_table(spark, data_dir, "stack_inventory"), most_listed
    )
    assert_matches_sql(stacks.stack_deploy_waves, waves_df.toArrow(), data_dir)


def test_deploy_waves_handle_deep_chains_and_high_fan_out(spark, tables):
    rows = [make_stack(n, [n - 1], [n, "shared"]) for n in range(3000)]
    rows += [make_stack(n, ["shared"], []) for n in range(3000, 6000)]
    waves_df = stacks.stack_deploy_waves(spark, tables(stack_inventory=rows))
    assert collect_tuples(waves_df, "dependencies", "wave") == {
        (min(n, 1), n) for n in range(3000)
    } | {(3000, 3000)}


def test_impact_handles_deep_chains_and_high_fan_out(spark, tables):
    rows = [make_stack(n, [n - 1], [n, "shared"]) for n in range(1100)]
    rows += [make_stack(n, ["shared"], []) for n in range(3000, 6000)]
    impact_df = stacks.stack_change_impact(spark, tables(stack_inventory=rows)).drop(
        "stack_name"
    )
    assert collect_tuples(impact_df.filter("stack_id IN (0, 500, 1099, 3000)")) == {
        (0, 3001, 4099, 1099, False),
        (500, 3001, 3599, 599, False),
        (1099, 3000, 3000, 1, False),
        (3000, 0, 0, 0, False),
    }


def test_disjoint_chains_in_large_account_are_sorted_in_one_pass(spark, tables):
    rows = [make_stack(n, [n - 1] * (n % 15 > 0), [n]) for n in range(600)]
    data_dir = tables(stack_inventory=rows)
    actual = set()
    with session_settings(spark, {ROWS_PER_TASK_CONF: "100"}):
        plans = capture_executed_plans(
            spark,
            lambda: actual.update(
                collect_tuples(stacks.stack_deploy_waves(spark, data_dir))
            ),
        )
    assert {(row[0], row[3]) for row in actual} == {(n, n % 15) for n in range(600)}
    # This string must match the name shown in the plan for stack_order._release_stacks.
    assert sum("_release_stacks" in plan for plan in plans) == 1


@pytest.mark.parametrize("rows_per_task", ["1000", "8"])
def test_impact_uses_shortest_paths_in_single_task_and_join_modes(
    spark, tables, rows_per_task
):
    rows = [
        make_stack(-1, ["own"], ["a", "own"]),
        make_stack(63, ["a", "c"], ["b"]),
        make_stack(64, ["a", "b"], ["c"]),
        make_stack(2**62, ["c", ""], ["d"]),
        make_stack(5, ["d"], [""]),
        {**make_stack(6, ["a"], ["d"]), "region_name": "south"},
    ]
    with session_settings(spark, {ROWS_PER_TASK_CONF: rows_per_task}):
        impact_df = stacks.stack_change_impact(spark, tables(stack_inventory=rows))
    assert collect_tuples(impact_df.drop("stack_name")) == {
        (-1, 2, 4, 3, False),
        (63, 1, 3, 3, True),
        (64, 2, 3, 2, True),
        (2**62, 1, 1, 1, False),
        (5, 0, 0, 0, False),
        (6, 0, 0, 0, False),
    }


def make_security_groups(sources, public):
    return [
        {
            "resource_id": f"g{n}",
            "kind": "security_group",
            "ingress": [{"source_group": f"g{source}"} for source in allowed_sources]
            + [{"cidr": "0.0.0.0/0"}] * (n in public),
        }
        for n, allowed_sources in enumerate(sources)
    ]


def test_exposure_traverses_long_cycle(spark, tables):
    groups = make_security_groups([[(n - 1) % 500] for n in range(500)], public={0})
    exposure_df = resources.security_group_exposure(
        spark, tables(resource_inventory=groups)
    )
    assert collect_tuples(exposure_df) == {(f"g{n}", True, n, "g0") for n in range(500)}


def test_exposure_finds_shortest_paths_despite_suboptimal_shortcuts(spark, tables):
    rng = random.Random(8)
    sources = [
        [n + 1] + [n + rng.randint(-3, 4)] * (rng.random() < 0.15) for n in range(100)
    ]
    data_dir = tables(resource_inventory=make_security_groups(sources, public={98, 99}))
    job = resources.security_group_exposure
    exposure = job(spark, data_dir).toArrow()
    assert 60 < max(exposure["hops"].to_pylist()) < 98
    assert_matches_sql(job, exposure, data_dir)
