"""Tests that joins, ranks and running totals stay correct and balanced under key skew."""

import itertools
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, count_distinct, desc, lit, spark_partition_id

from opstally.operators.fetches import find_next_listings
from opstally.operators.joins import skew_join
from opstally.operators.ordering import (
    SLICE_COLUMN,
    with_range_slice,
    with_running_totals,
)
from tests.support import collect_tuples

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def facts(spark):
    key_expr = "CASE WHEN id < 1000 THEN 'hot' WHEN id < 2000 THEN NULL ELSE string(id) END AS key"
    return spark.range(2100).selectExpr("id", key_expr)


@pytest.fixture
def dimension(spark):
    return spark.sql(
        "FROM VALUES ('hot', 1), ('hot', 2), ('2001', 3), (NULL, 4) AS t(key, value)"
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_skew_join_matches_plain_join(facts, dimension, how):
    joined_df = skew_join(facts, dimension, ["key"], spread=["id"], how=how)
    assert Counter(joined_df.collect()) == Counter(
        facts.join(dimension, "key", how).collect()
    )


def test_skew_join_distributes_hot_and_null_keys_across_partitions(facts, dimension):
    joined_df = skew_join(facts, dimension, ["key"], spread=["id"])
    row_counts = collect_tuples(
        joined_df.groupBy("key", spark_partition_id()).agg(count_distinct("id"))
    )
    assert max(count for _, _, count in row_counts) < 450


def test_range_slices_split_hot_key_evenly(facts):
    row_counts = collect_tuples(
        with_range_slice(facts, ["key", "id"]).groupBy(SLICE_COLUMN).count()
    )
    assert len(row_counts) == 4 and max(count for _, count in row_counts) < 750


def test_running_totals_carry_across_slices(spark):
    rng = random.Random(3)
    groups = ["hot"] * 5 + ["a", "z", None, None]
    rows = [
        (rng.choice(groups), position, rng.randint(-9, 9)) for position in range(300)
    ]
    df = spark.createDataFrame(
        rng.sample(rows, len(rows)), "name string, place int, amount int"
    )
    totals = {"so_far": col("amount"), "number": lit(1)}

    expected = set()
    for group in set(groups):
        group_rows = [row for row in reversed(rows) if row[0] == group]
        running_sums = itertools.accumulate(amount for _, _, amount in group_rows)
        expected |= {
            (*row, total, n)
            for n, (row, total) in enumerate(zip(group_rows, running_sums), 1)
        }
    assert (
        collect_tuples(with_running_totals(df, ["name"], [desc("place")], totals))
        == expected
    )


def test_finds_next_listing_across_slices_for_skewed_payer(spark):
    rng = random.Random(5)
    payers = ["hot"] * 6 + ["a", None]
    layouts = ["service_account"] * 8 + ["account_list", "other"]
    rows = [
        (fetch_id, rng.choice(layouts), rng.choice(payers)) for fetch_id in range(400)
    ]
    rows += [
        (500, "account_list", "a"),
        (500, "service_account", "a"),
        (501, "account_list", "a"),
    ]
    pages_df = spark.createDataFrame(
        rows * 2, "fetch_id long, layout string, account_id string"
    )

    listings = [
        (fetch_id, payer)
        for fetch_id, layout, payer in rows
        if layout == "account_list"
    ]
    expected = []
    for fetch_id, layout, payer in rows:
        later_ids = [
            listing_id
            for listing_id, listing_payer in listings
            if listing_payer == payer and listing_id > fetch_id
        ]
        if layout == "service_account" and later_ids:
            expected.append((fetch_id, min(later_ids)))
    assert sorted(map(tuple, find_next_listings(pages_df).collect())) == expected
