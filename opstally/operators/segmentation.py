"""Peer groups of accounts, found by k-means on each account's mix of services.

MLlib's k-means seeds by partition and may leave a cluster empty. Here seeds are drawn by
hashing account ids and sums are taken as integers, so that the same ledger gives the same
segments on any cluster, and an empty segment is seeded again. Mixes and centres are both tables
with a row per service, so there may be any number of services.
"""

from __future__ import annotations

import itertools

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    desc,
    expr,
    lit,
    when,
    xxhash64,
)

from opstally.operators.joins import skew_join
from opstally.runtime import materialize

_SEEDS_PER_SEGMENT = 5
_DISTANCE_EPSILON = 1e-14
# Terms are rounded to this many units before they are added, which makes sums exact.
_FIXED_POINT_SCALE = "1e18D"


def segment_accounts(
    lines: DataFrame, segments: int = 5, tolerance: float = 0.02
) -> DataFrame:
    """Give each account with charges a ``segment`` and its ``distance`` from the segment's mean.

    It starts from many small groups and merges them, so that one odd seed cannot waste a
    segment. It stops when at most ``tolerance`` of the accounts lie nearer to another mean. That
    always comes, since every move lowers the sum of squared distances.
    """
    shares = _compute_service_shares(lines)
    members = _initialize_clusters(shares, segments)
    just_seeded = False
    while True:
        measured = _compute_distances(shares, *_renumber_segments(members))
        moves = measured.groupBy("segment", "nearest").count().collect()
        moved = sum(count for segment, nearest, count in moves if segment != nearest)
        if moved > (0 if just_seeded else tolerance) * sum(
            count for *_, count in moves
        ):
            members = measured.selectExpr("account_id", "nearest AS segment")
            just_seeded = False
            continue
        occupied = len({row.segment for row in moves})
        farthest = measured.filter("own > 0").orderBy(desc("own"), "account_id")
        if occupied >= segments or (outlier := farthest.first()) is None:
            return measured.selectExpr(
                "account_id", "charges", "segment", "sqrt(own) AS distance"
            )
        segment = when(col("account_id") == outlier.account_id, occupied)
        members = measured.select(
            "account_id", coalesce(segment, "segment").alias("segment")
        )
        just_seeded = True


def _compute_service_shares(lines: DataFrame) -> DataFrame:
    """Each account's ``charges``, and the ``share`` of every service that it uses."""
    costs = (
        lines.filter("amortized_cost > 0")
        .groupBy("account_id", "service")
        .agg(F.sum("amortized_cost").alias("cost"))
        .withColumn("charges", F.sum("cost").over(Window.partitionBy("account_id")))
    )
    share = "double(cost) / double(charges) AS share"
    return materialize(
        costs.selectExpr("account_id", "charges", "service", share), "service-mixes"
    )


def _initialize_clusters(shares: DataFrame, segments: int) -> DataFrame:
    """Gather the accounts around many seeds, and merge those groups by Ward's method."""
    accounts = shares.select("account_id").distinct()
    drawn = accounts.orderBy(xxhash64("account_id"), "account_id")
    seeds = [row.account_id for row in drawn.take(segments * _SEEDS_PER_SEGMENT)]
    place = array_position(lit(seeds).cast("array<string>"), col("account_id")) - 1
    seeded = accounts.withColumn("segment", place.cast("int")).filter("segment >= 0")
    gathered = _compute_distances(shares, seeded, [1] * len(seeds))
    members, sizes = _renumber_segments(
        gathered.selectExpr("account_id", "nearest AS segment")
    )

    products = np.zeros((len(sizes), len(sizes)))
    pairs = (
        _compute_centroids(shares, members, sizes)
        .selectExpr("centre", "posexplode(centre) AS (a, one)")
        .filter("one > 0")
        .selectExpr("a", "one", "posexplode(centre) AS (b, other)")
    )
    for a, b, product in (
        pairs.groupBy("a", "b").agg(expr(_exact_sum("one * other"))).collect()
    ):
        products[a, b] = product
    merged = lit(_merge_clusters(products, sizes, segments)).cast("array<int>")
    return members.withColumn("segment", merged[col("segment")])


def _merge_clusters(products: np.ndarray, sizes: list[int], count: int) -> list[int]:
    """Each group's segment, after merging again and again the two that add the least spread."""
    groups = list(np.diag(sizes))

    def added_spread(pair: tuple[int, int]) -> float:
        a, b = (groups[at] for at in pair)
        between = a / a.sum() - b / b.sum()
        return between @ products @ between / (1 / a.sum() + 1 / b.sum())

    while len(groups) > count:
        a, b = min(itertools.combinations(range(len(groups)), 2), key=added_spread)
        groups[a] = groups[a] + groups.pop(b)
    return [int(np.argmax(membership)) for membership in zip(*groups)]


def _renumber_segments(members: DataFrame) -> tuple[DataFrame, list[int]]:
    """The members with their segments numbered without gaps, and the size of each."""
    sizes = dict(members.groupBy("segment").count().collect())
    number = array_position(lit(sorted(sizes)).cast("array<int>"), col("segment")) - 1
    return members.withColumn("segment", number.cast("int")), [
        sizes[at] for at in sorted(sizes)
    ]


def _exact_sum(term: str) -> str:
    return f"double(sum(CAST(bigint(rint(({term}) * {_FIXED_POINT_SCALE})) AS decimal(28,0)))) / {_FIXED_POINT_SCALE}"


def _double_array_sql(values: list[str]) -> str:
    return f"CAST(array({', '.join(values)}) AS array<double>)"


def _compute_centroids(
    shares: DataFrame, members: DataFrame, sizes: list[int]
) -> DataFrame:
    """Per service, ``centre``: its mean share in each segment."""
    means = [f"coalesce(sums[{at}] / {size}, 0)" for at, size in enumerate(sizes)]
    return (
        shares.join(members, "account_id")
        .groupBy("service", "segment")
        .agg(expr(f"{_exact_sum('share')} AS total"))
        .groupBy("service")
        .agg(expr("map_from_entries(collect_list((segment, total))) AS sums"))
        .selectExpr("service", f"{_double_array_sql(means)} AS centre")
    )


def _compute_distances(
    shares: DataFrame, members: DataFrame, sizes: list[int]
) -> DataFrame:
    """Every account's ``segment``, squared distance to its ``own`` centre and ``nearest`` one.

    Only the services that an account uses are visited; the others are in a centre's norm.
    """
    centres = materialize(_compute_centroids(shares, members, sizes), "centres")
    numbers = range(len(sizes))
    norms = _double_array_sql(
        [_exact_sum(f"centre[{at}] * centre[{at}]") for at in numbers]
    )
    used = _double_array_sql(
        [_exact_sum(f"share * (share - 2 * centre[{at}])") for at in numbers]
    )
    measured = (
        skew_join(shares, centres, ["service"], spread=["account_id"])
        .withColumn("centre", expr(f"coalesce(centre, array_repeat(0D, {len(sizes)}))"))
        .groupBy("account_id", "charges")
        .agg(expr(f"{used} AS used"))
        .withColumn("norms", centres.selectExpr(norms).scalar())
        .join(members, "account_id", "left")
        .selectExpr(
            "*",
            f"zip_with(used, norms, (a, b) -> if(a + b < {_DISTANCE_EPSILON}, 0, a + b)) AS d",
        )
        .selectExpr(
            "account_id",
            "charges",
            "segment",
            "d[segment] AS own",
            "int(array_position(d, array_min(d))) - 1 AS nearest",
        )
    )
    return materialize(measured, "distances")
