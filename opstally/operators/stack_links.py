"""The graph of stacks that take each other's outputs as parameters.

One value that many stacks give and many take would make the number of pairs of stacks quadratic.
So the graph is kept as links between a stack and a value, which it ``gives``, ``takes`` or both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, ceil, coalesce, col, count, count_if, lit

from opstally.operators.components import find_connected_components
from opstally.operators.joins import skew_join
from opstally.runtime import materialize, rows_per_task

LOCATION_KEYS = ["account_id", "region_name"]
VALUE_KEYS = [*LOCATION_KEYS, "value"]
SUBGRAPH_KEYS = [*LOCATION_KEYS, "part", "oversized"]


def build_links(stacks: DataFrame) -> DataFrame:
    """The links to values that are both given and taken, with each value's number of ``givers``."""
    values = stacks.selectExpr(
        *LOCATION_KEYS,
        "stack_id",
        "coalesce(filter(outputs.output_value, value -> value != ''), array()) AS given",
        "coalesce(filter(parameters.parameter_value, value -> value != ''), array()) AS taken",
    )
    links = values.selectExpr(
        *LOCATION_KEYS,
        "stack_id",
        """stack(3, array_except(given, taken), true, false,
                    array_except(taken, given), false, true,
                    array_intersect(given, taken), true, true) AS (values, gives, takes)""",
    ).selectExpr(
        *LOCATION_KEYS, "stack_id", "explode(values) AS value", "gives", "takes"
    )
    shared = (
        links.groupBy(VALUE_KEYS)
        .agg(count_if("gives").alias("givers"), bool_or("takes").alias("is_taken"))
        .filter("givers > 0 AND is_taken")
    )
    return skew_join(
        links, shared.drop("is_taken"), VALUE_KEYS, spread=["stack_id"], how="inner"
    )


def partition_links(links: DataFrame) -> DataFrame:
    """Add ``part`` and ``oversized``. No chain of links leaves the part in which it begins.

    An account and region that fits into a task is one part. A larger one is taken apart into its
    connected components, which are bundled to about a task's size. A single component beyond that
    size is a part of its own, and the only kind that is oversized.
    """
    limit = rows_per_task(links.sparkSession)
    sizes = links.groupBy(LOCATION_KEYS).agg(ceil(count("*") / limit).alias("bundles"))
    crowded = materialize(sizes.filter("bundles > 1"), "crowded-places")
    whole = {"part": lit(0).cast("bigint"), "oversized": lit(False)}
    if crowded.isEmpty():
        return links.withColumns(whole)

    placed = skew_join(links, crowded, LOCATION_KEYS, spread=["stack_id"])
    rooted = materialize(
        _with_component(placed.filter("bundles IS NOT NULL")), "stack-components"
    )
    giants = rooted.groupBy("root").count().filter(col("count") > limit)
    split = skew_join(rooted, giants, ["root"], spread=["stack_id"]).selectExpr(
        *links.columns,
        "if(count IS NULL, pmod(xxhash64(root), bundles), root) AS part",
        "count IS NOT NULL AS oversized",
    )
    small = placed.filter("bundles IS NULL").drop("bundles").withColumns(whole)
    return materialize(small.unionByName(split), "stack-parts")


def _with_component(links: DataFrame) -> DataFrame:
    """Add ``root``: the smallest stack that shared values connect each link's stack with."""
    anchors = links.groupBy(VALUE_KEYS).agg(F.min("stack_id").alias("parent"))
    tied = skew_join(links, anchors, VALUE_KEYS, spread=["stack_id"]).filter(
        "stack_id > parent"
    )
    roots = find_connected_components(tied.withColumnRenamed("stack_id", "node"))
    rooted = links.join(roots.withColumnRenamed("node", "stack_id"), "stack_id", "left")
    return rooted.withColumn("root", coalesce("root", "stack_id"))
