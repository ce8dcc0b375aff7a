"""Evaluate IP policies, path routes and ingress rules against request logs.

Each rule set is preprocessed once and collected into a single row, in precedence order. Each
request joins to at most one such row and takes the first matching rule. There is no join fan-out
or subsequent aggregation, so rule matching works on both streaming and batch DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    bool_or,
    col,
    collect_list,
    count,
    expr,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    sort_array,
    struct,
    transform,
    translate,
)

from opstally.functions.addresses import address_number, address_range, covering_cidr
from opstally.functions.basics import prevent_inlining
from opstally.operators.joins import skew_join
from opstally.sources.tables import filter_by_kind


def _with_site_rules(requests: DataFrame, rules: DataFrame) -> DataFrame:
    """Add a ``rules`` array for the request's site, sorted by the rule columns from left to right."""
    rule_struct = struct(*[name for name in rules.columns if name != "site"])
    rules_by_site = rules.groupBy("site").agg(
        sort_array(collect_list(rule_struct)).alias("rules")
    )
    return skew_join(requests, rules_by_site, ["site"], spread=["request_id"])


def with_ip_decision(requests: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``decision`` and the matching ``rule_id``. Deny overrides allow; no match is implicit deny.

    Null, malformed and IPv6 addresses are treated as outside every range.
    """
    statements = (
        filter_by_kind(rules, "ip")
        .filter("ip.effect IN ('Allow', 'Deny')")
        .select(
            expr("rule_set AS site"),
            expr("ip.effect = 'Allow' AS allows"),
            "rule_id",
            "ip.operator",
            array_compact(transform("ip.cidrs", address_range)).alias("ranges"),
        )
    )
    in_range = "exists(rule.ranges, range -> address BETWEEN range.low AND range.high)"
    match_condition = f"""rule.operator IS NULL
                  OR rule.operator = if({in_range}, 'IpAddress', 'NotIpAddress')"""
    return (
        _with_site_rules(
            requests.withColumn("address", address_number("source_ip")), statements
        )
        .withColumn(
            "statement", expr(f"get(filter(rules, rule -> {match_condition}), 0)")
        )
        .selectExpr(
            *requests.columns,
            """CASE WHEN statement.allows THEN 'allow'
                    WHEN NOT statement.allows THEN 'deny' ELSE 'implicit_deny' END AS decision""",
            "statement.rule_id",
        )
    )


def with_route(requests: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the ``rule_id`` and ``target`` of the matching route with the lowest priority number.

    Patterns must match the whole path: ``*`` matches zero or more characters and ``?`` exactly one.
    """
    escaped_pattern = regexp_replace("pattern", r"[\\%_]", r"\\$0")
    routes = (
        filter_by_kind(rules, "route")
        .selectExpr("rule_set AS site", "rule_id", "route.*")
        .dropna()
        .select(
            "site",
            "priority",
            "rule_id",
            "target",
            regexp_extract("pattern", r"\A[^*?]*", 0).alias("prefix"),
            col("pattern").rlike(r"\A[^*?]*\*\z").alias("prefix_decides"),
            translate(escaped_pattern, "*?", "%_").alias("like_pattern"),
        )
    )
    # LIKE recompiles its pattern per row, so short-circuit most rules on the literal prefix.
    match_condition = """startswith(path, rule.prefix)
                 AND (rule.prefix_decides OR path LIKE rule.like_pattern)"""
    return (
        _with_site_rules(requests, routes)
        .withColumn("route", expr(f"get(filter(rules, rule -> {match_condition}), 0)"))
        .select(*requests.columns, "route.rule_id", "route.target")
    )


def evaluate_ingress(flows: DataFrame, security_groups: DataFrame) -> DataFrame:
    """Return each flow's ingress decision and the first matching rule in its security group."""
    return _with_first_matching_rule(flows, security_groups).selectExpr(
        "request_id",
        "group_id",
        """CASE WHEN known IS NULL THEN 'unknown_group'
                WHEN rule_no IS NULL THEN 'rejected' ELSE 'admitted' END AS decision""",
        "rule_no",
    )


def narrow_ingress_rules(flows: DataFrame, security_groups: DataFrame) -> DataFrame:
    """Return each ingress rule as ``old_rule``, its ``flows`` count and a least-privilege version.

    Each flow is attributed to its first matching rule, so the narrowed rules allow the same
    observed flows as the originals. A narrowed rule covers the observed port range and the smallest
    CIDR block containing the observed addresses within its original range. The source group is kept
    only if a flow came from it. All narrowed fields are null for a rule with no flows.
    """
    allowed_flows = _with_first_matching_rule(flows, security_groups).filter(
        "rule_no IS NOT NULL"
    )
    rule_hits = allowed_flows.selectExpr("*", "rules[rule_no - 1] AS rule").selectExpr(
        "group_id",
        "rule_no",
        "port",
        "if(address BETWEEN rule.cidr.low AND rule.cidr.high, address, NULL) AS address",
        "rule.source_group = source_group AS from_group",
    )
    rule_usage = rule_hits.groupBy("group_id", "rule_no").agg(
        count("*").alias("flows"),
        F.min("port").alias("from_port"),
        F.max("port").alias("to_port"),
        covering_cidr(F.min("address"), F.max("address")).alias("cidr"),
        bool_or("from_group").alias("from_group"),
    )
    exploded = security_groups.selectExpr(
        "resource_id AS group_id", "posexplode(ingress) AS (at, old_rule)"
    )
    rules = exploded.selectExpr("group_id", "at + 1 AS rule_no", "old_rule")
    return rules.join(rule_usage, ["group_id", "rule_no"], "left").selectExpr(
        "group_id",
        "rule_no",
        "coalesce(flows, 0) AS flows",
        "if(flows > 0, old_rule.protocol, NULL) AS protocol",
        "from_port",
        "to_port",
        "cidr",
        "if(from_group, old_rule.source_group, NULL) AS source_group",
        "old_rule",
    )


def _with_first_matching_rule(
    flows: DataFrame, security_groups: DataFrame
) -> DataFrame:
    """Add each flow's ``address``, its group's ``known`` flag and ``rules``, and ``rule_no``."""
    rules = security_groups.select(
        expr("resource_id AS group_id"),
        lit(True).alias("known"),
        transform(
            "ingress", lambda rule: rule.withField("cidr", address_range(rule["cidr"]))
        ).alias("rules"),
    )
    match_condition = """rule.protocol = protocol AND port BETWEEN rule.from_port AND rule.to_port
        AND (address BETWEEN rule.cidr.low AND rule.cidr.high
             OR rule.source_group = source_group)"""
    with_address = flows.withColumn("address", address_number("source_ip"))
    match_position = expr(
        f"int(array_position(transform(rules, rule -> {match_condition}), true))"
    )
    with_rules = skew_join(with_address, rules, ["group_id"], spread=["request_id"])
    return with_rules.withColumn(
        "rule_no", prevent_inlining(nullif(match_position, lit(0)))
    )
