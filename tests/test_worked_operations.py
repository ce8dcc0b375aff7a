"""Test request, inventory, deployment and socket jobs against hand-computed results."""

from datetime import date

from opstally.operators import validation
from opstally.plans.chat import socket_log
from opstally.plans.deployments import planning, state
from opstally.plans.edge import traffic
from opstally.plans.inventory import resources, stacks
from opstally.streaming import operations, queues, sockets
from tests.support import timestamp_at, collect_records, collect_tuples


def make_rules(kind, *rule_specs):
    return [
        {"rule_id": rule_id, "kind": kind, "rule_set": rule_set, kind: definition}
        for rule_id, (rule_set, definition) in enumerate(rule_specs, start=1)
    ]


def make_duplicated_requests(fields, *rows):
    """Build requests with the given fields and IDs starting at 0, including each request twice."""
    defaults = {"ts": timestamp_at(0), "site": "a", "protocol": "tcp"}
    return 2 * [
        {**defaults, "request_id": n, **dict(zip(fields, row))}
        for n, row in enumerate(rows)
    ]


def make_calls(kind, *payloads):
    return [
        {
            "request_id": request_id,
            "requested_at": timestamp_at(0),
            "kind": kind,
            kind: payload,
        }
        for request_id, payload in enumerate(payloads)
    ]


def collect_ordered_rows(df, *columns):
    ordered_df = df.orderBy(*df.columns[:2]).select(*columns)
    return [tuple(row.values()) for row in collect_records(ordered_df)]


def test_deny_overrides_allow_and_invalid_ipv4_matches_no_cidr(spark, tables):
    policy = make_rules(
        "ip",
        (
            "a",
            {
                "effect": "Allow",
                "operator": "IpAddress",
                "cidrs": ["10.0.0.9/30", "10.0.0.1"],
            },
        ),
        (
            "a",
            {
                "effect": "Deny",
                "operator": "NotIpAddress",
                "cidrs": ["10.0.0.0/8", "bad/0"],
            },
        ),
        ("a", {"effect": "Deny", "operator": "IpAddress", "cidrs": ["10.0.0.1/32"]}),
        ("a", {"effect": "deny"}),
    )
    expected = {
        ("a", "10.0.0.8"): ("allow", 1),
        ("a", "10.0.0.11"): ("allow", 1),
        ("a", "10.0.0.12"): ("implicit_deny", None),
        ("a", "10.0.0.1"): ("deny", 3),
        ("a", "10.0.0.08"): ("deny", 2),
        ("a", "::1"): ("deny", 2),
        ("a", None): ("deny", 2),
        ("b", "10.0.0.8"): ("implicit_deny", None),
    }
    requests = make_duplicated_requests(
        ["site", "source_ip"], *expected, (None, "10.0.0.8")
    )
    data = tables(config_rules=policy, edge_requests=requests)
    decisions_df = traffic.source_ip_decisions(spark, data)
    assert collect_ordered_rows(decisions_df, "decision", "rule_id") == list(
        expected.values()
    )
    hourly_df = operations.denied_request_stream(spark, data)
    assert collect_tuples(hourly_df) == {
        ("a", timestamp_at(0), 2, 4, 1),
        ("b", timestamp_at(0), 0, 0, 1),
    }


def test_routing_selects_lowest_priority_value_then_lowest_rule_id(spark, tables):
    routes = [
        (2, "/pki/*", "file-reader"),
        (2, "/pki/p/a", "late"),
        (1, "/pki/?.x", "web"),
    ]
    routes = [dict(zip(["priority", "pattern", "target"], route)) for route in routes]
    paths = [
        "/pki/p/a",
        "/pki/p/a/",
        "/pki/p/b",
        "/pki/1.x",
        "/pki/1-x",
        "/PKI/p/a",
        None,
    ]
    data = tables(
        config_rules=make_rules(
            "route", *[("a", route) for route in [*routes, {"pattern": "*"}]]
        ),
        edge_requests=make_duplicated_requests(
            ["path", "source_ip"], *[(path, "192.0.2.1") for path in paths]
        ),
        stored_objects=[
            {
                "bucket": "pki-files",
                "object_key": "root-folder/pki/p/a",
                "content": b"abc",
            }
        ],
    )
    routed_rows = collect_ordered_rows(
        traffic.request_routing(spark, data), "rule_id", "default_status"
    )
    assert routed_rows == [
        (1, None),
        (1, None),
        (1, None),
        (3, None),
        (1, None),
        (None, 404),
    ]
    assert collect_tuples(
        traffic.edge_request_outcomes(spark, data).drop("site", "request_date")
    ) == {
        ("served", 2, 1, 6),
        *[
            (outcome, 1, 1, 0)
            for outcome in ("not_found", "forwarded", "bad_path", "no_route")
        ],
    }
    assert collect_ordered_rows(traffic.route_rule_usage(spark, data), "requests") == [
        (4,),
        (0,),
        (1,),
        (0,),
    ]


def test_ingress_uses_first_matching_rule_with_inclusive_port_range(spark, tables):
    base_rule = {"protocol": "tcp", "from_port": 80, "to_port": 81}
    ingress = [
        None,
        {**base_rule, "source_group": "peer"},
        {**base_rule, "cidr": "10.0.0.0/24"},
    ]
    expected = {
        ("g", "tcp", 80, "10.0.0.255", None): ("admitted", 3),
        ("g", "tcp", 81, "10.0.0.1", "peer"): ("admitted", 2),
        ("g", "tcp", 82, "10.0.0.1", "peer"): ("rejected", None),
        ("g", "TCP", 80, "10.0.0.1", "peer"): ("rejected", None),
        ("g", "tcp", None, "10.0.0.1", "peer"): ("rejected", None),
        ("g", "tcp", 80, "10.0.1.0", None): ("rejected", None),
        (None, "tcp", 80, "10.0.0.1", None): ("unknown_group", None),
    }
    fields = ["group_id", "protocol", "port", "source_ip", "source_group"]
    data = tables(
        resource_inventory=[
            {"resource_id": "g", "kind": "security_group", "ingress": ingress}
        ],
        edge_requests=make_duplicated_requests(fields, *expected),
    )
    decisions_df = traffic.ingress_flow_decisions(spark, data)
    assert collect_ordered_rows(decisions_df, "decision", "rule_no") == list(
        expected.values()
    )


def test_parameter_bounds_are_inclusive_and_patterns_require_full_match(spark, tables):
    cases = [
        ({"default_value": "d"}, [None], ("d", True, "")),
        (
            {"default_value": "d", "min_length": 1},
            ["x", "", None],
            ("", False, "length"),
        ),
        ({}, [], (None, False, "missing")),
        (
            {"max_length": 2, "min_value": 10, "max_value": 10},
            ["10"],
            ("10", False, ""),
        ),
        ({"allowed": ["a"], "max_value": 99}, ["1e1"], ("1e1", False, "allowed,range")),
        ({"pattern": "a|ab"}, ["ab"], ("ab", False, "")),
        ({"pattern": "^ab$"}, ["ab\n"], ("ab\n", False, "pattern")),
        ({"pattern": "a)(b"}, ["ab"], ("ab", False, "pattern")),
        ({"pattern": r"\Qa+"}, ["a+"], ("a+", False, "")),
        ({"pattern": "(?x) a b # two letters"}, ["ab"], ("ab", False, "")),
    ]
    constraints = [
        ("t", {"parameter_key": f"p{n}", **case[0]}) for n, case in enumerate(cases)
    ]
    parameters = [
        {"parameter_key": f"p{n}", "parameter_value": value}
        for n, (_, values, _) in enumerate(cases)
        for value in values
    ]
    stack = {"stack_id": 1, "template": "t", "parameters": parameters}
    data = tables(
        config_rules=make_rules("limits", *constraints), stack_inventory=[stack]
    )
    validation_df = stacks.stack_parameter_validation(spark, data)
    assert collect_ordered_rows(validation_df, "value", "defaulted", "breaches") == [
        case[2] for case in cases
    ]


def test_eleventh_tagged_image_expires_and_its_deployment_is_flagged(spark, tables):
    base_row = {"kind": "image", "account_id": "1", "region_name": "r"}
    images = [(f"i{n:02}", f"t{n}", max(0, 9 - n)) for n in range(11)] + [
        ("new", "", 99)
    ]
    rows = [
        {
            **base_row,
            "resource_id": id_,
            "created_at": timestamp_at(t),
            "image": {"repository": "p", "tag": tag},
        }
        for id_, tag, t in images
    ]
    tags = [
        {"docker_tag": "t9"},
        {"git_ref": "t10"},
        {"git_ref": "0f" * 20},
        {"docker_tag": ""},
    ]
    deploys = make_calls(
        "deploy", *[{"target": "x-p-d-e-n", "service": "s", **tag} for tag in tags]
    )
    data = tables(resource_inventory=rows, job_requests=deploys)
    ranked_rows = collect_ordered_rows(
        resources.image_retention(spark, data), "rank", "expired"
    )
    assert ranked_rows == [(n, n > 10) for n in range(1, 12)] + [(None, False)]
    assert collect_ordered_rows(
        planning.deployment_image_check(spark, data), "image_tag", "status"
    ) == [
        ("t9", "available"),
        ("t10", "expiring"),
        ("0f0f0f0f", "missing"),
        ("latest", "missing"),
    ]


def test_service_catalog_numbers_empty_lists_and_uses_last_list_as_origin(
    spark, tables
):
    service_lists = make_rules(
        "services", ("one", ["b", None, "a", "b"]), ("none", []), ("three", ["a", "A"])
    )
    data = tables(config_rules=service_lists)
    assert collect_tuples(planning.service_catalog_union(spark, data)) == {
        (1, "b", "one", 1, 1),
        (2, "a", "one", 1, 2),
        (3, "b", "one", 1, 3),
        (4, "a", "three", 3, 1),
        (5, "A", "three", 3, 2),
    }
    latest_df = planning.service_catalog_latest(spark, data)
    assert collect_tuples(latest_df) == {
        ("b", "one", 2),
        ("a", "three", 2),
        ("A", "three", 1),
    }


def test_short_target_parsing_puts_remainder_in_last_field(spark, tables):
    deploys = make_calls(
        "deploy",
        {
            "target": "d-e-n-2",
            "service": "all",
            "docker_tag": "",
            "git_ref": "release/10",
        },
        {"target": "d--n", "service": "s"},
        {"target": "d-e-n", "service": ""},
    )
    assert collect_tuples(
        planning.short_target_parsing(spark, tables(job_requests=deploys))
    ) == {
        (0, "ok", "d", "e", "n-2", "release/10", "release/"),
        (1, "bad_target", *[None] * 5),
        (2, "missing_argument", *[None] * 5),
    }


def test_stack_upsert_breaks_timestamp_ties_by_id_and_treats_null_as_empty(
    spark, tables
):
    base = {"target": "a-b-c-prod-n", "service": "web"}
    deploys = make_calls(
        "deploy", base, {**base, "docker_tag": ""}, {**base, "git_ref": "v2"}, base
    )
    assert collect_tuples(
        state.deployed_stack_upsert(spark, tables(job_requests=deploys))
    ) == {
        (
            "default",
            "web-prod-stack",
            3,
            timestamp_at(0),
            timestamp_at(0),
            "a-b-c-prod-n",
            4,
            2,
        )
    }


def test_required_fields_accept_whitespace_but_reject_empty_lists(spark, tables):
    blank_args = dict.fromkeys(planning.RUNNER_ARGUMENTS, " ") | {"subnet_ids": [None]}
    requests = make_calls(
        "runner", blank_args, blank_args | {"subnet_ids": [], "git_org": ""}, None
    )
    validation_df = planning.runner_request_validation(
        spark, tables(job_requests=requests)
    )
    assert collect_ordered_rows(validation_df, "status", "missing_count") == [
        (200, 0),
        (400, 2),
        (400, 8),
    ]
    assert collect_ordered_rows(validation_df, "message")[1] == (
        "Missing required parameters: git_org, subnet_ids",
    )

    raw_df = spark.sql("FROM VALUES (1, 'a,b'), (2, ''), (3, NULL) AS t(id, subnets)")
    validation_df = validation.check_required_fields(
        raw_df, "id", ["subnets"], lists=["subnets"]
    )
    assert collect_ordered_rows(validation_df, "status") == [(200,), (400,), (400,)]


def test_session_spans_first_connect_to_first_disconnect(spark, tables):
    event_specs = [
        ("a", "connect", 0, {}),
        ("a", "connect", 0, {"transport": "polling"}),
        ("a", "message", 5, {"payload": '{"text":7,"user":0}'}),
        ("a", "disconnect", 5, {"reason": "bye"}),
        ("a", "message", 6, {"payload": "[]"}),
        ("b", "connect", 5, {"transport": "ws"}),
        ("c", "disconnect", -1, {}),
        ("c", "connect", 1, {}),
    ]
    events = [
        {
            "event_id": n,
            "server": "s",
            "socket_id": socket_id,
            "kind": kind,
            "ts": timestamp_at(t),
            **extra_fields,
        }
        for n, (socket_id, kind, t, extra_fields) in enumerate(event_specs)
    ]
    data = tables(socket_events=events * 2)
    assert collect_tuples(
        socket_log.connection_sessions(spark, data).drop("server")
    ) == {
        ("a", timestamp_at(0), timestamp_at(5), None, "bye", 2, 5_000_000),
        ("b", timestamp_at(5), None, "ws", None, 0, None),
        ("c", timestamp_at(1), timestamp_at(-1), None, None, 0, -2_000_000),
    }
    assert collect_tuples(socket_log.peak_open_connections(spark, data)) == {
        ("s", 3, 1, 1, timestamp_at(0))
    }
    assert collect_tuples(
        sockets.closed_session_stream(spark, data).drop("server")
    ) == {
        ("a", timestamp_at(0), timestamp_at(5), "bye", 1),
        ("c", timestamp_at(1), timestamp_at(-1), None, 0),
    }
    welcome_messages = collect_ordered_rows(
        sockets.welcome_message_stream(spark, data), "text"
    )
    transports = ["unknown", "polling", "ws", "unknown"]
    assert welcome_messages == [
        (f"Welcome to s! Connected via {name}",) for name in transports
    ]
    chat_messages = collect_ordered_rows(
        sockets.chat_message_stream(spark, data), "text", "user_name", "sent_at"
    )
    assert chat_messages == [("7", "Anonymous", "2025-05-25T06:00:05.000Z")] * 2
    purged_df = socket_log.log_retention_purge(spark, data)
    assert collect_tuples(purged_df) == {
        ("s", date(2025, 5, 25), 14, 2, timestamp_at(0))
    }


def test_redeliveries_merge_into_one_record_across_days_and_runs(spark, tables, output):
    def make_frame(seconds, body, **extra_fields):
        return {
            "destination": "/q",
            "message_id": 1,
            "ts": timestamp_at(seconds),
            "body": body,
        } | extra_fields

    redelivery = make_frame(
        300_000, "a", headers=[{"header_key": "redelivered", "header_value": "true"}]
    )
    for frames in (
        [make_frame(0, None), make_frame(0, "c")],
        [redelivery, redelivery],
        [make_frame(0, "b")],
    ):
        data = tables(queue_messages=frames)
        history_df = queues.queue_redelivery_stream(spark, data, output=output)
    assert collect_tuples(history_df) == {
        ("/q", 1, timestamp_at(0), timestamp_at(300_000), 2, True, "b")
    }


def test_event_triggers_each_matching_target_once_with_lowest_rule_id(spark, tables):
    filters = make_rules(
        "event_filter",
        ("deploy", {"event_name": "push", "ref_pattern": "/main$"}),
        ("deploy", {"environment": "prod"}),
        ("lint", {}),
        ("never", {"ref_pattern": "("}),
    )
    events = [
        ("push", "refs/main", "prod"),
        ("Push", "refs/main", "prod"),
        ("push", None, None),
    ]
    rows = [
        {
            "event_id": n,
            "ts": timestamp_at(0),
            "event_name": name,
            "git_ref": ref,
            "environment": environment,
        }
        for n, (name, ref, environment) in enumerate(events)
    ]
    data = tables(config_rules=filters, repo_events=rows * 2)
    assert collect_ordered_rows(
        operations.build_trigger_dispatch(spark, data), "target", "rule_id"
    ) == [
        *[("deploy", 1), ("lint", 3)],
        *[("deploy", 2), ("lint", 3)],
        ("lint", 3),
    ]
