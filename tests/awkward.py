"""Small edge-case tables: nulls, empty strings, ties, duplicates, malformed values and skewed keys.

All data, including the chat messages and access tokens, is synthetic.
"""

import json
import random
from datetime import UTC, datetime
from decimal import Decimal

from tests.support import timestamp_at, make_billing_line

ACCOUNTS = ["004817263550"] * 4 + ["000000000007", "7", "../up", "_hidden", "a b/é", ""]
SERVICES = [
    *["compute"] * 5,
    *["Compute", "compute ", "Other", "Others", "TOTAL", "", "a|b", "岚桥", "🙂", "～"],
    *["Refund: x", "REFUND y", "refund z", "Refundable", " Refund", "Refunds/Credits"],
]
DAYS = [
    "2024-10-31",
    "2024-11-01",
    "2024-11-30",
    "2024-12-15",
    "2025-02-28",
    "2025-04-30",
]
ADDRESSES = [
    "10.0.0.1",
    "10.0.0.255",
    "10.1.0.0",
    "0.0.0.0",
    "255.255.255.255",
    "192.0.2.7",
]
INVALID_ADDRESSES = [
    None,
    "",
    "010.0.0.1",
    "10.0.0.1 ",
    "10.0.0.1\n",
    "10.0.0",
    "::1",
    "10.0.0.1/8",
]
CIDR_RANGES = [
    "10.0.0.0/24",
    "10.0.0.77/8",
    "0.0.0.0/0",
    "192.0.2.7",
    "10.0.0.0/33",
    "office",
    None,
]
OBJECT_KEYS = [
    "pki/p/a.pem",
    "p/a.pem",
    "p/A.PEM",
    "root-folder/pki/p/a.pem",
    "root-folder/pki/p/.txt",
    "",
]
PATHS = [
    *["/pki/p/a.pem"] * 6,
    *[
        "//pki//p/a.pem/more",
        "/pki/p/.txt",
        "/pki/p/b.json",
        "/pki/p",
        "/PKI/p/a.pem",
        "/p/A.PEM",
    ],
    *["/a_b", "/aXb", "/a%b", "/a\nb", "/a🙂b", "/a\\b", "/", "", None],
]
PAYLOADS = [
    *[
        '{"text":"hi","user":"ann"}',
        '{"text":null,"user":0}',
        '{"user":"0"}',
        '{"user":false}',
    ],
    *[
        '{"text":{"b": [1, "é"]},"user":-0.0}',
        '{"text":"a","text":"b\\n","user":" "}',
        "{ }",
    ],
    *[
        '{"Text":"x","user":17}',
        '{"text":"null","user":"false"}',
        '{"text":"cut',
        '{"a":1} x',
    ],
    *["[1]", '"text"', "null", "", None],
]


def generate_edge_case_tables(seed=1):
    rng = random.Random(seed)
    return {
        "cost_ledger": _generate_ledger(rng),
        "linked_accounts": _generate_account_directory(),
        "cost_pages": _generate_pages(rng),
        "stored_objects": _generate_objects(rng),
        "config_rules": _generate_rules(rng),
        "edge_requests": _generate_edge_requests(rng),
        "resource_inventory": _generate_resources(rng),
        "stack_inventory": _generate_stacks(rng),
        "job_requests": _generate_job_requests(rng),
        "repo_events": _generate_repo_events(rng),
        "socket_events": _generate_socket_events(rng),
        "queue_messages": _generate_frames(rng),
    }


def _random_fields(rng, **choices):
    return {name: rng.choice(values) for name, values in choices.items()}


def _maybe_null(rng, value):
    return None if rng.random() < 0.1 else value


def _random_structs(rng, max_items, **choices):
    """Return a random list of structs. The list may be null or empty, and may contain nulls."""
    items = [
        _maybe_null(rng, _random_fields(rng, **choices))
        for _ in range(rng.randint(0, max_items))
    ]
    return _maybe_null(rng, items)


def _with_duplicates(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 5) + rows[:1] * (len(rows) // 2)
    return rng.sample(rows, len(rows))


def _generate_tags(rng):
    keys = ["Project", "Project", "project", "Domain_name", "Environment", None]
    return _random_structs(
        rng, 9, tag_key=keys, tag_value=["Production", "a", "B", "", None]
    )


def _generate_ledger(rng):
    costs = [
        "0",
        "50",
        "-50",
        "100",
        "0.005",
        "0.015",
        "-0.0000000001",
        "1234567.1234567891",
    ]
    delivered_at = datetime(2024, 12, 2, tzinfo=UTC)
    return [
        make_billing_line(
            **_random_fields(
                rng,
                account_id=ACCOUNTS,
                day=[*DAYS, "2025-05-01"],
                service=SERVICES,
                cost=costs,
                unblended_cost=list(map(Decimal, costs)),
                usage_quantity=[None, None, Decimal(2)],
                unit=["USD", "USD", "EUR"],
                resource_id=[None, None, "", "i-1", "i-2", "i-3", "i-9"],
                delivered_at=[
                    delivered_at,
                    delivered_at.replace(microsecond=1),
                    timestamp_at(0),
                ],
            )
        )
        for _ in range(500)
    ]


def _generate_account_directory():
    accounts = [("004817263550", "Main")] * 2 + [
        ("7", "Main"),
        ("../up", None),
        ("_hidden", ""),
    ]
    return [
        {"account_id": account_id, "account_name": name}
        for account_id, name in [*accounts, ("idle", "Idle")]
    ]


def _generate_page_body(rng, layout):
    names = ["One", "Two", "", None]
    if layout == "dimension":
        attributes = [*({"description": name} for name in names), {}, None]
        return {
            "DimensionValues": _random_structs(
                rng, 4, Value=[*ACCOUNTS, None], Attributes=attributes
            )
        }
    if layout == "account_list":
        return {"Accounts": _random_structs(rng, 4, Id=[*ACCOUNTS, None], Name=names)}
    amounts = ["1.5", "-2", "1E3", "-0.00000000005", "+.5"] * 6 + [
        "N/A",
        "NaN",
        "1,5",
        " 1",
        None,
    ]
    metric_values = [{"Amount": amount, "Unit": "USD"} for amount in amounts]
    metrics = [
        _random_fields(
            rng,
            AmortizedCost=metric_values,
            UnblendedCost=metric_values,
            UsageQuantity=metric_values,
        )
        for _ in range(12)
    ]
    keys = [[service, rng.choice(ACCOUNTS)] for service in SERVICES]
    keys += [["a"], ["a", "b", "c"], [None, "b"], [], "a", None]
    start_dates = ["2025-01-01", "2025-02-01"] * 4 + [
        "2025-02-10",
        "2025-2-1",
        "2025-02-30",
    ]
    periods = [{"Start": start, "End": "2025-03-01"} for start in start_dates] + [
        {"Start": start_dates[0]}
    ]
    groups = [
        _random_structs(rng, 9, Keys=keys, Metrics=[*metrics, 5]) for _ in range(4)
    ] + [[7], "none"]
    return {"ResultsByTime": _random_structs(rng, 4, TimePeriod=periods, Groups=groups)}


def _generate_pages(rng):
    layouts = ["account"] * 3 + [
        "organization",
        "service_account",
        "dimension",
        "account_list",
    ]
    pages = []
    for fetch_id in range(49):
        layout = layouts[fetch_id % 7]
        account_id = rng.choice(ACCOUNTS)
        n_pages = rng.randint(1, 3)
        for page_no in range(0 if fetch_id == 7 else 1, n_pages + 1):
            next_token = "more" if page_no < n_pages else None
            body = json.dumps(
                {**_generate_page_body(rng, layout), "NextToken": next_token}
            )
            bodies = [body] * 25 + [body[:-1], body + "]", '{"Error":{}}', "[]", None]
            page = {"fetch_id": fetch_id, "page_no": page_no, "account_id": account_id}
            if rng.random() > 0.05:
                fields = _random_fields(
                    rng,
                    body=bodies,
                    fetched_at=[timestamp_at(0), timestamp_at(5), timestamp_at(9)],
                )
                pages.append({**page, "layout": layout, **fields})
    return _with_duplicates(rng, pages)


def _generate_objects(rng):
    contents = [
        b"",
        b"\xef\xbb\xbfmarked\r\n",
        b"\xff\xfe",
        b"\xed\xa0\x80",
        b"long " * 50,
    ]
    return [
        {"bucket": bucket, "object_key": key, "content": rng.choice(contents)}
        for bucket in ("pki-files", "archive")
        for key in [
            *OBJECT_KEYS,
            f"root-folder/pki/p/{'b.json' if bucket == 'archive' else 'c/'}",
        ]
    ]


def _generate_rules(rng):
    sites = ["files", "files", "portal", "locked"]
    cidrs = [rng.sample(CIDR_RANGES, 2) for _ in range(8)] + [[], None]
    patterns = [
        "/pki/*",
        "/a_b",
        "/a?b",
        "/a%b",
        "/a\\b",
        "*.pem",
        "/*/*/a.*",
        "",
        None,
    ]
    refs = [None, None, "^refs/heads/main$", "fix", "", "("]
    fields_by_kind = {
        "ip": {
            "effect": ["Allow", "Allow", "Deny", "deny", None],
            "operator": ["IpAddress", "IpAddress", "NotIpAddress", "Other", None],
            "cidrs": cidrs,
        },
        "route": {
            "priority": [1, 2, 2, -1, None],
            "pattern": patterns,
            "target": ["file-reader", "file-reader", "app", "", None],
        },
        "limits": {
            "parameter_key": ["a", "b", None],
            "default_value": [None, "", "5"],
            "allowed": [None, [], ["5", None], ["v1"]],
            "min_length": [None, 2],
            "max_length": [None, 2],
            "min_value": [None, 5.0],
            "max_value": [None, 5.5],
            "pattern": [None, "v\\d+|5", "(", ""],
        },
        "event_filter": {
            "event_name": [None, "push", "Push"],
            "ref_pattern": refs,
            "base_ref_pattern": refs[:3],
            "environment": [None, None, "dev"],
        },
    }
    rules = [
        {
            "kind": kind,
            "rule_set": rng.choice(sites),
            kind: _maybe_null(rng, _random_fields(rng, **fields)),
        }
        for kind, fields in fields_by_kind.items()
        for _ in range(40 if kind == "route" else 14)
    ]
    rules += [
        {"kind": "event_filter", "rule_set": "", "event_filter": {"event_name": "push"}}
    ]
    service_lists = [["web", None, "db-core", "web"], None, [], ["all", "web", ""]]
    rules += [
        {"kind": "services", "rule_set": str(services), "services": services}
        for services in service_lists
    ]
    return [
        {"rule_id": rule_id, **rule}
        for rule_id, rule in zip(rng.sample(range(999), len(rules)), rules)
    ]


def _generate_edge_requests(rng):
    fields = {
        "ts": [
            timestamp_at(-6 * 3600),
            timestamp_at(-6 * 3600 - 0.000001),
            timestamp_at(0),
            timestamp_at(1799),
        ],
        "site": ["files", "files", "portal", "locked", "bare", None],
        "path": PATHS,
        "source_ip": ADDRESSES * 2 + INVALID_ADDRESSES,
        "source_group": [None, "r0", "r4"],
        "group_id": [
            None,
            "r1",
            "gone",
            *["r0"] * 6,
            *(f"r{n}" for n in range(0, 80, 4)),
        ],
        "protocol": ["tcp", "tcp", "TCP"],
        "port": [80, 443, None],
    }
    return _with_duplicates(
        rng, [{"request_id": n, **_random_fields(rng, **fields)} for n in range(300)]
    )


def _generate_resources(rng):
    kinds = ["security_group", "reservation", "balancer", "image"] * 25 + [
        "image"
    ] * 120
    groups = [None, "gone", "r1", *(f"r{n}" for n in range(0, 100, 4))]
    return [
        {
            "resource_id": f"r{index}",
            "kind": kind,
            **_random_fields(
                rng, account_id=["1", "1", "1", "2"], region_name=["n", "n", "n", "s"]
            ),
            **_random_fields(
                rng,
                list_pos=[1, 2, 3],
                created_at=[timestamp_at(0), timestamp_at(1), timestamp_at(2)],
            ),
            "tags": _generate_tags(rng),
            "instances": _random_structs(
                rng,
                3,
                instance_id=["i-1", "i-2", f"i-{index}", None],
                private_ip=["10.0.0.1", None],
                state=["running", "running", "Running", None],
                tags=[_generate_tags(rng), _generate_tags(rng)],
            ),
            "listeners": _random_structs(
                rng, 4, listener_id=["x", "", None], protocol=["HTTPS", "https"]
            ),
            "ingress": _random_structs(
                rng,
                3,
                protocol=["tcp", "tcp", None],
                from_port=[0, 80, 443, None],
                to_port=[80, 443, 443, None],
                cidr=CIDR_RANGES + [None] * 5,
                source_group=groups,
            ),
            "image": _maybe_null(
                rng,
                _random_fields(
                    rng,
                    repository=["b"] * 4 + [None],
                    tag=["latest", f"t{index}", "", None],
                ),
            ),
        }
        for index, kind in enumerate(kinds)
    ]


def _generate_stacks(rng):
    stacks = []
    for stack_id in range(70):
        neighbor_values = [f"v{stack_id - offset}" for offset in (-1, 0, 1, 2, 3, 4)]
        parameter_values = [
            *neighbor_values,
            "v0",
            "5",
            "5.50",
            "5\n",
            "🙂🙂",
            "1e1",
            "",
            None,
        ]
        output_values = [f"v{stack_id}"] * 4 + [f"v{stack_id - 1}", "", None]
        stacks.append(
            {
                "stack_id": stack_id,
                **_random_fields(rng, account_id=["1"] * 9 + ["2"], region_name=["n"]),
                "stack_name": rng.choice(["a", "b"]),
                "template": rng.choice(["files", "portal", "other", None]),
                "tags": _generate_tags(rng),
                "parameters": _random_structs(
                    rng,
                    4,
                    parameter_key=["a", "b", None],
                    parameter_value=parameter_values,
                ),
                "outputs": _random_structs(
                    rng,
                    4,
                    output_key=["WebSGId", "websgid", None],
                    output_value=output_values,
                ),
            }
        )
    return stacks


def _generate_job_requests(rng):
    date_inputs = [
        *DAYS,
        "2024-1-31",
        "\u200b2025-5-1",
        "2025-02-30",
        "0001-01-01",
        "2025-01-01\n",
    ]
    date_inputs += [" ", "", *[None] * 4]
    targets = ["a-b-c-d-e"] * 6 + [
        "a-b-c-d-e-f",
        "a-b-c-d--",
        "a--c-d-e",
        "a-b-c",
        "",
        None,
    ]
    text_values = ["x", "x", " ", "", None]
    runner_fields = [
        "git_org",
        "git_token",
        "project_name",
        "vpc_id",
        "security_group_id",
        "git_domain",
    ]
    fields_by_kind = {
        "report": {
            "start_date": date_inputs,
            "end_date": date_inputs,
            "account_id": [*ACCOUNTS, "none", None],
        },
        "deploy": {
            "target": targets,
            "service": ["web", "web", "all", "All", "x-core", "", None],
            "docker_tag": [None, "", *(f"t{n}" for n in range(100, 220, 20))],
            "git_ref": [None, "", "a" * 40, "A" * 40, "a" * 40 + "\n", "🙂" * 9],
            "profile": [None, "", "default", "ops"],
        },
        "runner": {
            **dict.fromkeys([*runner_fields, "service_role"], text_values),
            "subnet_ids": [None, [], [None], ["s"]],
        },
    }
    timestamps = [
        timestamp_at(0),
        timestamp_at(0),
        timestamp_at(-6 * 3600),
        timestamp_at(-86_400),
        datetime(2025, 3, 31, 1, tzinfo=UTC),
    ]
    return [
        {
            "request_id": request_id,
            "requested_at": rng.choice(timestamps),
            "kind": kind,
            kind: _maybe_null(rng, _random_fields(rng, **fields_by_kind[kind])),
        }
        for request_id, kind in enumerate(["report", "deploy"] * 150 + ["runner"] * 30)
    ]


def _generate_repo_events(rng):
    refs = ["refs/heads/main", "refs/heads/Main", "a-fix-b", "", None]
    fields = {
        "ts": [timestamp_at(0), timestamp_at(1)],
        "repository": ["a", None],
        "event_name": ["push", "push", "Push", "other"],
        "git_ref": refs,
        "base_ref": refs,
        "environment": ["dev", None],
        "parameters": [
            *PAYLOADS,
            '{"b.c":true,"":null,"\\u0061":[],"a":1.5,"é":"\\""}',
        ],
    }
    return _with_duplicates(
        rng, [{"event_id": n, **_random_fields(rng, **fields)} for n in range(80)]
    )


def _generate_socket_events(rng):
    fields = {
        "ts": [timestamp_at(step * 149.9999995) for step in range(-12, 13)],
        "server": ["one", "one", "one", "One"],
        "socket_id": ["s0"] * 20 + [f"s{n}" for n in range(40)],
        "kind": ["connect", "disconnect", "Connect", *["message"] * 6],
        "transport": ["websocket", "", None],
        "reason": ["left", "lost", None],
        "payload": PAYLOADS,
    }
    return _with_duplicates(
        rng, [{"event_id": n, **_random_fields(rng, **fields)} for n in range(600)]
    )


def _generate_frames(rng):
    destinations = [
        "/queue/websocket",
        "/queue/outbox",
        "/queue/websocket2",
        "/topic/websocket",
    ]
    return [
        {
            **_random_fields(
                rng, message_id=[1] * 5 + list(range(10)), destination=destinations
            ),
            **_random_fields(
                rng,
                ts=[timestamp_at(0), timestamp_at(0.0005), timestamp_at(9e5)],
                body=[None, "", " ", "0", 'é "a"\n\\'],
            ),
            "headers": _random_structs(
                rng, 2, header_key=["redelivered", None], header_value=["true", "True"]
            ),
        }
        for _ in range(150)
    ]
