"""Tests for request jobs with no SQL equivalent, plus options and quarantine for the others."""

import base64
import ipaddress
from urllib.parse import unquote_plus

import pytest

from opstally.plans.costs import backlog
from opstally.plans.deployments import planning
from opstally.plans.edge import traffic
from tests.support import timestamp_at, read_rows, collect_tuples


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def read_paths_by_request(data_dir):
    requests = read_rows(data_dir, "edge_requests")
    return {
        row["request_id"]: row["path"] for row in requests if row["path"] is not None
    }


def is_in_cidr(address, cidr):
    try:
        return ipaddress.IPv4Address(address) in ipaddress.IPv4Network(
            cidr, strict=False
        )
    except ValueError:
        return False


def get_allowed_request_ids(data_dir):
    ip_rules = [
        rule for rule in read_rows(data_dir, "config_rules") if rule["kind"] == "ip"
    ]

    def iter_matching_effects(request):
        for rule in ip_rules:
            if rule["rule_set"] == request["site"] and (ip := rule["ip"]):
                in_cidr = any(
                    is_in_cidr(request["source_ip"], cidr) for cidr in ip["cidrs"] or []
                )
                if ip["operator"] in (None, "IpAddress" if in_cidr else "NotIpAddress"):
                    yield ip["effect"]

    return {
        request["request_id"]
        for request in read_rows(data_dir, "edge_requests")
        if {"Allow", "Deny"}.intersection(iter_matching_effects(request)) == {"Allow"}
    }


def read_quarantined_rows(spark, output, key):
    return collect_tuples(spark.read.parquet(f"{output}/quarantine"), key, "reason")


def test_derives_four_object_key_variants_from_paths(spark, data_dir):
    expected = set()
    for request_id, path in read_paths_by_request(data_dir).items():
        raw_key = path.lstrip("/")
        segments = [part for part in path.split("/") if part]
        project_key = (
            "/".join(segments[:3])
            if len(segments) > 2 and segments[0] == "pki"
            else None
        )
        keys = (
            raw_key,
            raw_key.removeprefix("pki/"),
            unquote_plus(raw_key),
            raw_key.split("/")[-1],
            project_key,
        )
        expected.add((request_id, *keys))
    assert collect_tuples(traffic.request_path_keys(spark, data_dir)) == expected


def test_gateway_serves_decoded_keys_to_allowed_addresses(spark, data_dir):
    allowed_ids = get_allowed_request_ids(data_dir)
    objects = read_rows(data_dir, "stored_objects")
    files = {
        row["object_key"]: row["content"]
        for row in objects
        if row["bucket"] == "pki-files"
    }
    expected = set()
    for request_id, path in read_paths_by_request(data_dir).items():
        key = unquote_plus(path.lstrip("/"))
        status = 403 if request_id not in allowed_ids else 200 if key in files else 404
        response_fields = (
            "application/x-x509-ca-cert",
            f'attachment; filename="{key.split("/")[-1]}"',
            base64.b64encode(files.get(key, b"")).decode(),
        )
        expected.add(
            (
                request_id,
                status,
                key,
                *(response_fields if status == 200 else [None] * 3),
            )
        )
    assert collect_tuples(traffic.gateway_file_responses(spark, data_dir)) == expected


def test_bucket_root_folder_modes_and_bodies_are_configurable(spark, awkward_dir):
    projects_df = traffic.project_file_responses(
        spark, awkward_dir, root_folder=None, bodies=False
    )
    assert collect_tuples(projects_df.filter("status = 200"), "object_key", "body") == {
        ("pki/p/a.pem", None)
    }
    raw_mode_df = traffic.certificate_download_responses(
        spark, awkward_dir, bucket="none", modes=["raw"]
    )
    assert collect_tuples(raw_mode_df, "mode", "status") == {("raw", 404)}
    with pytest.raises(ValueError, match="modes"):
        traffic.certificate_download_responses(spark, awkward_dir, modes=["decoded"])


def test_invalid_requests_are_quarantined_with_reason(spark, tables, tmp_path):
    request_specs = [
        ("deploy", {"target": "a-b-c-d-e", "service": "all"}),
        ("deploy", {"target": "a-b-c", "service": "web"}),
        ("deploy", None),
        ("report", {"start_date": "soon"}),
        ("report", {"start_date": "2030-01-01"}),
    ]
    requests = [
        {
            "request_id": request_id,
            "requested_at": timestamp_at(0),
            "kind": kind,
            kind: arguments,
        }
        for request_id, (kind, arguments) in enumerate(request_specs)
    ]
    events = [
        {"event_id": n, "parameters": text}
        for n, text in enumerate(["[]", "", "{}", None])
    ]
    input_dir = tables(job_requests=requests, repo_events=events)

    assert (
        planning.deployment_plan(spark, input_dir, output=tmp_path / "plan").collect()
        == []
    )
    assert read_quarantined_rows(spark, tmp_path / "plan", "request_id") == {
        (0, "empty_catalog"),
        (1, "bad_target"),
        (2, "missing_argument"),
    }
    backlog.requested_cost_reports(spark, input_dir, output=tmp_path / "costs")
    assert read_quarantined_rows(spark, tmp_path / "costs", "request_id") == {
        (3, "bad_start"),
        (4, "bad_order"),
    }
    planning.build_parameter_rows(spark, input_dir, output=tmp_path / "builds")
    assert read_quarantined_rows(spark, tmp_path / "builds", "event_id") == {
        (0, "not_a_json_object")
    }
