"""Tests for certificate parsing and chains. Certificates built here are synthetic, with no real keys."""

import base64
import random
import shutil
import subprocess
from collections import defaultdict
from datetime import UTC, datetime

import pytest

from opstally.functions.certificates import read_certificate
from opstally.plans.documents import extraction
from opstally.plans.edge import traffic
from tests.support import read_rows, collect_records, collect_tuples

COMMON_NAME = b"\x55\x04\x03"
ORGANIZATION = b"\x55\x04\x0a"


def der_element(tag, *contents):
    content = b"".join(contents)
    length = (
        bytes([len(content)])
        if len(content) < 128
        else b"\x82" + len(content).to_bytes(2)
    )
    return bytes([tag]) + length + content


def der_attribute(oid, value):
    return der_element(0x31, der_element(0x30, der_element(0x06, oid), value))


def named(common_name):
    return der_attribute(COMMON_NAME, der_element(0x0C, common_name.encode()))


def make_certificate(subject, issuer, expiry_year=2030, serial=1):
    algorithm = der_element(0x30, der_element(0x06, b"\x2b\x65\x70"))
    validity = der_element(0x17, b"990101000000Z"), der_element(
        0x18, b"%d0101000000Z" % expiry_year
    )
    tbs_certificate = der_element(
        0x30,
        der_element(0x02, bytes([serial])),
        algorithm,
        der_element(0x30, issuer),
        der_element(0x30, *validity),
        der_element(0x30, subject),
        der_element(0x30, algorithm, der_element(0x03, bytes(33))),
    )
    return der_element(0x30, tbs_certificate, algorithm, der_element(0x03, bytes(65)))


def to_pem(der):
    return (
        b"-----BEGIN CERTIFICATE-----\n%s-----END CERTIFICATE-----\n"
        % base64.encodebytes(der)
    )


def make_stored_objects(contents):
    return [
        {"bucket": "b", "object_key": key, "content": value}
        for key, value in contents.items()
    ]


def reference_chains(certificates):
    """Yield the expected chain summary for each certificate by following issuer links."""
    by_preference = sorted(
        certificates,
        key=lambda cert: (-cert["valid_to"].timestamp(), cert["fingerprint"]),
    )
    cert_by_subject = {cert["subject"]: cert for cert in reversed(by_preference)}
    for start_cert in certificates:
        chain = [start_cert]
        while (
            chain[-1]
            and chain[-1]["issuer"] != chain[-1]["subject"]
            and len(chain) < 1000
        ):
            chain.append(cert_by_subject.get(chain[-1]["issuer"]))
        if chain[-1] and len(chain) < 1000:
            expiry = min(cert["valid_to"] for cert in chain)
            yield start_cert["fingerprint"], "rooted", len(chain) - 1, chain[-1][
                "fingerprint"
            ], expiry
        else:
            yield start_cert["fingerprint"], (
                "cycle" if chain[-1] else "broken"
            ), None, None, None


def test_distinguished_names_preserve_order_and_are_escaped():
    subject = (
        der_attribute(ORGANIZATION, der_element(0x1E, "Süd, A+B".encode("utf-16-be")))
        + named('#a "b"\n\\ ')
        + der_attribute(b"\x88\x37\x03", der_element(0x13, b" x"))
    )
    assert read_certificate(make_certificate(subject, b"", 2051)) == {
        "subject": 'O=Süd\\, A\\+B\nCN=\\#a \\"b\\"\\0A\\\\\\ \n2.999.3=\\ x',
        "issuer": "",
        "valid_from": datetime(1999, 1, 1, tzinfo=UTC),
        "valid_to": datetime(2051, 1, 1, tzinfo=UTC),
    }


def test_parser_does_not_raise_on_corrupt_input():
    der = make_certificate(named("leaf"), named("root"))
    rng = random.Random(5)
    assert all("error" in read_certificate(der[:length]) for length in range(len(der)))
    for _ in range(5000):
        corrupted = bytearray(der)
        corrupted[rng.randrange(len(der))] = rng.randrange(256)
        assert read_certificate(bytes(corrupted)).keys() & {"error", "subject"}


def test_only_first_pem_block_is_parsed(spark, tables):
    first_pem, second_pem = (
        to_pem(make_certificate(named(name), named("root"))) for name in ("one", "two")
    )
    contents = {
        "bundle.CRT": b"\xff notes\r\n"
        + first_pem.replace(b"\n", b"\r\n")
        + second_pem,
        "cut.pem": first_pem[:90] + b"\n" + second_pem,
        "noise.pem": to_pem(b"noise"),
        "empty.pem": b"",
        "other.der": first_pem,
    }
    inventory_df = extraction.certificate_inventory(
        spark, tables(stored_objects=make_stored_objects(contents))
    )
    assert collect_tuples(
        inventory_df.selectExpr("object_key", "status", "subject", "error IS NULL")
    ) == {
        ("bundle.CRT", 200, "CN=one", True),
        *((key, 500, None, False) for key in ("cut.pem", "noise.pem", "empty.pem")),
    }


def test_reads_certificates_from_directory_tree(spark, tmp_path):
    (tmp_path / "bucket").mkdir()
    for name in ("a.PEM", "b.crt", "c.cem", "d.txt"):
        (tmp_path / "bucket" / name).write_bytes(
            to_pem(make_certificate(named(name), named("root")))
        )
    inventory_df = extraction.certificate_inventory(spark, "unused", tree=str(tmp_path))
    assert collect_tuples(inventory_df, "object_key", "subject") == {
        ("a.PEM", "CN=a.PEM"),
        ("b.crt", "CN=b.crt"),
    }


@pytest.mark.skipif(not shutil.which("openssl"), reason="needs the openssl command")
def test_inventory_matches_openssl(spark, sample_dir):
    objects = read_rows(sample_dir, "stored_objects")
    contents = {(row["bucket"], row["object_key"]): row["content"] for row in objects}
    command = """openssl x509 -noout -subject -issuer -dates -dateopt iso_8601 -fingerprint -sha1
                 -nameopt esc_2253,esc_ctrl,utf8,sep_comma_plus,sname""".split()
    for row in collect_records(extraction.certificate_inventory(spark, sample_dir)):
        content = contents[row["bucket"], row["object_key"]]
        openssl_result = subprocess.run(
            command, input=content, capture_output=True, check=False
        )
        assert row["status"] == (500 if openssl_result.returncode else 200)
        if row["status"] == 200:
            assert [
                line.partition("=")[2]
                for line in openssl_result.stdout.decode().splitlines()
            ] == [
                *(row[name].replace("\n", ",") for name in ("subject", "issuer")),
                *(
                    f"{row[name]:%Y-%m-%d %H:%M:%S}Z"
                    for name in ("valid_from", "valid_to")
                ),
                row["fingerprint"],
            ]


def test_long_chains_cycles_and_renewed_issuers(spark, tables, as_if_large):
    links = [(f"n{n}", f"n{max(n - 1, 0)}", 2040 - n % 7) for n in range(19)]
    links += [
        ("a", "b", 2030),
        ("b", "c", 2030),
        ("c", "a", 2030),
        ("below", "a", 2030),
    ]
    links += [
        ("n3", "absent", 2020),
        ("n5", "n5", 2020),
        ("n9", "n0", 2038),
        ("x", "absent", 2030),
    ]
    links += [("y", "x", 2030), *((f"leaf{n}", "n2", 2050) for n in range(40))]
    contents = {
        f"{index}-{copy}.pem": to_pem(
            make_certificate(named(subject), named(issuer), year)
        )
        for index, (subject, issuer, year) in enumerate(links)
        for copy in range(2)
    }
    data_dir = tables(stored_objects=make_stored_objects(contents))
    expected = set(
        reference_chains(
            collect_records(extraction.certificate_inventory(spark, data_dir))
        )
    )
    assert {status for _, status, *_ in expected} == {"rooted", "broken", "cycle"}
    assert collect_tuples(extraction.certificate_chains(spark, data_dir)) == expected


def test_sample_chains_and_expired_downloads_match_reference(spark, sample_dir):
    parsed_certs = collect_records(
        extraction.certificate_inventory(spark, sample_dir).filter("status = 200")
    )
    assert collect_tuples(extraction.certificate_chains(spark, sample_dir)) == set(
        reference_chains(parsed_certs)
    )

    downloads = defaultdict(dict)
    for row in read_rows(sample_dir, "edge_requests"):
        segments = [part for part in (row["path"] or "").split("/") if part][:3]
        if len(segments) == 3 and segments[0] == "pki":
            downloads["pki-files", "/".join(["root-folder", *segments])][
                row["request_id"]
            ] = row
    expected = set()
    for cert in parsed_certs:
        cert_downloads = downloads[cert["bucket"], cert["object_key"]].values()
        invalid_downloads = [
            row
            for row in cert_downloads
            if not cert["valid_from"] <= row["ts"] <= cert["valid_to"]
        ]
        if invalid_downloads:
            client_ips = {row["source_ip"] for row in invalid_downloads} - {None}
            stats = (
                len(cert_downloads),
                len(invalid_downloads),
                len(client_ips),
                max(row["ts"] for row in invalid_downloads),
            )
            expected.add(
                (cert["object_key"], cert["valid_from"], cert["valid_to"], *stats)
            )
    assert (
        expected
        and collect_tuples(traffic.expired_certificate_downloads(spark, sample_dir))
        == expected
    )
