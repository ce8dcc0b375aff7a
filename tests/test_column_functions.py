"""Test date, money, path and address functions against Python's standard library."""

import base64
import ipaddress
from datetime import UTC, date, datetime
from decimal import Decimal
from fractions import Fraction
from urllib.parse import unquote_plus

import pyarrow as pa
import pytest
from hypothesis import strategies as st

from opstally.functions import addresses, basics, dates, money, paths
from opstally.periods import ReportWindow, add_months, parse_day
from tests.support import evaluate, generate_examples

TOTAL = pa.decimal128(38, 10)


def evaluate_pairs(spark, function, pairs, data_type):
    values = [{"a": a, "b": b} for a, b in pairs]
    pair_type = pa.struct({"a": data_type, "b": data_type})
    return evaluate(
        spark, lambda name: function(f"{name}.a", f"{name}.b"), values, pair_type
    )


def test_timestamps_are_formatted_in_utc(spark):
    datetimes = generate_examples(
        st.datetimes(datetime(1900, 1, 1), datetime(2200, 1, 1)), 100
    )
    # This wall-clock time falls in a DST gap in the session time zone.
    datetimes.append(datetime(2025, 3, 9, 2, 30, 0, 999))
    timestamps = [dt.replace(tzinfo=UTC) for dt in datetimes]
    data_type = pa.timestamp("us", "UTC")
    expected = [dt.isoformat(timespec="milliseconds") + "Z" for dt in datetimes]
    assert evaluate(spark, dates.iso_timestamp, timestamps, data_type) == expected
    assert evaluate(spark, dates.utc_date, timestamps, data_type) == [
        dt.date() for dt in datetimes
    ]


def test_date_parsing_is_consistent_for_arguments_and_columns(spark):
    valid = ["2024-1-5", "2024-01-05", "\u200b2024-01-05\u00a0"]
    invalid = [
        "2024-02-30",
        "0000-01-01",
        "24-1-5",
        " 2024-01-05",
        "2024-01-05\n",
        "2024-01",
        "",
    ]
    assert (
        evaluate(spark, dates.typed_date, valid + invalid)
        == [date(2024, 1, 5)] * 3 + [None] * 7
    )
    assert {parse_day(text) for text in valid} == {date(2024, 1, 5)}
    for text in invalid:
        with pytest.raises(ValueError, match="Invalid date"):
            parse_day(text)


def test_whole_months_counts_complete_months(spark):
    days = st.dates(date(2023, 1, 1), date(2025, 1, 1))
    pairs = [
        sorted(pair)
        for pair in generate_examples(st.sets(days, min_size=2, max_size=2), 100)
    ]
    pairs.append([date(2024, 1, 30), date(2024, 2, 29)])
    expected = [max(n for n in range(30) if add_months(a, n) <= b) for a, b in pairs]
    assert evaluate_pairs(spark, dates.whole_months, pairs, pa.date32()) == expected
    assert [ReportWindow(a, b).whole_months for a, b in pairs] == expected


def test_report_window_months_and_filing_day():
    window = ReportWindow.parse("2024-12-15", "2025-2-1")
    assert window.months == [date(2024, 12, 1), date(2025, 1, 1)]
    assert (window.calendar_months, window.filing_day) == (2, date(2025, 1, 31))
    assert ReportWindow.parse("2025-05-02", "2025-05-15").filing_day == date(
        2025, 5, 15
    )
    assert ReportWindow.up_to("2025-08-31").start == date(2025, 2, 28)


@pytest.mark.parametrize("places", [1, 2])
def test_ratios_are_rounded_exactly_half_to_even(spark, places):
    amounts = st.decimals(-(10**12), 10**12, places=10)
    pairs = generate_examples(st.tuples(amounts, amounts), 200)
    near_ties = [
        ("0.03", "6"),
        ("0.0300000001", "6"),
        ("-0.09", "6"),
        ("1", "4"),
        ("1", "0"),
    ]
    pairs += [(Decimal(a), Decimal(b)) for a, b in near_ties]
    actual = evaluate_pairs(
        spark, lambda a, b: money.rounded_ratio(a, b, places), pairs, TOTAL
    )
    assert actual == [
        round(Fraction(a) / Fraction(b), places) if b else None for a, b in pairs
    ]


def test_adding_totals_preserves_decimal_scale(spark):
    pairs = [(Decimal("123456789012345.0000000001"), Decimal("0.0000000002"))]
    assert evaluate_pairs(spark, money.add, pairs, TOTAL) == [
        Decimal("123456789012345.0000000003")
    ]


def test_currency_formatting(spark):
    amounts = [
        Decimal(text)
        for text in ["1234.5", "-5", "0.125", "0.135", "-0.001", "-1999.9"]
    ]
    with_cents = ["$1,234.50", "$-5.00", "$0.12", "$0.14", "$0.00", "$-1,999.90"]
    without_cents = ["$1,234", "$-5", "$0", "$0", "$0", "$-1,999"]
    assert evaluate(spark, money.dollars_and_cents, amounts, TOTAL) == with_cents
    assert evaluate(spark, money.whole_dollars, amounts, TOTAL) == without_cents


def test_parse_amount_accepts_only_valid_numbers(spark):
    valid = {
        "1e3": 1000,
        "-.5": Decimal("-0.5"),
        "-0.00000000005": Decimal("-1E-10"),
        "1E-99": 0,
    }
    invalid = dict.fromkeys(
        ["NaN", "Infinity", "1,5", " 1", "1\n", "1d", "1e99", "٣", "", None]
    )
    texts = [*valid, *invalid]
    assert (
        dict(zip(texts, evaluate(spark, money.parse_amount, texts))) == valid | invalid
    )


def test_path_decoding_matches_unquote_plus(spark):
    tokens = ["%", "%2", "%2F", "%25", "%C3", "%a9", "%ED", "%A0", "%F0", "%9F", "%80"]
    tokens += ["%E0", "%F4", "+", "/", "é", "🙂", "A", "z", "-"]
    texts = generate_examples(
        st.lists(st.sampled_from(tokens), max_size=8).map("".join), 1000
    )
    expected = {text: unquote_plus(text.lstrip("/")) for text in texts}
    assert dict(zip(texts, evaluate(spark, paths.decoded_key, texts))) == expected


def test_media_type_uses_last_extension(spark):
    known = {"a/b.txt": "text/plain", "a.b.JSON": "application/json"}
    unknown = dict.fromkeys(
        ["a.txt/b", "txt", ".txt", "..txt", "a.", "a.xyz"], paths.UNKNOWN_TYPE
    )
    keys = [*known, *unknown]
    assert dict(zip(keys, evaluate(spark, paths.media_type, keys))) == known | unknown


def test_base64_has_no_line_breaks(spark):
    contents = [b"", bytes(range(256)) * 3]
    expected = [base64.b64encode(content).decode() for content in contents]
    assert evaluate(spark, paths.unbroken_base64, contents, pa.binary()) == expected


def test_cidr_ranges_ignore_host_bits(spark):
    cidrs = generate_examples(
        st.builds("{}/{}".format, st.ip_addresses(v=4), st.integers(0, 32)), 200
    )
    cidrs.append("192.0.2.7")
    networks = [ipaddress.ip_network(cidr, strict=False) for cidr in cidrs]
    expected = [
        {"low": int(network[0]), "high": int(network[-1])} for network in networks
    ]
    assert evaluate(spark, addresses.address_range, cidrs) == expected


def test_malformed_addresses_and_ranges_are_null(spark):
    texts = [
        "1.2.3",
        "1.2.3.256",
        "01.2.3.4",
        "1.2.3.4\n",
        "1.2.3.4/33",
        "1.2.3.4/",
        "::1",
        None,
    ]
    assert evaluate(spark, addresses.address_number, texts) == [None] * len(texts)
    assert evaluate(spark, addresses.address_range, texts) == [None] * len(texts)


def test_folder_name_prevents_path_traversal_and_hidden_directories(spark):
    values = ["007", "..", "a/b", "_a", ".a", "", "é", "x" * 300, None]
    names = evaluate(spark, basics.folder_name, values)
    assert names[0] == "007" and len(set(names)) == len(values)
    assert all(
        name.startswith("~") and "/" not in name and len(name) < 50
        for name in names[1:]
    )
