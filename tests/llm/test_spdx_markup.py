"""Tests for SPDX template parsing. The license and its copyright holders are fictional."""

import pytest

from opstally.llm.license_scan import LicenseMatcher, scan_licenses
from opstally.llm.spdx_markup import parse_spdx_template
from tests.llm.corpora import make_documents
from tests.support import collect_records

TEMPLATE = parse_spdx_template(
    "teapot",
    """<<beginOptional>>The <<beginOptional;name="size">>Little <<endOptional>>Teapot License
    <<endOptional>>Granted by <<var;name="the holder";original="<year> <owner>";match=".+">>.
    <<var;name="bullet";original="1.";match=".{0,3}">> You may [freely] pour this
    <<var;name="work";original="tea";match="tea|herbal brew">> <<var;name="when";original="";
    match="(now|later)?">> without EXPRESS<<beginOptional>>ED<<endOptional>> <consent>.""",
    most_words=4,
)
TEXT = "Granted by 2024 Zoë Example Ltd. a) You may freely pour this tea without express consent"


@pytest.mark.parametrize(
    "old, new, accepted",
    [
        ("Granted", "The Teapot License\n\nGranted", True),
        ("this tea", "this herbal brew later", True),
        ("express", "expressed", True),
        ("2024 Zoë Example Ltd. a)", "", True),
        ("this tea", "this coffee", False),
        ("express", "express ed", False),
        ("may freely", "may not freely", False),
        ("freely ", "", False),
        ("Ltd.", "and Sons Ltd.", False),
    ],
)
def test_only_variable_and_optional_regions_may_differ(old, new, accepted):
    assert (
        bool(LicenseMatcher([TEMPLATE]).scan(TEXT.replace(old, new).encode())[1])
        == accepted
    )


def test_scan_captures_regions_and_scores_optional_text(spark):
    rows = [(1, f"Lead. The Little Teapot License. {TEXT}"), (2, TEXT), (3, None)]
    titled, untitled, null_text = collect_records(
        scan_licenses(make_documents(spark, rows), [TEMPLATE]).sort("doc_id")
    )
    assert [row["labels"] for row in (titled, untitled, null_text)] == [
        ["teapot"],
        ["teapot"],
        [],
    ]
    assert 0 < untitled["score"] < titled["score"] <= 1
    assert (
        dict(untitled["matches"][0]["regions"])["the_holder"] == "2024 Zoë Example Ltd"
    )


def test_region_word_limit_expands_to_fit_original_text():
    text = 'by <<var;name="who";original="a \\"b\\" >> c";match=".+">> only'
    assert (
        parse_spdx_template("own", text, most_words=1).markup == "by <<who 0-3>> only"
    )


@pytest.mark.parametrize("text", ["", 'a <<var;name="x">>', "a <<beginOptional>> b"])
def test_rejects_malformed_templates(text):
    with pytest.raises(ValueError):
        LicenseMatcher([parse_spdx_template("broken", text)])
