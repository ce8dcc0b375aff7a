import re
import string

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from opstally.llm import license_scan, queries
from opstally.llm.license_templates import TEMPLATES, Template
from opstally.llm.token_automata import TokenAutomaton, split_lowercase_words
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS_WITH_IDS,
    make_documents,
    make_edge_case_documents,
)
from tests.support import read_rows, collect_records

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
MATCHER = license_scan.LicenseMatcher(TEMPLATES)

# The copyright holders in these license texts are fictional.
MIT = """Copyright (c) 2021 Zoë Example & Sons

Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software"""
BSD = """ * Redistribution and use in source and binary forms, with or without modification, are
 * permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice, this list of
 *    conditions and the following disclaimer.
 * 2. Redistributions in binary form must reproduce the above copyright notice, this list of
 *    conditions and the following disclaimer in the documentation and/or other materials provided
 *    with the distribution. {}
 * THIS SOFTWARE IS PROVIDED BY THE REGENTS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
 * WARRANTIES ARE DISCLAIMED."""
ENDORSEMENT_CLAUSE = """3. Neither the name of Example Labs nor the names of its contributors may be used
to endorse or promote products derived from this software without specific prior written
permission."""
ADVERTISING_CLAUSE = """3. All advertising materials mentioning features or use of this software must
display the following acknowledgement: This product includes software developed by Example Labs."""
AUTHOR_CLAUSE = """3. The name of the author may not be used to endorse or promote products derived from
this software without specific prior written permission."""
ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted{}. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL
WARRANTIES"""
NOTICE_CLAUSE = """, provided that the above copyright notice and this permission notice appear in all
copies"""


def find_match_spans(template, text):
    return [
        (m.start, m.end)
        for m in TokenAutomaton(template).find(split_lowercase_words(text.encode()))
    ]


def labels(text):
    return {match["label"] for match in MATCHER.scan(text.encode())[1]}


def joined(parts):
    return " ".join(markup for markup, _ in parts), "".join(
        pattern for _, pattern in parts
    )


# Each strategy pairs template markup with an equivalent regex over single-letter words.
LITERALS = st.sampled_from("abc").map(lambda word: (word, word))
GAPS = st.sampled_from(
    [("<<x 0-2>>", ".{0,2}"), ("<<y 1-1>>", "."), ("<<z 2-3>>", ".{2,3}")]
)
REGIONS = st.recursive(
    LITERALS | GAPS,
    lambda inner: st.lists(inner, max_size=3).map(joined)
    | inner.map(lambda region: (f"[[ {region[0]} ]]", f"(?:{region[1]})?"))
    | st.builds(
        lambda a, b: ("{{ %s | %s }}" % (a[0], b[0]), f"(?:{a[1]}|{b[1]})"),
        inner,
        inner,
    ),
    max_leaves=6,
)


@settings(max_examples=400, deadline=None, derandomize=True)
@given(st.tuples(REGIONS, LITERALS, REGIONS).map(joined), st.text("abcd", max_size=12))
def test_automaton_matches_equivalent_regex(template, text):
    markup, pattern = template
    spans = find_match_spans(markup, " ".join(text))
    assert bool(spans) == bool(re.search(pattern, text))
    assert all(re.fullmatch(pattern, text[start:end]) for start, end in spans)
    assert not spans or TokenAutomaton(markup).mandatory <= {
        word.encode() for word in text
    }


def test_reports_most_complete_match_once_per_occurrence():
    assert find_match_spans("a a", "a a a b a a") == [(0, 2), (1, 3), (4, 6)]
    assert find_match_spans("[[x]] a [[b [[c]] ]]", "x a b c d a b a c") == [
        (0, 4),
        (5, 7),
        (7, 8),
    ]
    assert find_match_spans("<<who 0-3>> a <<what 1-3>>", "p q a r s t") == [(2, 4)]


@pytest.mark.parametrize(
    "markup",
    [
        "",
        "[[a]]",
        "<<x 1-2>>",
        "{{a|<<x 1-1>>}}",
        "a [[b",
        "b]]",
        "{{b]]",
        "a <<x 2-1>>",
        "a <<x",
    ],
)
def test_rejects_malformed_markup_and_templates_without_required_words(markup):
    with pytest.raises(ValueError):
        TokenAutomaton(markup)


def test_match_includes_span_and_captured_regions():
    text = f"Ünrelated 😀 lead.\n{MIT}. The end."
    (match,) = MATCHER.scan(text.encode())[1]
    assert text[match["start"] : match["end"]] == MIT
    assert dict(match["regions"]) == {
        "copyright": "2021 Zoë Example & Sons",
        "work": "this software and\nassociated documentation files",
    }
    match_without_copyright = MATCHER.scan(MIT.partition("\n")[2].encode())[1][0]
    assert 0.5 < match_without_copyright["coverage"] < match["coverage"] < 1


def test_requires_exact_mandatory_wording_but_ignores_formatting():
    assert labels(MIT.upper().replace("\n", "\r\n# ")) == {"mit"}
    assert labels(MIT.replace("without restriction", "with restriction")) == set()
    assert labels(MIT.replace("sublicense, ", "")) == set()
    assert labels(MIT.replace("to any person", "to any natural person")) == set()
    assert (
        labels(MIT.replace("this software", "this " + "very " * 9 + "software"))
        == set()
    )


def test_unicode_punctuation_preserves_matches_and_word_offsets():
    unicode_license = MIT.replace('"Software"', "“Software”").replace(
        " a ", "\N{NO-BREAK SPACE}a "
    )
    text = f"Über «alles»—{unicode_license}… The end."
    n_words, (match,) = MATCHER.scan(text.encode())
    assert text[match["start"] : match["end"]] == unicode_license
    assert dict(match["regions"])["copyright"] == "2021 Zoë Example & Sons"
    assert n_words == len(split_lowercase_words(text.encode()))
    assert (match["start_word"], match["end_word"]) == (1, n_words - 2)
    non_breaking_text = "CC\N{NO-BREAK SPACE}BY\N{NON-BREAKING HYPHEN}NC"
    assert labels(non_breaking_text) == set() and labels(
        f"{non_breaking_text} 4.0"
    ) == {"cc-by-nc"}
    custom_matcher = license_scan.LicenseMatcher(
        [Template("house", "text", "given “as is”")]
    )
    assert len(custom_matcher.scan(b'Given "as is".')[1]) == 1


@pytest.mark.parametrize(
    "text, expected",
    [
        (BSD.format(""), {"bsd-2-clause"}),
        (BSD.format(ENDORSEMENT_CLAUSE), {"bsd-3-clause"}),
        (BSD.format(AUTHOR_CLAUSE), {"bsd-3-clause"}),
        (BSD.format(AUTHOR_CLAUSE.replace("may not", "may")), set()),
        (BSD.format(f"{ADVERTISING_CLAUSE} {ENDORSEMENT_CLAUSE}"), {"bsd-4-clause"}),
        (ISC.format(""), {"0bsd"}),
        (ISC.format(NOTICE_CLAUSE), {"isc"}),
        (ISC.format(", except to competitors"), set()),
        (
            "under the GNU Library General Public License, version 2 of the License",
            {"lgpl-2"},
        ),
        ("GNU LESSER GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007", {"lgpl-3"}),
        (
            "under the terms of the GNU Free Documentation License, Version 1.3",
            {"gfdl-1.3"},
        ),
        (BSD.format("3. It may not be used for evil."), set()),
        ("licensed under the GNU General Public License, version 3.", {"gpl-3"}),
        ("under the terms of the GNU Lesser General Public Licence v2.1", {"lgpl-2.1"}),
        (
            "a Creative Commons Attribution-ShareAlike 4.0 International License",
            {"cc-by-sa"},
        ),
        ("CC BY-NC-SA 3.0", {"cc-by-nc", "cc-by-nc-sa"}),
        ("// SPDX-License-Identifier: MPL-2.0", {"mpl-2"}),
        (
            "She wrote about the GNU General Public License while at MIT. Cc by Friday.",
            set(),
        ),
    ],
)
def test_distinguishes_related_licenses(text, expected):
    assert labels(text) == expected


def test_scans_edge_case_documents_without_truncation(spark):
    results = collect_records(
        license_scan.scan_licenses(make_edge_case_documents(spark))
    )
    assert sorted((row["doc_id"], row["n_words"]) for row in results) == sorted(
        (doc_id, len((text or "").split()))
        for doc_id, text, *_ in EDGE_CASE_ROWS_WITH_IDS
    )
    assert {
        (len(row["matches"]), len(row["labels"]), row["score"]) for row in results
    } == {(0, 0, 0)}
    custom_templates = [Template("house", "notice", "for {{staff|members}} [[only]]")]
    long_document = make_documents(spark, [(1, f"{LONG_TEXT} For staff")])
    (long_result,) = collect_records(
        license_scan.scan_licenses(long_document, custom_templates)
    )
    assert (long_result["labels"], long_result["matches"][0]["start_word"]) == (
        ["house"],
        120_000,
    )
    assert long_result["score"] == pytest.approx(2 / 3)
    assert collect_records(license_scan.scan_licenses(make_documents(spark, []))) == []


def test_job_finds_all_occurrences_of_base_phrases(spark, sample_dir, tmp_path):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(sample_dir, "documents")]
    edge_case_texts = [
        "cc by nc/CC_BY\x00NC cc by nc4 ücc by nc cc by nc",
        "under under the MIT license: Apache\nLicense Version 2.0, apache license version 20",
        "Under the M\u0130T license; \u212a \U0001f600 ² cc-by-nc",
        None,
    ]
    rows += enumerate(edge_case_texts, -len(edge_case_texts))
    make_documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    results_by_id = {
        row["doc_id"]: row
        for row in collect_records(queries.license_findings(spark, str(tmp_path)))
    }
    assert len(results_by_id) == len(rows)
    for doc_id, text in rows:
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER)
        )
        matches = [
            (start, PHRASES[phrase])
            for start in range(len(words))
            for phrase in {" ".join(words[start : start + size]) for size in (3, 4)}
            & PHRASES.keys()
        ]
        starts, expected_labels, row = (
            [start for start, _ in matches],
            {label for _, label in matches},
            results_by_id[doc_id],
        )
        assert (row["n_words"], row["n_base"]) == (len(words), len(matches))
        assert row["first_word"] == min(starts, default=None)
        assert row["last_word"] == max(starts, default=None)
        assert row["base_labels"] == ",".join(sorted(expected_labels))
        assert (
            expected_labels <= set(row["labels"].split(",")) and 0 <= row["score"] <= 1
        )
        assert ("gpl-3" in row["labels"]) == (
            "General Public License, version 3" in (text or "")
        )
