"""All names, addresses, numbers and secrets in this file are synthetic test data."""

import ipaddress
import random
import re
from collections import Counter, defaultdict

import pytest

from opstally.llm import queries
from opstally.llm.entities import find_mentions, iban_remainder, luhn_remainder
from opstally.llm.lookalikes import (
    SurrogateGenerator,
    format_capacity,
    generate_value,
    infer_format,
    widen_format,
)
from opstally.llm.name_finding import SURE, find_name_candidates
from opstally.llm.person_names import GENDER_BY_NAME, infer_gender
from opstally.llm.surrogates import replace_personal_data, rewrite_text
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS_WITH_IDS,
    make_documents,
    make_edge_case_documents,
)
from tests.support import read_rows, collect_records, session_settings, collect_tuples

KEY = b"a key for tests"


def get_surrogates(text, key=KEY):
    rewritten, spans = rewrite_text(text, SurrogateGenerator(key), {})
    return [rewritten[start:end] for _, start, end in spans]


def rewrite_with_spark(spark, texts):
    result_df = replace_personal_data(
        make_documents(spark, list(enumerate(texts))), KEY
    )
    return [text for _, text in sorted(collect_tuples(result_df, "doc_id", "text"))]


def rewrite_locally(texts):
    generator = SurrogateGenerator(KEY)
    evidence = defaultdict(list)
    formats = {}
    for candidate in [
        candidate for text in texts for candidate in find_name_candidates(text)
    ]:
        evidence[candidate.person].append(candidate.evidence)
    people = {
        name for name, votes in evidence.items() if SURE in votes or sum(votes) > 0
    }
    for text in texts:
        for mention in find_mentions(
            text, [c for c in find_name_candidates(text) if c.person in people]
        ):
            kind, value = mention.kind, mention.value
            formats[generator.digest(kind, value), kind, value] = infer_format(
                kind, value
            )
    used_values = {value for *_, value in formats}
    assignments = {}
    for attempts in [0], range(1, 10_000):
        for (entity, kind, _), value_format in sorted(formats.items()):
            for attempt in () if entity in assignments else attempts:
                if (
                    value := generator.draw(entity, kind, value_format, attempt)
                ) not in used_values:
                    used_values.add(value)
                    assignments[entity] = {"shape": value_format, "attempt": attempt}
                    break
    person_digests = {generator.digest("person", name) for name in people}
    return [
        rewrite_text(text, generator, assignments, person_digests)[0] for text in texts
    ]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            "(Jo.doe7@mail.example.org)",
            r"[A-Z][a-z]\.[a-z]{3}\d@[a-z]{4}\.[a-z]{7}\.org",
        ),
        ("почта@пример.рф", r"[а-я]{5}@[а-я]{6}\.рф"),
        ("call +1 (202) 555-0143.", r"\+1 \(\d{3}\) \d{3}-\d{4}"),
        ("+49 30 5550123", r"\+49 \d\d \d{7}"),
        ("٢٠٢-٥٥٥-٠١٤٣", r"[٠-٩]{3}-[٠-٩]{3}-[٠-٩]{4}"),
        ("4111 1111 1111 1111", r"4\d{3}( \d{4}){3}"),
        ("000-12-3456", r"\d{3}-\d\d-\d{4}"),
        ("at 192.0.2.17.", r"\d{3}\.\d\.\d\.\d\d"),
        ("2001:db8:0:1::7", r"2001:db8:[0-9a-f:]+"),
        ("GB82 WEST 1234 5698 7654 32", r"GB\d\d [A-Z]{4}( \d{4}){3} \d\d"),
        ('token = "00ff00ff00ff00ff"', r"[0-9a-f]{16}"),
        ("password: Madeup-2024", r"[A-Z][a-z]{5}-\d{4}"),
        ("Dr. Quill", r"[A-Z][a-z]+"),
        ("call 202 555 0143 today", r"\d{3} \d{3} \d{4}"),
        ("Authorization: Bearer madeup0123456789", r"[a-z]{6}\d{10}"),
        ("postgres://admin:Made!up7@db.example.org/x", r"[A-Z][a-z]{3}![a-z]{2}\d"),
        ("at 12 Old Quill Street, upstairs", r"[1-9]\d [A-Z][a-z]+ [A-Z][a-z]+"),
    ],
)
def test_surrogates_preserve_format_and_script_and_depend_on_key(text, expected):
    [surrogate] = get_surrogates(text)
    assert re.fullmatch(expected, surrogate) and surrogate not in text
    assert get_surrogates(text, b"another key") != [surrogate]


@pytest.mark.parametrize(
    "text",
    [
        "Version 1.2.3.4.5 came on 2024-11-05 at 10:15:30:00, for 1,234.50.",
        "Pi is 3.14159265358979323, says the General Public License.",
        "Sums: 17 202 555 1043 88. The Bearer instruments-and-bonds lie 3 Streets away.",
        "Mary had a little lamb. The secret: patience. Meet @ noon, std::vector.",
        "ISBN 9780306406157 at 1704067200000 or 1704067200000000, order 4111111111111112.",
        "However, John stayed. Thanks, Mary. In Paris, Peter uses MS Word.",
    ],
)
def test_ordinary_text_has_no_false_positives(text):
    assert not find_mentions(text)


def test_surrogates_preserve_checksum_validity():
    text = "cards 4111111111111111, 4111111111111112 and GB82WEST12345698765432"
    valid_card, invalid_card, iban = get_surrogates(text)
    assert not luhn_remainder(valid_card) and luhn_remainder(invalid_card)
    assert iban_remainder(iban) == 1


def test_names_preserve_gender_script_and_coreference():
    given, family, titled_family, standalone_given, spouse_given, spouse_family = (
        get_surrogates(
            "Mary Quill met us. Ms. Quill, whom we call Mary, is married to Peter Quill."
        )
    )
    assert (GENDER_BY_NAME[given.lower()], GENDER_BY_NAME[spouse_given.lower()]) == (
        "female",
        "male",
    )
    assert (
        given == standalone_given
        and family == titled_family == spouse_family != "Quill"
    )

    female_given, female_family, male_given, male_family = get_surrogates(
        "Ольга Лесникова и Иван Лесников"
    )
    assert (
        GENDER_BY_NAME[female_given.lower()],
        GENDER_BY_NAME[male_given.lower()],
    ) == ("female", "male")
    assert (
        re.fullmatch("[А-Я][а-я]+ов", male_family)
        and female_family == male_family + "а"
    )


@pytest.mark.parametrize(
    ("text", "given", "family"),
    [
        (
            "Dr. Zuri Quill met us. Quill left, Zuri stayed.",
            ["Zuri"] * 2,
            ["Quill"] * 2,
        ),
        ("Prof. Dr. Quill", [], ["Quill"]),
        ("Mary Zuri Quill", ["Mary", "Zuri"], ["Quill"]),
        ("Peter van der Quill", ["Peter"], ["Quill"]),
        ("Hello, my name is Zuri Quill.", ["Zuri"], ["Quill"]),
        ("Mr. Quill Mrs. Tarn", [], ["Quill", "Tarn"]),
    ],
)
def test_detects_all_name_parts(text, given, family):
    name_parts = [
        (mention.kind, text[mention.start : mention.end])
        for mention in find_mentions(text)
    ]
    assert [name for kind, name in name_parts if kind == "given_name"] == given
    assert [name for kind, name in name_parts if kind == "family_name"] == family


def test_infers_gender_of_uncommon_names_from_corpus_titles(spark):
    texts = [
        "Ms Zuri Quill",
        "Mrs Zuri Tarn",
        "Mr Zuri Tarn",
        "Dr Zuri Quill",
        "Mr Kuma Quill",
    ]
    texts += [
        f"{title} {name} Tarn" for name in ("Noor", "Sasha") for title in ("Mr", "Ms")
    ]
    names = [text.split()[1].lower() for text in rewrite_with_spark(spark, texts)]
    assert len(set(names[:4])) == 1
    assert (GENDER_BY_NAME[names[0]], GENDER_BY_NAME[names[4]]) == ("female", "male")
    # When the title counts tie, gender is inferred from the name's suffix.
    assert [GENDER_BY_NAME[name] for name in names[5:]] == [
        "male",
        "male",
        "female",
        "female",
    ]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("Kevin Brown", "[A-Z][a-z]+ [A-Z][a-z]+"),
        ("Mohammed Hassan", "[A-Z][a-z]+ [A-Z][a-z]+"),
        ("JOHN SMITH", "[A-Z]+ [A-Z]+"),
        ("Smith, John", "[A-Z][a-z]+ [A-Z][a-z]+"),
        ("as Tunde Okafor wrote", "[A-Z][a-z]+ [A-Z][a-z]+"),
        ("Regards,\nTUNDE OKAFOR", "[A-Z]+ [A-Z]+"),
        ("ask Tunde K. Okafor", "[A-Z][a-z]+ [A-Z][a-z]+"),
        ("Mr. 王伟", "[一-龥] [一-龥]"),
        ("请找李秀英女士。", "[一-龥] [一-龥]{2}"),
        ("قال الدكتور سمير حداد", "[ء-ي]+ [ء-ي]+"),
        ("Dr. محمد حسن", "[ء-ي]+ [ء-ي]+"),
    ],
)
def test_detects_names_by_pattern_and_context_in_any_case_or_caseless_script(
    text, expected
):
    parts = get_surrogates(text)
    assert re.fullmatch(expected, " ".join(parts))


def test_name_detected_in_one_document_is_replaced_across_corpus(spark):
    cases = [
        ("Dr. Tunde Okafor", "Dr. {0} {1}"),
        ("in Tunde Okafor again, and Okafor left", "in {0} {1} again, and {1} left"),
        ("OKAFOR, TUNDE", "{3}, {2}"),
        ("Okafor alone could be anyone", "Okafor alone could be anyone"),
    ]
    other_texts = [
        "I met Zuri Quill.",
        "ZURI QUILL",
        "李秀英女士",
        "我和李秀英去李村",
        "السيد سمير حداد",
    ]
    place_texts = [
        "I like Buenos Aires",
        "we live in Buenos Aires",
        "near Buenos Aires",
    ]
    texts = (
        [text for text, _ in cases]
        + other_texts
        + ["جاء سمير حداد اليوم"]
        + place_texts
    )
    (
        *latin,
        sentence,
        uppercase,
        chinese_titled,
        chinese_plain,
        arabic_titled,
        arabic_plain,
    ) = (actual := rewrite_with_spark(spark, texts))[:-3]
    _, given, family = latin[0].split()
    assert {given, family}.isdisjoint(["Tunde", "Okafor"])
    assert latin == [
        template.format(given, family, given.upper(), family.upper())
        for _, template in cases
    ]
    assert sentence == f"I met {uppercase.title()}." != other_texts[0]
    assert (
        chinese_plain == f"我和{chinese_titled[:3]}去李村" != other_texts[3]
        and infer_gender(chinese_titled[1:3]) == "female"
    )
    assert (
        arabic_plain.split()[1:3]
        == arabic_titled.split()[1:]
        != other_texts[4].split()[1:]
    )
    assert actual[-3:] == place_texts


def test_distributed_assignment_matches_local_reference(spark):
    rng = random.Random(5)
    given_names = "Mary Anna Zuri Tunde Noor John Kuma Ilse Oren".split()
    family_names = ["Quill", "Tarn"]
    templates = [
        "Dr {} {}",
        "the {} {}",
        "near {} {}",
        "see {} {}",
        "{1}, {0}",
        "{} {}-Vale",
    ]
    names = [
        rng.choice(templates).format(rng.choice(given_names), rng.choice(family_names))
        for _ in range(40)
    ]
    texts = [
        f"{name}: 1.{n // 10}.{n % 10}.{k}"
        for n, name in enumerate(names)
        for k in range(9)
    ]
    assert rewrite_with_spark(spark, texts) == rewrite_locally(texts)


@pytest.mark.parametrize(("kind", "value"), [("ipv4", "1.2.3.4"), ("email", "7@b.org")])
def test_retry_attempts_enumerate_all_values_of_a_format(kind, value):
    value_format = infer_format(kind, value)
    attempts = range(1, format_capacity(kind, value_format) + 1)
    surrogates = {
        SurrogateGenerator(KEY).draw(b"", kind, value_format, attempt)
        for attempt in attempts
    }
    assert len(surrogates) == len(attempts) and value in surrogates
    assert {infer_format(kind, surrogate) for surrogate in surrogates} == {value_format}


def test_format_widens_only_when_exhausted_and_preserves_entity_kind(spark):
    texts = [
        f"{digit}@{letter}.org" for digit in range(10) for letter in "abcdefghijklmno"
    ]
    with pytest.warns(UserWarning, match="email is used up; 40 values"):
        actual = rewrite_with_spark(spark, texts)
    assert len(set(actual + texts)) == 300
    assert Counter(map(len, actual)) == {7: 260 - 150, 8: 40}
    assert ipaddress.IPv4Address(
        SurrogateGenerator(KEY).draw(b"", "ipv4", widen_format("ipv4", "0.0.0.0"), 99)
    )
    with pytest.raises(ValueError, match="Over half"):
        widen_format("ipv4", widen_format("ipv4", "0.0.0.0"))


def test_formatting_variants_of_an_entity_share_a_surrogate():
    first, second = get_surrogates("+1 (202) 555-0143 or 202.555.0143")
    assert re.sub(r"\D", "", first)[1:] == second.replace(".", "")
    lower, upper = get_surrogates("jo@example.org or JO@EXAMPLE.ORG")
    assert lower.upper() == upper


def test_email_containing_a_name_reuses_the_name_surrogate(spark):
    texts = [
        "Mary Quill",
        "mary.quill@example.org",
        "PETER_QUILL7@EXAMPLE.ORG",
        "Tarn <peter-tarn@example.org>",
    ]
    result_df = replace_personal_data(
        make_documents(spark, list(enumerate(texts))), KEY
    )
    name, email, relative_email, colleague_email = (
        text for _, text in sorted(collect_tuples(result_df, "doc_id", "text"))
    )
    given, family = name.lower().split()
    domain = re.fullmatch(rf"{given}\.{family}@([a-z]{{7}}\.org)", email)[1]
    other_given = re.fullmatch(
        rf"([A-Z]+)_{family.upper()}\d@[A-Z]{{7}}\.ORG", relative_email
    )[1].lower()
    display_name = colleague_email.split()[0]
    assert (
        colleague_email
        == f"{display_name} <{other_given}-{display_name.lower()}@{domain}>"
    )
    assert (GENDER_BY_NAME[given], GENDER_BY_NAME[other_given]) == ("female", "male")
    assert not re.search(
        "(?i)mary|peter|quill|tarn|example",
        name + email + relative_email + colleague_email,
    )


def test_random_email_never_spells_a_name():
    letters = iter("anna.bc@d" + "wxyz.bc@d")
    value_format = infer_format("email", "info.eu@x.org")
    assert (
        generate_value("email", value_format, lambda _: next(letters))
        == "wxyz.bc@d.org"
    )


@pytest.mark.usefixtures("as_if_large")
def test_surrogates_do_not_collide_in_dense_value_spaces(spark):
    addresses = [f"1.{n // 81 + 1}.{n // 9 % 9 + 1}.{n % 9 + 1}" for n in range(500)]
    names = [f"{name.capitalize()} Quill" for name in GENDER_BY_NAME if name.isascii()]
    texts = addresses + names
    docs = make_documents(spark, list(enumerate(texts + texts)))
    actual = [
        text
        for _, text in sorted(
            collect_tuples(replace_personal_data(docs, KEY), "doc_id", "text")
        )
    ]
    assert actual[: len(texts)] == actual[len(texts) :]
    assert len(set(actual)) == len(texts)
    assert set(" ".join(actual).split()).isdisjoint(" ".join(texts).split())
    assert all(re.fullmatch(r"\d\.\d\.\d\.\d", address) for address in actual[:500])


def test_handles_edge_case_rows(spark):
    actual = collect_records(
        replace_personal_data(make_edge_case_documents(spark), KEY).orderBy("doc_id")
    )
    assert [(row["doc_id"], row["text"]) for row in actual] == [
        row[:2] for row in EDGE_CASE_ROWS_WITH_IDS
    ]
    assert all(row["spans"] == [] and row["row_key"] == "extra" for row in actual)
    assert not collect_records(replace_personal_data(make_documents(spark, []), KEY))

    long_text = LONG_TEXT + " a." * 50_000 + "1" * 50_000 + " jo@example.org"
    first, second = collect_records(
        replace_personal_data(make_documents(spark, [(1, long_text)] * 2), KEY)
    )
    assert (
        first == second
        and first["text"][:-14] == long_text[:-14]
        and "jo@" not in first["text"]
    )


def test_job_replaces_pii_and_preserves_other_text(spark, sample_dir):
    pii_pattern = re.compile(
        r'\w\S*@\S+\.\w+|\+1 \(\d+\) [\d-]+|\b\d{16}\b|\d+(?:\.\d+){3}|(?<=")\w{40}'
    )
    with session_settings(
        spark, {queries.SURROGATE_SECRET_CONF_KEY: "a secret for tests"}
    ):
        rewritten_by_id = dict(
            collect_tuples(queries.surrogate_texts(spark, sample_dir), "doc_id", "text")
        )
    for row in read_rows(sample_dir, "documents"):
        rewritten = rewritten_by_id[row["doc_id"]]
        for value in pii_pattern.findall(row["text"]):
            is_invalid_card = (
                len(value) == 16 and value.isdecimal() and luhn_remainder(value) > 0
            )
            assert (value in rewritten) == is_invalid_card
        assert pii_pattern.sub("", rewritten) == pii_pattern.sub("", row["text"])
