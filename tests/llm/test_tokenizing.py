import random

import pyarrow as pa
import pytest
from hypothesis import strategies as st
from tokenizers import pre_tokenizers

from opstally.llm.queries import BYTE_TOKENIZER_FILE, WORD_TOKENIZER_FILE
from opstally.llm.tokenizing import BroadcastEncoder, tokenizer_path
from tests.llm.corpora import reference_token_ids, load_reference_tokenizer
from tests.support import generate_examples

WHITESPACE_CHARS = [
    chr(codepoint) for codepoint in range(0x3001) if chr(codepoint).isspace()
] + ["\u180e", "\ufeff"]
EDGE_CASE_FRAGMENTS = [
    *WHITESPACE_CHARS,
    *[" ", "\n"] * 12,
    *"aZs'.,!09@_Σßİÿ\u0301\u0338—\x00中😀<=",
    "'ll",
    "Word",
]


def generate_edge_case_texts():
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(0, 14)))
        for _ in range(6_000)
    ]
    letters = " ".join(
        f"a{chr(codepoint)} {chr(codepoint)}" for codepoint in range(0x41, 0x180)
    )
    return [
        *texts,
        *generate_examples(st.text(), 300),
        letters,
        "a  <|endoftext|> b",
        "x" * 5_000,
    ]


def assert_encodes_like(encoder, tokenizer, texts):
    text_array = pa.array(["before", *texts])[1:]
    ids, id_offsets = encoder.ids(text_array, 2)
    starts, ends, span_offsets = encoder.spans(text_array)
    char_offset = 0
    for i, text in enumerate(texts):
        assert ids[id_offsets[i] : id_offsets[i + 1]].tolist() == reference_token_ids(
            tokenizer, text
        ), text
        span_slice = slice(span_offsets[i], span_offsets[i + 1])
        spans = list(
            zip(starts[span_slice] - char_offset, ends[span_slice] - char_offset)
        )
        assert spans == tokenizer.encode(text, add_special_tokens=False).offsets, text
        char_offset += len(text)


@pytest.mark.parametrize("name", [BYTE_TOKENIZER_FILE, WORD_TOKENIZER_FILE])
def test_fragment_encoding_matches_full_text_ids_and_offsets(spark, name):
    encoder = BroadcastEncoder(spark, tokenizer_path(name)).get()
    assert_encodes_like(
        encoder, load_reference_tokenizer(name), generate_edge_case_texts()
    )
    assert_encodes_like(encoder, load_reference_tokenizer(name), ["", ""])


def test_unrecognized_tokenizer_falls_back_to_full_text_encoding(spark, tmp_path):
    tokenizer = load_reference_tokenizer(BYTE_TOKENIZER_FILE)
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=True, use_regex=False
    )
    tokenizer.save(str(tmp_path / "other.json"))
    encoder = BroadcastEncoder(spark, str(tmp_path / "other.json")).get()
    assert_encodes_like(encoder, tokenizer, ["one, two\nthree", "", "four"])
