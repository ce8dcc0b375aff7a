"""Batch encoding with a ``tokenizers`` file, several times faster than encoding text by text.

Common BPE tokenizers pre-tokenize with a regex and never merge across the resulting boundaries.
For these, a batch is split into fragments at guaranteed boundaries, each distinct fragment is
encoded once, and the results are concatenated. Token ids and offsets are identical to those from
encoding the whole text. For any other tokenizer, texts are encoded without splitting.

Special token strings are treated as ordinary text, so a document cannot inject special tokens.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from opstally.llm.batches import to_binary_array, flatten_bytes, lengths_to_offsets
from opstally.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

CHUNK_BYTES = 4 << 20
_MAX_CACHED_FRAGMENTS = 1 << 20
_MAX_CACHED_FRAGMENT_LENGTH = 32

# Normalizer and pre-tokenizer steps of the two tokenizer families for which splitting is safe.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
}
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_TOKENIZER_FAMILIES = {
    "verbatim": [{**_BYTE_LEVEL, "use_regex": True}],
    "lower_case_words": [
        {"type": "NFC"},
        {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
        {"type": "Lowercase"},
        {**_WORD_SPLIT, "invert": True},
        {**_BYTE_LEVEL, "use_regex": False},
    ],
}
_PLAIN_WORD_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
# Byte-level vocabularies map non-printable bytes, in order, to code points starting at U+0100.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_UNICODE = "".join(
    chr(
        0x100 + _NON_PRINTABLE_BYTES.index(byte)
        if byte in _NON_PRINTABLE_BYTES
        else byte
    )
    for byte in range(256)
)


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class BroadcastEncoder:
    """Reads a tokenizer file on the driver and broadcasts it to the executors."""

    def __init__(self, spark: SparkSession, path: str):
        definition = Path(path).read_text(encoding="utf-8")
        self.largest_id = max(Tokenizer.from_str(definition).get_vocab().values())
        self._family = _detect_tokenizer_family(json.loads(definition))
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    def get(self) -> Encoder:
        """Return this worker's encoder, stored on the broadcast so its cache persists across tasks."""
        state = self._shared.value
        if "encoder" not in state:
            # Spark already runs one task per core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            state["encoder"] = Encoder(
                Tokenizer.from_str(state["definition"]), self._family
            )
        return state["encoder"]


class Encoder:
    """Encodes Arrow arrays of non-null texts into flat arrays with an offset per text."""

    def __init__(self, tokenizer: Tokenizer, family: str | None):
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        model = tokenizer.model
        if family:
            # Disable the model's cache: it would see each fragment only once and halves throughput.
            model._resize_cache(0)

        def encode_ids(fragment: str) -> bytes:
            if family and _PLAIN_WORD_PATTERN.fullmatch(fragment):
                # Fast path: a plain word needs no splitting, and a direct model call is 3x faster.
                word = fragment if family == "verbatim" else fragment.lstrip().lower()
                tokens = model.tokenize(
                    word.encode().decode("latin-1").translate(_BYTE_TO_UNICODE)
                )
                return array("I", [token.id for token in tokens]).tobytes()
            [encoding] = tokenizer.encode_batch_fast(
                [fragment], add_special_tokens=False
            )
            return array("I", encoding.ids).tobytes()

        def encode_spans(fragment: str) -> bytes:
            encoding = tokenizer.encode(fragment, add_special_tokens=False)
            return array("I", chain.from_iterable(encoding.offsets)).tobytes()

        self._may_cut = family is not None
        self._ids = _BoundedCache(encode_ids)
        self._spans = _BoundedCache(encode_spans)

    def ids(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return all token ids, with ``end_id`` appended to each text, and each text's offset."""
        fragments, text_starts = self._fragments(texts)
        packed, offsets = self._ids.for_each(fragments)
        offsets = offsets[text_starts] // 4
        ids = np.insert(packed.view(np.uint32), offsets[1:], end_id)
        return ids, offsets + np.arange(len(offsets))

    def spans(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return token starts and ends in the concatenated texts, and each text's first token index."""
        fragments, text_starts = self._fragments(texts)
        packed, offsets = self._spans.for_each(fragments)
        offsets //= 8
        base_offsets = np.repeat(
            lengths_to_offsets(pc.utf8_length(fragments).to_numpy())[:-1],
            np.diff(offsets),
        )
        bounds = packed.view(np.uint32)
        return (
            base_offsets + bounds[0::2],
            base_offsets + bounds[1::2],
            offsets[text_starts],
        )

    def _fragments(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the fragments of all texts and the index of each text's first fragment."""
        data, offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._may_cut:
            is_boundary[:-2] = _is_word_start(data[:-1], data[1:])
            # Ignore matches on a text's last byte, since the next byte belongs to another text.
            is_boundary[offsets[1:] - 1] = False
            # Unlike a space, a newline is not attached to the following word.
            is_boundary[1:] |= is_boundary[:-1] & (data == ord("\n"))
            is_boundary[1:-1] |= _is_letter_end(data[:-1]) & _is_digit_or_punctuation(
                data[1:]
            )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return to_binary_array(data, boundaries).view(pa.string()), np.searchsorted(
            boundaries, offsets
        )


class _BoundedCache:
    """Memoizes a fragment encoder in a size-limited cache that needs no bookkeeping on hits."""

    def __init__(self, encode: Callable[[str], bytes]):
        self._encode = encode
        self._known: dict[bytes, bytes] = {}

    def for_each(self, fragments: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode each fragment and return the concatenated results with their byte offsets."""
        dict_encoded = fragments.view(pa.binary()).dictionary_encode()
        cache = self._known
        distinct = dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        results = list(map(cache.get, distinct))
        for i in [i for i, result in enumerate(results) if result is None]:
            results[i] = self._encode(distinct[i].decode())
            if len(distinct[i]) <= _MAX_CACHED_FRAGMENT_LENGTH:
                cache[distinct[i]] = results[i]
        # Frequent fragments tend to be cached early, so evict the newest entries to 75% capacity.
        if len(cache) > _MAX_CACHED_FRAGMENTS:
            for _ in range(len(cache) - _MAX_CACHED_FRAGMENTS * 3 // 4):
                cache.popitem()
        return flatten_bytes(
            pa.array(results, pa.large_binary()).take(dict_encoded.indices)
        )


def _is_word_start(byte: np.ndarray, next_byte: np.ndarray) -> np.ndarray:
    """Flag each space or newline followed by a character that cannot be whitespace.

    In UTF-8, non-ASCII whitespace starts with one of the bytes C2, E1, E2 or E3.
    """
    is_non_space = (
        (next_byte > 0x20)
        & (next_byte != 0xC2)
        & ((next_byte < 0xE1) | (next_byte > 0xE3))
    )
    return ((byte == ord(" ")) | (byte == ord("\n"))) & is_non_space


def _is_letter_end(data: np.ndarray) -> np.ndarray:
    """Flag the last byte of each ASCII or Latin-1 letter, excluding × (C3 97) and ÷ (C3 B7)."""
    case_folded = data | 0x20
    is_end = (case_folded >= ord("a")) & (case_folded <= ord("z"))
    is_end[1:] |= (data[:-1] == 0xC3) & (case_folded[1:] != 0xB7)
    return is_end


def _is_digit_or_punctuation(byte: np.ndarray) -> np.ndarray:
    return (byte >= ord("!")) & (byte <= ord("@"))


def _detect_tokenizer_family(definition: dict) -> str | None:
    def get_steps(key: str, list_key: str) -> list[dict]:
        return (
            definition[key].get(list_key, [definition[key]])
            if definition.get(key)
            else []
        )

    model = definition["model"]
    added_tokens = definition.get("added_tokens", [])
    if (
        model.get("type") != "BPE"
        or model.get("dropout")
        or not all(t["special"] for t in added_tokens)
    ):
        return None
    steps = get_steps("normalizer", "normalizers") + get_steps(
        "pre_tokenizer", "pretokenizers"
    )
    return next(
        (
            family
            for family, expected in _TOKENIZER_FAMILIES.items()
            if steps == expected
        ),
        None,
    )
