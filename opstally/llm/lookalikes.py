"""Generate format-preserving surrogate values using only the original value's format."""

from __future__ import annotations

import hmac
import ipaddress
import string
import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass, field
from random import Random

from opstally.llm.entities import iban_remainder, luhn_remainder, email_contains_name
from opstally.llm.person_names import (
    ChoiceFn,
    infer_gender,
    generate_name,
    min_name_length,
    detect_script,
)
from opstally.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

# Variable-length entity kinds, for which a longer value still has the same format.
NAME_KINDS = ("given_name", "family_name", "street")

_MAX_CAPACITY = 1 << 62
_ANY_IPV4_FORMAT = "*.*.*.*"
_OCTET_RANGES = {
    "0": range(10),
    "00": range(10, 100),
    "000": range(100, 256),
    "*": range(256),
}
_HEX_PLACEHOLDER = "#"
_ALPHABETS = {
    "LATIN": string.ascii_lowercase,
    "CYRILLIC": "абвгдежзиклмнопрстуфхцчшэюя",
    "GREEK": "αβγδεζηθικλμνξοπρτυφχψω",
}


@dataclass(frozen=True)
class SurrogateGenerator:
    """Compute the digests and surrogate values that depend on the secret key."""

    key: bytes = field(repr=False)

    def digest(self, *parts: str) -> bytes:
        return hmac.digest(self.key, "\0".join(parts).encode(), "sha256")[:16]

    def draw(self, entity: bytes, kind: str, shape: str, attempt: int) -> str:
        """Generate a candidate surrogate.

        Attempt 0 is seeded by the entity. Attempts 1 to ``format_capacity`` enumerate all values.
        """
        if not attempt:
            return generate_value(
                kind, shape, Random(self.digest("draw", entity.hex(), "0")).choice
            )
        index = self._permuted(
            attempt - 1, format_capacity(kind, shape), f"{kind} {shape}"
        )
        return generate_value(kind, shape, _MixedRadixDecoder(index).choose)

    def _permuted(self, index: int, domain_size: int, context: str) -> int:
        """Permute ``index`` within ``domain_size`` using a keyed Feistel network with cycle walking."""
        half_modulus = 1 << (domain_size.bit_length() + 1) // 2
        while True:
            left, right = divmod(index, half_modulus)
            for round_id in "1234":
                mask = (
                    int.from_bytes(self.digest("order", context, round_id, str(right)))
                    % half_modulus
                )
                left, right = right, left ^ mask
            if (index := left * half_modulus + right) < domain_size:
                return index


@dataclass
class _MixedRadixDecoder:
    """Decode an integer into a sequence of choices, one mixed-radix digit per choice."""

    number: int
    positions: int = 1

    def choose(self, options: Sequence) -> object:
        self.number, digit = divmod(self.number, len(options))
        self.positions = min(self.positions * len(options), _MAX_CAPACITY)
        return options[digit]


def infer_format(kind: str, value: str, gender: str | None = None) -> str:
    """Return the format a surrogate preserves: layout, script, gender, card network or country."""
    match kind:
        case "given_name":
            return f"{detect_script(value[0])} {gender or infer_gender(value)} {min_name_length(value)}"
        case "family_name":
            return f"{detect_script(value[0])} any {min_name_length(value)}"
        case "street":
            house_number, *names = value.split()
            return " ".join(
                [
                    _infer_layout(house_number),
                    *[detect_script(name[0]) for name in names],
                    "1",
                ]
            )
        case "email":
            address, dot, tld = value.rpartition(".")
            return _infer_layout(address) + dot + tld
        case "card":
            return (
                value[:2]
                + _infer_layout(value[2:])
                + ("" if luhn_remainder(value) else " valid")
            )
        case "iban":
            return value[:2] + _infer_layout(value[4:])
        case "ipv6":
            return ""
        case "secret" if not value.isdecimal() and set(value) <= set(
            "0123456789abcdef"
        ):
            return _HEX_PLACEHOLDER * len(value)
    return _infer_layout(value)


def generate_value(kind: str, shape: str, choose: ChoiceFn) -> str:
    """Generate a canonical value of the given kind and format, preserving checksum validity."""
    match kind:
        case "given_name" | "family_name":
            script, gender, length = shape.split()
            return generate_name(script, gender, int(length), choose)
        case "street":
            digits, *scripts, length = shape.split()
            names = [
                generate_name(script, "any", int(length), choose) for script in scripts
            ]
            return " ".join(
                [str(choose(range(10 ** len(digits[1:]), 10 ** len(digits)))), *names]
            )
        case "email":
            address, dot, tld = shape.rpartition(".")
            candidate = _fill_layout(address, choose) + dot + tld
            # Addresses containing a name are built from parts, so retry to avoid colliding with them.
            return (
                generate_value(kind, shape, choose)
                if email_contains_name(candidate)
                else candidate
            )
        case "card":
            layout, _, valid = shape.partition(" ")
            payload = layout[:2] + _fill_layout(layout[3:], choose)
            checksum_offset = 0 if valid else choose(range(1, 10))
            return payload + str((checksum_offset - luhn_remainder(payload + "0")) % 10)
        case "iban":
            country = shape[:2]
            account = _fill_layout(shape[2:], choose)
            return (
                f"{country}{98 - iban_remainder(f'{country}00{account}'):02}{account}"
            )
        case "ipv4":
            return ".".join(
                str(choose(_OCTET_RANGES[octet])) for octet in shape.split(".")
            )
        case "ipv6":
            groups = ":".join(f"{choose(range(1 << 16)):x}" for _ in range(6))
            return ipaddress.IPv6Address(f"2001:db8:{groups}").compressed
    return _fill_layout(shape, choose)


def format_capacity(kind: str, shape: str) -> int:
    """Return the number of values in a format, capped at a limit that no corpus can exhaust."""
    generate_value(kind, shape, (decoder := _MixedRadixDecoder(0)).choose)
    return decoder.positions


def widen_format(kind: str, shape: str) -> str:
    """Return a larger format of the same kind to fall back to when this one is exhausted."""
    if kind in NAME_KINDS:
        prefix, _, length = shape.rpartition(" ")
        return f"{prefix} {int(length) + 1}"
    if kind == "email":
        return shape.replace("@", "0@")
    if kind in ("phone", "secret"):
        return f"{shape}0"
    if kind == "ipv4" and shape != _ANY_IPV4_FORMAT:
        return _ANY_IPV4_FORMAT
    raise ValueError(
        f"Over half of all {kind} values of the form {shape} are in the corpus"
    )


def match_formatting(mention: str, kind: str, value: str, surrogate: str) -> str:
    """Format the surrogate for ``value`` with the case, grouping and digit script of ``mention``."""
    if kind in ("card", "iban", "phone", "ssn"):
        # Preserve any country code that precedes the value.
        chars = list(mention)
        positions = [i for i, char in enumerate(chars) if char.isalnum()][-len(value) :]
        for i, replacement in zip(positions, surrogate):
            zero_codepoint = ord(chars[i]) - unicodedata.decimal(chars[i], 0)
            chars[i] = (
                chr(zero_codepoint + int(replacement))
                if chars[i].isdecimal()
                else replacement
            )
        return "".join(chars) + surrogate[len(value) :]
    if kind == "street":
        return surrogate.title()
    if kind in NAME_KINDS:
        surrogate += mention.lower().removeprefix(value)
    if kind != "secret" and mention.isupper():
        return surrogate.upper()
    if kind != "secret" and mention[0].isupper():
        return surrogate.capitalize()
    return surrogate


def _infer_layout(value: str) -> str:
    return "".join(_substitution_alphabet(char)[0] for char in value)


def _fill_layout(layout: str, choose: ChoiceFn) -> str:
    return "".join(choose(_substitution_alphabet(char)) for char in layout)


def _substitution_alphabet(char: str) -> str:
    """Return the valid replacements for ``char``: digits, or letters of the same script and case."""
    if char == _HEX_PLACEHOLDER:
        return "0123456789abcdef"
    if char.isdecimal():
        return string.digits
    if not char.isalpha():
        return char
    script = detect_script(char)
    block_start = ord(char) & ~0x7F
    letters = _ALPHABETS.get(script) or "".join(
        candidate.lower()
        for candidate in map(chr, range(block_start, block_start + 0x80))
        if candidate.isalpha() and detect_script(candidate) == script
    )
    return letters.upper() if char.isupper() else letters
