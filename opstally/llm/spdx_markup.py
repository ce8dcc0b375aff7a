"""Parse SPDX License List markup into license templates for ``scan_licenses``.

SPDX markup wraps optional text in ``<<beginOptional>>`` and ``<<endOptional>>``. Replaceable text
is written as ``<<var;name="...";original="...";match="...">>``, where ``match`` is a
character-level regex.
"""

from __future__ import annotations

import re

from opstally.llm.license_templates import Template
from opstally.llm.token_automata import WORD_PATTERN

_RULE_PATTERN = re.compile(
    r'<<((?:var|beginOptional|endOptional)(?:"(?:\\.|[^"\\])*"|[^">])*)>>', re.S
)
_FIELD_PATTERN = re.compile(r';\s*(\w+)="((?:\\.|[^"\\])*)"', re.S)
_ALTERNATIVES_PATTERN = re.compile(r"\((?:\?:)?([\w\s,'|-]*)\)(\??)|([\w\s,'|-]*)")
_WILDCARD_PATTERN = re.compile(r"\.\{\d*,(\d+)\}")
_OPTIONAL_LETTERS_PATTERN = re.compile(r"(\w*)\[\[(\w+)\]\](\w*)")
_STRIP_MARKUP_TABLE = str.maketrans(dict.fromkeys("[]{}|<>", " "))


def parse_spdx_template(label: str, text: str, most_words: int = 40) -> Template:
    """Parse the contents of an SPDX template file into a full-text license template.

    A pattern that lists literal alternatives matches only those. Any other pattern becomes a
    wildcard that captures zero or more words under the region's name. Its word limit is derived
    from the pattern's maximum length and capped at ``most_words``, but is never lower than the word
    count of ``original``. A rule missing ``name`` or ``match`` raises ``ValueError`` here;
    unbalanced regions are rejected when the template is compiled.
    """
    parts = _RULE_PATTERN.split(text)
    parts[::2] = [literal.translate(_STRIP_MARKUP_TABLE) for literal in parts[::2]]
    parts[1::2] = [_rule_to_markup(rule, most_words) for rule in parts[1::2]]
    return Template(
        label, "text", _OPTIONAL_LETTERS_PATTERN.sub(r"{{\1\3|\1\2\3}}", "".join(parts))
    )


def _rule_to_markup(rule: str, most_words: int) -> str:
    if not rule.startswith("var"):
        return "[[" if rule.startswith("begin") else "]]"
    fields = dict(_FIELD_PATTERN.findall(rule))
    if not fields.get("name") or "match" not in fields:
        raise ValueError(f"The rule <<{rule}>> needs a quoted name and match")
    if alternatives := _ALTERNATIVES_PATTERN.fullmatch(fields["match"]):
        return (
            "{{"
            + (alternatives[1] or alternatives[3] or "")
            + ("|" if alternatives[2] else "")
            + "}}"
        )
    if wildcard := _WILDCARD_PATTERN.fullmatch(fields["match"]):
        most_words = min(most_words, (int(wildcard[1]) + 1) // 2)
    most_words = max(most_words, len(WORD_PATTERN.findall(fields.get("original", ""))))
    name = re.sub(r"\W", "_", fields["name"])
    return f"<<{name} 0-{most_words}>>"
