"""Chat template that delimits turns and escapes control strings in their content.

    <s>[SYS]Be brief.[/SYS][INST]Hello?[/INST][RESP]Hello.</s>[ROLE]tool[TEXT]42[/ROLE]

A control string in a text or role name is escaped by inserting a backslash after its first character, even if it already
has backslashes there. Escaped text never contains a control string, and removing one backslash restores the original.
"""

import re
from collections.abc import Iterator

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, regexp_replace, when

BOS_TOKEN = "<s>"
ROLE_DELIMITERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[RESP]", "</s>"),
}
OTHER_ROLE_DELIMITERS = ("[ROLE]", "[TEXT]", "[/ROLE]")
CONTROL_STRINGS = (
    BOS_TOKEN,
    *(delimiter for pair in ROLE_DELIMITERS.values() for delimiter in pair),
    *OTHER_ROLE_DELIMITERS,
)

_CONTROL_PREFIX = r"([<\[])"
_CONTROL_SUFFIX_LOOKAHEAD = (
    r"(?=\\*(?:"
    + "|".join(re.escape(control[1:]) for control in CONTROL_STRINGS)
    + "))"
)
_ESCAPE_PATTERN = re.compile(_CONTROL_PREFIX + r"\\" + _CONTROL_SUFFIX_LOOKAHEAD)
_CONTROL_PATTERN = re.compile("(" + "|".join(map(re.escape, CONTROL_STRINGS)) + ")")
_ROLE_BY_DELIMITER = {opening: role for role, (opening, _) in ROLE_DELIMITERS.items()}


def render_turn(role: Column, text: Column) -> Column:
    """Render a turn with its role delimiters. Both columns must be non-null."""
    opening, separator, closing = map(lit, OTHER_ROLE_DELIMITERS)
    turn = concat(
        opening,
        _escape_control_strings(role),
        separator,
        _escape_control_strings(text),
        closing,
    )
    for name, (opening, closing) in ROLE_DELIMITERS.items():
        turn = when(
            role == name,
            concat(lit(opening), _escape_control_strings(text), lit(closing)),
        ).otherwise(turn)
    return turn


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Yield the role and unescaped text of each turn in a formatted conversation."""
    parts = _CONTROL_PATTERN.split(formatted)
    custom_role = ""
    for delimiter, content in zip(parts[1::2], parts[2::2], strict=True):
        if delimiter == OTHER_ROLE_DELIMITERS[0]:
            custom_role = unescape(content)
        elif delimiter == OTHER_ROLE_DELIMITERS[1] or delimiter in _ROLE_BY_DELIMITER:
            yield _ROLE_BY_DELIMITER.get(delimiter, custom_role), unescape(content)


def unescape(text: str) -> str:
    return _ESCAPE_PATTERN.sub(r"\1", text)


def _escape_control_strings(text: Column) -> Column:
    return regexp_replace(text, _CONTROL_PREFIX + _CONTROL_SUFFIX_LOOKAHEAD, r"$1\\")
