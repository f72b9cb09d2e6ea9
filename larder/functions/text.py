"""String trimming, case folding and n-gram extraction, all operating on Unicode code points."""

import string
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat_ws,
    lit,
    nullif,
    regexp_extract_all,
    translate,
    when,
)

# Unicode space separators (general category Zs). Excludes tabs and line breaks.
SPACE_SEPARATORS = "\u0020\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u202f\u205f\u3000"

# Simple case foldings that cannot be derived from str.casefold or str.lower.
_EXTRA_FOLDINGS = {"\u1fd3": "\u0390", "\u1fe3": "\u03b0", "\ufb05": "\ufb06"}
_END_OF_CASED_PLANES = 0x20000


def trim_spaces(text: Column | str) -> Column:
    """Strip Unicode space separators from both ends; Spark's built-in ``trim`` only strips U+0020.

    Most values need no trimming, and checking the first and last characters costs a fifth as much as ``btrim``.
    """
    has_leading_space, has_trailing_space = (
        F.substring(text, pos, 1).isin(*SPACE_SEPARATORS) for pos in (1, -1)
    )
    return coalesce(
        when(
            has_leading_space | has_trailing_space, btrim(text, lit(SPACE_SEPARATORS))
        ),
        text,
    )


def blank_to_null(text: Column | str) -> Column:
    """Convert empty strings to null."""
    return nullif(text, lit(""))


def fold_ascii(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def contains_ascii_folded(text: Column | str, substring: str) -> Column:
    """Return whether the text contains a literal substring, ignoring ASCII case."""
    return fold_ascii(text).contains(fold_ascii(lit(substring)))


def fold_case(text: Column | str) -> Column:
    """Apply Unicode simple case folding.

    Unlike ``lower``, this maps each character to a single character regardless of context, so offsets and
    substring matches are preserved: Σ and a final ς both become σ.
    """
    foldings = _build_simple_foldings()
    return translate(text, "".join(foldings), "".join(foldings.values()))


def fold_case_sql(expression: str) -> str:
    """Return the SQL expression equivalent to ``fold_case``."""
    foldings = _build_simple_foldings()
    return f"translate({expression}, '{''.join(foldings)}', '{''.join(foldings.values())}')"


def fold_literal(text: str) -> str:
    """Apply the same folding as ``fold_case`` to a Python string, such as a command-line search term."""
    return text.translate(str.maketrans(_build_simple_foldings()))


def grams(text: Column | str, width: int) -> Column:
    """Return the character n-grams of length ``width`` in order, or an empty array if the text is shorter.

    A single regex pass takes linear time, whereas calling ``substring`` at each position is quadratic.
    """
    return regexp_extract_all(text, lit(f"(?s)(?=(.{{{width}}}))."), 1)


def concat_matching_names(conditions: dict[str, Column]) -> Column:
    """Return the comma-separated names whose condition is true, or an empty string if there are none."""
    return concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )


@cache
def _build_simple_foldings() -> dict[str, str]:
    foldings = dict(_EXTRA_FOLDINGS)
    for character in map(chr, range(_END_OF_CASED_PLANES)):
        folded = character.casefold()
        if len(folded) > 1:
            folded = character.lower()
        if len(folded) == 1 and folded != character:
            foldings[character] = folded
    return foldings
