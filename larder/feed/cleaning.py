"""Converts the 14 string fields of the raw feed into trimmed, typed columns."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, replace

from larder.functions.numbers import parse_count, parse_number
from larder.functions.text import blank_to_null, trim_spaces
from larder.sources.schemas import FEED_KEYS

# Characters that laboratories add to numeric values: a percent sign, the word for gram, a full-width space.
_WASTE_STRIP_CHARS = "%\N{IDEOGRAPHIC SPACE}"
_WEIGHT_STRIP_CHARS = "克\N{IDEOGRAPHIC SPACE}"


def _remove_chars(text: Column, characters: str) -> Column:
    for character in characters:
        text = replace(text, lit(character))
    return text


def _replace_double_spaces(text: Column) -> Column:
    """Replace each double space with a single space in one pass, so three or four spaces become two."""
    return replace(text, lit("  "), lit(" "))


# Per-field transformations applied after trimming. Unlisted fields remain strings, even when empty.
FIELD_RULES = {
    "name_en": blank_to_null,
    "alias": blank_to_null,
    "description": blank_to_null,
    "waste_rate": lambda text: parse_number(_remove_chars(text, _WASTE_STRIP_CHARS)),
    "serving_size": lambda text: parse_number(_remove_chars(text, _WEIGHT_STRIP_CHARS)),
    "nutrient_category": _replace_double_spaces,
    "unit": blank_to_null,
    "sample_count": parse_count,
    "std_deviation": parse_number,
}


def trim_fields(
    raw: DataFrame, fields: Collection[str] = tuple(FEED_KEYS)
) -> DataFrame:
    """Trim surrounding spaces from the given fields and drop all other columns."""
    return raw.select(*(trim_spaces(field).alias(field) for field in fields))


def clean(raw: DataFrame, fields: Collection[str] = tuple(FEED_KEYS)) -> DataFrame:
    """Trim and parse the given fields without dropping rows or filling defaults. Unparseable numbers become null.

    ``value_raw`` remains a string because it may hold a ratio.
    """
    typed_columns = {
        field: FIELD_RULES[field](col(field))
        for field in fields
        if field in FIELD_RULES
    }
    return trim_fields(raw, fields).withColumns(typed_columns)


def clean_distinct(raw: DataFrame, fields: Collection[str]) -> DataFrame:
    """Return the distinct cleaned values of the given fields.

    The feed repeats each food and nutrient dozens of times, so rows are also deduplicated before cleaning.
    """
    return clean(raw.select(*fields).distinct(), fields).distinct()
