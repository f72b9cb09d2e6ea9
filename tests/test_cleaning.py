"""Tests for per-field cleaning rules and text helpers. All malformed values are synthetic."""

import sys
import unicodedata

import pytest
from pyspark.sql.functions import lit

from larder.feed.cleaning import clean
from larder.functions.text import (
    SPACE_SEPARATORS,
    fold_ascii,
    fold_case,
    fold_literal,
    grams,
)
from tests.tables import NO_BREAK_SPACE, IDEOGRAPHIC_SPACE, make_feed_record, table

CASES = [
    ("waste_rate", "  12.25  ", 12.25),
    ("waste_rate", "40%", 40),
    ("waste_rate", "130%", 130),
    ("waste_rate", "-8%", -8),
    ("waste_rate", f"1{IDEOGRAPHIC_SPACE}2 %", 12),
    ("waste_rate", f"5{NO_BREAK_SPACE}%", None),
    ("waste_rate", "none", None),
    ("serving_size", "85克", 85),
    ("serving_size", f"{IDEOGRAPHIC_SPACE}60{IDEOGRAPHIC_SPACE}", 60),
    ("serving_size", "85%", None),
    ("serving_size", "", None),
    ("std_deviation", "2.5e-3", 0.0025),
    ("std_deviation", "-0.75", -0.75),
    ("std_deviation", "+.5", 0.5),
    ("std_deviation", "5.", 5),
    ("std_deviation", "\t5\r\n", 5),
    ("std_deviation", "5\N{LINE SEPARATOR}", None),
    *(
        ("std_deviation", text, None)
        for text in ("NaN", "Infinity", "3d", "3f", "0x1p3")
    ),
    *(("std_deviation", text, None) for text in ("1,250", "８", ".", "1e", "1e999")),
    ("sample_count", "7.0", 7),
    ("sample_count", "7.5", 8),
    ("sample_count", "-2.5", -3),
    ("sample_count", "2e2", 200),
    ("sample_count", "2147483647.4", 2147483647),
    ("sample_count", "2147483647.5", None),
    ("sample_count", "-2147483648", -2147483648),
    ("nutrient_category", "甲  乙", "甲 乙"),
    ("nutrient_category", "甲   乙", "甲  乙"),
    ("nutrient_category", "甲    乙", "甲  乙"),
    ("nutrient_category", "\t甲\t乙", "\t甲\t乙"),
    ("name_zh", f" {IDEOGRAPHIC_SPACE}糙  米{NO_BREAK_SPACE}", "糙  米"),
    ("name_zh", "𩸽 ", "𩸽"),
    ("nutrient_name", "α-生育醇", "α-生育醇"),
    ("value_raw", " 1 / 2 / 3 ", "1 / 2 / 3"),
    *(
        (field, text, None)
        for field in ("name_en", "alias", "description", "unit")
        for text in ("", "   ")
    ),
    *(
        (field, "  ", "")
        for field in ("code", "name_zh", "category", "nutrient_name", "value_raw")
    ),
    *((field, None, None) for field in make_feed_record()),
]


@pytest.fixture(scope="module")
def cleaned(spark):
    return clean(
        table(
            spark,
            "feed_records",
            [make_feed_record(**{field: raw}) for field, raw, _ in CASES],
        )
    ).collect()


@pytest.mark.parametrize(
    "case", range(len(CASES)), ids=[f"{field}={raw!r}" for field, raw, _ in CASES]
)
def test_field_cleaning_rule(cleaned, case):
    field, _, expected = CASES[case]
    assert cleaned[case][field] == expected


def test_space_separators_match_unicode_zs_category():
    characters = map(chr, range(sys.maxunicode))
    assert set(SPACE_SEPARATORS) == {
        c for c in characters if unicodedata.category(c) == "Zs"
    }


def test_case_folding_maps_each_character_to_single_character(spark):
    text = "AÉΣςßẞİıµＸ𐐀ᾈ雞"
    folded = "aéσσßßİıμｘ𐐨ᾀ雞"
    row = spark.range(1).select(fold_case(lit(text)), fold_ascii(lit(text))).first()
    assert tuple(row) == (folded, "a" + text[1:])
    assert fold_literal(text) == folded


@pytest.mark.parametrize("text", ["", "ab", "𩸽𩸽", "abc", "a\nb𩸽c𩸽𩸽"])
def test_ngrams_are_split_by_code_point(spark, text):
    expected = [text[start : start + 3] for start in range(len(text) - 2)]
    assert spark.range(1).select(grams(lit(text), 3)).first()[0] == expected
