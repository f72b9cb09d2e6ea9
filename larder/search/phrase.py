"""Single-term search on a stored release, following the matching rules in ``larder.search.terms``.

Terms of three or more characters use the index and read only the entries for their trigrams.
Shorter terms, and releases without an index, fall back to a table scan.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, exists

from larder.functions.text import (
    SPACE_SEPARATORS,
    contains_ascii_folded,
    fold_case,
    fold_literal,
)
from larder.operators.substrings import GRAM_WIDTH
from larder.search.index import (
    FOOD_INDEX,
    NUTRIENT_INDEX,
    SEARCHED_FIELDS,
    match_phrase,
    load_indexes,
)
from larder.sources.release import open_release


def search_foods(spark: SparkSession, folder: str, term: str) -> DataFrame:
    """Return the rows of ``foods`` that match a search term."""
    index = load_indexes(spark, folder).get(FOOD_INDEX)
    return filter_by_phrase(
        open_release(spark, folder).foods, SEARCHED_FIELDS, term, index
    )


def search_nutrient_names(spark: SparkSession, folder: str, term: str) -> DataFrame:
    """Return the rows of ``nutrients`` that match a search term."""
    index = load_indexes(spark, folder).get(NUTRIENT_INDEX)
    return filter_by_phrase(
        open_release(spark, folder).nutrients, ["name"], term, index
    )


def filter_by_phrase(
    df: DataFrame, fields: Sequence[str], term: str, index: DataFrame | None
) -> DataFrame:
    """Return rows containing the term in any of ``fields``. Short terms search only the first field."""
    term = term.strip(SPACE_SEPARATORS)
    if not term:
        return df.limit(0)
    if len(term) < GRAM_WIDTH:
        return df.where(contains_ascii_folded(fields[0], term))
    if index is None:
        return df.where(
            exists(
                array(*fields),
                lambda text: fold_case(text).contains(fold_literal(term)),
            )
        )
    return df.join(match_phrase(index, term).toDF("id"), "id", "left_semi")
