"""Batch lookup and comparison requests from client apps. Every request table has a ``request_id`` column."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_size,
    col,
    count,
    posexplode,
    zeroifnull,
)

from larder.catalog.amounts import (
    pivot_code_amounts,
    pivot_food_amounts,
    select_food_columns,
    get_measurements,
)
from larder.functions.text import fold_ascii, trim_spaces
from larder.operators.joins import skew_join
from larder.operators.ranking import top_per_group
from larder.operators.substrings import find_terms
from larder.search.terms import chinese_names
from larder.sources.release import Release
from larder.sources.scratch import materialize
from larder.vocabulary import ENERGY, FAT, MAIN_NUTRIENTS, PROTEIN

_VARIANT_NUTRIENTS = {"energy": ENERGY, "protein": PROTEIN, "fat": FAT}


def get_profiles_by_exact_name(release: Release, requests: DataFrame) -> DataFrame:
    """Return measurements of foods named exactly ``term``, filtered to ``nutrient_names`` unless null or empty."""
    request_terms = requests.select(
        "request_id", col("term").alias("name_zh"), "nutrient_names"
    )
    foods = skew_join(
        request_terms, select_food_columns(release, "name_zh"), ["name_zh"]
    ).drop("name_zh")
    include_all = zeroifnull(array_size("nutrient_names")) == 0
    return (
        skew_join(get_measurements(release), foods, ["food_id"])
        .where(include_all | array_contains("nutrient_names", col("nutrient_name")))
        .select(
            "request_id",
            "food_id",
            "nutrient_id",
            "nutrient_name",
            "value_per_100g",
            "unit",
        )
    )


def find_variants_by_partial_name(
    release: Release,
    requests: DataFrame,
    nutrients: Mapping[str, str] = _VARIANT_NUTRIENTS,
    limit: int = 20,
) -> DataFrame:
    """Return the first ``limit`` foods whose Chinese name contains ``term``, with amounts and the total match count."""
    request_terms = requests.select(
        "request_id", fold_ascii(trim_spaces("term")).alias("term")
    )
    matches = materialize(
        find_terms(
            chinese_names(release.foods), request_terms.select("term").distinct()
        )
    )
    term_results = (
        top_per_group(matches, ["term"], ["food_id"], limit)
        .join(matches.groupBy("term").agg(count("*").alias("match_count")), "term")
        .join(pivot_food_amounts(release, nutrients, "name_zh"), "food_id")
    )
    request_results = skew_join(request_terms, term_results, ["term"])
    return request_results.select(
        "request_id", "food_id", "name_zh", "match_count", *nutrients
    )


def build_food_comparisons(
    release: Release, requests: DataFrame, nutrients: Mapping[str, str] = MAIN_NUTRIENTS
) -> DataFrame:
    """Return one row of amounts per element of ``food_codes``. Unmatched codes have ``found`` set to false."""
    names = release.foods.select(col("id").alias("first_food_id"), "name_zh")
    code_amounts = pivot_code_amounts(release, nutrients).join(names, "first_food_id")
    request_codes = requests.select(
        "request_id", posexplode("food_codes").alias("index", "code")
    )
    return skew_join(request_codes, code_amounts, ["code"], "left").select(
        "request_id",
        (col("index") + 1).alias("pos"),
        "code",
        col("first_food_id").isNotNull().alias("found"),
        "name_zh",
        *nutrients,
    )
