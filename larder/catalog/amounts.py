"""Nutrient amounts per food or food code.

A release may have several measurements for a food and several ids for a nutrient name. The *amount* is the
maximum finite value per 100 g for that name, or null (not zero) if there is none. Aggregating measurements
to amounts first prevents fan-out in downstream joins.
"""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    lit,
    nullifzero,
    try_element_at,
    when,
)

from larder.functions.numbers import is_finite
from larder.operators.joins import skew_join
from larder.sources.release import Release
from larder.vocabulary import MAIN_NUTRIENTS

_MAX_FILTER_IDS = 200


def get_measurements(
    release: Release, nutrient_names: Collection[str] | None = None
) -> DataFrame:
    """Return fact rows with ``nutrient_name`` and ``unit`` for the given nutrients (default: all known nutrients).

    A small set of nutrients is applied as a literal id filter, which enables data skipping when the table is
    clustered by nutrient. Larger sets use a join.
    """
    nutrients = release.nutrients.select("id", "name", "unit").toDF(
        "nutrient_id", "nutrient_name", "unit"
    )
    if nutrient_names is not None:
        nutrients = nutrients.where(col("nutrient_name").isin(list(nutrient_names)))
        nutrient_rows = nutrients.take(_MAX_FILTER_IDS + 1)
        if 0 < len(nutrient_rows) <= _MAX_FILTER_IDS:
            ids, matched_names, units = map(list, zip(*nutrient_rows, strict=True))
            index = array_position(lit(ids), col("nutrient_id")).cast("int")
            return release.food_nutrients.where(
                col("nutrient_id").isin(ids)
            ).withColumns(
                {
                    "nutrient_name": try_element_at(
                        lit(matched_names), nullifzero(index)
                    ),
                    "unit": try_element_at(
                        lit(units).cast("array<string>"), nullifzero(index)
                    ),
                }
            )
    return skew_join(release.food_nutrients, nutrients, ["nutrient_id"])


def filter_to_requested_nutrients(release: Release, requests: DataFrame) -> Release:
    """Return the release with ``nutrients`` filtered to the ``nutrient_name`` values in ``requests``."""
    names = requests.select(col("nutrient_name").alias("name")).distinct()
    return release.replace(nutrients=release.nutrients.join(names, "name", "left_semi"))


def filter_finite_values(facts: DataFrame) -> DataFrame:
    """Return the fact rows with a finite ``value_per_100g``."""
    return facts.where(is_finite(col("value_per_100g")))


def select_food_columns(release: Release, *columns: Column | str) -> DataFrame:
    """Select ``id`` as ``food_id`` and the given columns from the foods table."""
    return release.foods.select(col("id").alias("food_id"), *columns)


def get_food_amounts_long(
    release: Release, nutrient_names: Collection[str] | None = None
) -> DataFrame:
    """Return the non-null ``amount`` per ``food_id`` and ``nutrient_name``. May include orphaned food ids."""
    values = filter_finite_values(get_measurements(release, nutrient_names)).dropna(
        subset="nutrient_name"
    )
    return values.groupBy("food_id", "nutrient_name").agg(
        F.max("value_per_100g").alias("amount")
    )


def pivot_food_amounts(
    release: Release, nutrients: Mapping[str, str], *food_columns: str
) -> DataFrame:
    """Return one row per food: ``food_id``, ``food_columns`` and an amount per ``{column: nutrient name}`` entry."""
    value = col("value_per_100g")
    name = col("nutrient_name")
    amounts = (
        filter_finite_values(get_measurements(release, nutrients.values()))
        .groupBy("food_id")
        .agg(
            *(
                F.max(when(name == nutrient, value)).alias(column)
                for column, nutrient in nutrients.items()
            )
        )
    )
    return select_food_columns(release, *food_columns).join(amounts, "food_id", "left")


def pivot_code_amounts(
    release: Release, nutrients: Mapping[str, str] = MAIN_NUTRIENTS
) -> DataFrame:
    """Return one row per ``code``, with its ``first_food_id`` and the maximum amounts across its foods."""
    return (
        pivot_food_amounts(release, nutrients, "code")
        .dropna(subset="code")
        .groupBy("code")
        .agg(
            F.min("food_id").alias("first_food_id"),
            *(F.max(column).alias(column) for column in nutrients)
        )
    )


def get_code_amounts_long(release: Release) -> DataFrame:
    """Return the non-null ``amount`` per ``code`` and ``nutrient_name``, taking the maximum across foods."""
    values = skew_join(
        filter_finite_values(get_measurements(release)),
        select_food_columns(release, "code"),
        ["food_id"],
    )
    group_keys = ["code", "nutrient_name"]
    return (
        values.dropna(subset=group_keys)
        .groupBy(*group_keys)
        .agg(F.max("value_per_100g").alias("amount"))
    )


def with_category(df: DataFrame, release: Release, how: str) -> DataFrame:
    """Add the ``category`` name for ``category_id``. An inner join drops rows with a null or orphaned id."""
    return skew_join(
        df, release.categories.toDF("category_id", "category"), ["category_id"], how
    )
