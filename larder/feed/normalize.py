"""Normalizes the raw feed, which repeats food attributes on every measurement, into five tables.

Ids are assigned from 1 in sort order, so they depend on the feed's content but not on its row order.
Conflicts are not resolved: a code with two sets of attributes produces two foods, a nutrient name with
two units produces two nutrients, and measurements join to both. The quality checks report such cases.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    asc_nulls_last,
    col,
    explode,
    get,
    lit,
    posexplode_outer,
    split,
    when,
)

from larder.feed.cleaning import clean, clean_distinct
from larder.functions.numbers import parse_number
from larder.functions.text import trim_spaces
from larder.operators.joins import skew_join
from larder.operators.ordering import number_rows
from larder.session import run_concurrently
from larder.sources.release import Release
from larder.sources.scratch import materialize
from larder.vocabulary import RATIO_ANALYTE, RATIO_COMPONENTS

FOOD_ATTRIBUTES = (
    "name_zh",
    "name_en",
    "category",
    "alias",
    "description",
    "waste_rate",
    "serving_size",
)
_MEASUREMENT_FIELDS = (
    "code",
    "nutrient_name",
    "value_raw",
    "sample_count",
    "std_deviation",
)


def normalize(raw: DataFrame) -> Release:
    """Build all five tables, computing each once. Foods, nutrients and facts scan only the feed columns they need."""
    foods, nutrients = _assign_food_and_nutrient_ids(raw)
    categories, nutrient_categories, facts = run_concurrently(
        raw.sparkSession,
        [
            lambda: build_name_dimension(foods, "category"),
            lambda: build_name_dimension(nutrients, "nutrient_category"),
            lambda: materialize(
                _join_measurements_to_dimensions(raw, foods, nutrients)
            ),
        ],
    )
    return Release.of(
        categories=categories,
        nutrient_categories=nutrient_categories,
        foods=_link(foods, "category", categories),
        nutrients=_link(nutrients, "nutrient_category", nutrient_categories),
        food_nutrients=facts,
    )


def build_food_table(raw: DataFrame) -> DataFrame:
    """Build only the ``foods`` table."""
    foods = assign_food_ids(raw)
    return _link(foods, "category", build_name_dimension(foods, "category"))


def build_nutrient_table(raw: DataFrame) -> DataFrame:
    """Build only the ``nutrients`` table."""
    nutrients = _assign_nutrient_ids(raw)
    return _link(
        nutrients,
        "nutrient_category",
        build_name_dimension(nutrients, "nutrient_category"),
    )


def build_fact_table(raw: DataFrame) -> DataFrame:
    """Build only the ``food_nutrients`` table."""
    return _join_measurements_to_dimensions(raw, *_assign_food_and_nutrient_ids(raw))


def build_name_dimension(df: DataFrame, column: str) -> DataFrame:
    """Build an (``id``, ``name``) dimension from a column's distinct non-null values, including the empty string."""
    names = df.select(col(column).alias("name")).dropna().distinct()
    return number_rows(names, ["name"]).select("id", "name")


def get_distinct_foods(raw: DataFrame) -> DataFrame:
    """Return the distinct combinations of code and food attributes."""
    return clean_distinct(raw, ("code", *FOOD_ATTRIBUTES))


def assign_food_ids(raw: DataFrame) -> DataFrame:
    """Assign ids to the distinct foods, without yet resolving category names to ids."""
    return _assign_ids_in_column_order(get_distinct_foods(raw))


def extract_nutrients(raw: DataFrame) -> DataFrame:
    """Return the ``nutrient_category``, ``name`` and ``unit`` of each nutrient, without ids.

    A category that reports the fat ratio gets its three components, even if none of its ratios can be parsed.
    """
    analytes = clean_distinct(raw, ("nutrient_category", "nutrient_name", "unit"))
    names = when(_is_ratio(), lit(list(RATIO_COMPONENTS))).otherwise(
        array("nutrient_name")
    )
    return (
        analytes.withColumn("unit", when(~_is_ratio(), col("unit")))
        .distinct()
        .select("nutrient_category", explode(names).alias("name"), "unit")
        .dropna(subset="name")
    )


def measurements(raw: DataFrame) -> DataFrame:
    """Return measurements by code and nutrient name, with each fat ratio split into three components.

    Unparseable values are kept as null. Rows without a nutrient name and ratios with fewer than three
    components are dropped.
    """
    exploded = explode_measurements(raw).dropna(subset="piece")
    return exploded.select(
        "code", "nutrient_name", "value_per_100g", "sample_count", "std_deviation"
    )


def explode_measurements(raw: DataFrame) -> DataFrame:
    """Explode each feed row into measurements, with a ``from_ratio`` flag and a zero-based ``piece`` index.

    A feed row that produces no measurements is kept as a single row with a null ``piece``.
    """
    parts = split("value_raw", "/", len(RATIO_COMPONENTS) + 1)
    components = when(
        array_size(parts) >= len(RATIO_COMPONENTS),
        F.slice(parts, 1, len(RATIO_COMPONENTS)),
    )
    raw_values = when(_is_ratio(), components).when(~_is_ratio(), array("value_raw"))
    component_name = get(lit(list(RATIO_COMPONENTS)), col("piece"))
    return (
        clean(raw, _MEASUREMENT_FIELDS)
        .select("*", posexplode_outer(raw_values).alias("piece", "text"))
        .withColumn(
            "text", when(_is_ratio(), trim_spaces("text")).otherwise(col("text"))
        )
        .select(
            "code",
            when(_is_ratio(), component_name)
            .otherwise(col("nutrient_name"))
            .alias("nutrient_name"),
            parse_number(col("text")).alias("value_per_100g"),
            "sample_count",
            "std_deviation",
            _is_ratio().alias("from_ratio"),
            "piece",
        )
    )


def extract_ratio_measurements(raw: DataFrame) -> DataFrame:
    """Return only the measurements derived from fat ratios."""
    return measurements(raw.where(trim_spaces("nutrient_name") == RATIO_ANALYTE))


def _join_measurements_to_dimensions(
    raw: DataFrame, foods: DataFrame, nutrients: DataFrame
) -> DataFrame:
    """Join measurements to foods on code and to nutrients on name. Duplicate join keys fan out."""
    food_ids = foods.select("code", col("id").alias("food_id"))
    nutrient_ids = nutrients.select(
        col("name").alias("nutrient_name"), col("id").alias("nutrient_id")
    )
    facts = skew_join(
        skew_join(measurements(raw), nutrient_ids, ["nutrient_name"]),
        food_ids,
        ["code"],
    )
    return facts.select(
        "food_id", "nutrient_id", "value_per_100g", "sample_count", "std_deviation"
    )


def _is_ratio() -> Column:
    return col("nutrient_name") == RATIO_ANALYTE


def _assign_nutrient_ids(raw: DataFrame) -> DataFrame:
    return _assign_ids_in_column_order(extract_nutrients(raw))


def _assign_food_and_nutrient_ids(raw: DataFrame) -> list[DataFrame]:
    return run_concurrently(
        raw.sparkSession,
        [lambda: assign_food_ids(raw), lambda: _assign_nutrient_ids(raw)],
    )


def _assign_ids_in_column_order(df: DataFrame) -> DataFrame:
    return number_rows(df, [asc_nulls_last(column) for column in df.columns]).select(
        "id", *df.columns
    )


def _link(df: DataFrame, column: str, dimension: DataFrame) -> DataFrame:
    """Replace a name column with the ``category_id`` looked up in ``dimension``, preserving column order."""
    output_columns = ["category_id" if name == column else name for name in df.columns]
    return skew_join(
        df, dimension.toDF("category_id", column), [column], "left"
    ).select(*output_columns)
