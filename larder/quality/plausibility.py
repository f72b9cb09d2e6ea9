"""Flag implausible measurements for manual review. No values are corrected."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, greatest, inline, lit, struct

from larder.catalog.amounts import pivot_food_amounts, filter_finite_values
from larder.functions.numbers import sum_columns, round_for_comparison
from larder.operators.joins import measured, skew_join
from larder.operators.quantiles import exact_quantiles
from larder.sources.release import Release
from larder.vocabulary import ASH, ENERGY, KCAL_PER_GRAM, MACROS, WATER

_PROXIMATES = {**MACROS, "water": WATER, "ash": ASH}
_MASS_TOLERANCE_G = 5.0
_MIN_ENERGY_TOLERANCE_KCAL = 10.0
_ENERGY_RELATIVE_TOLERANCE = 0.2


def find_outliers(facts_df: DataFrame, iqr_multiplier: float = 3.0) -> DataFrame:
    """Return measurements more than ``iqr_multiplier`` interquartile ranges beyond their nutrient's exact quartiles."""
    values_df = filter_finite_values(facts_df).select(
        "food_id", "nutrient_id", "value_per_100g"
    )
    quartiles_df = exact_quantiles(
        values_df, ["nutrient_id"], "value_per_100g", {"q1": 0.25, "q3": 0.75}
    )
    margin = iqr_multiplier * (col("q3") - col("q1"))
    fences_df = quartiles_df.select(
        "nutrient_id",
        round_for_comparison(col("q1") - margin).alias("low_fence"),
        round_for_comparison(col("q3") + margin).alias("high_fence"),
    )
    return (
        skew_join(values_df, measured(fences_df), ["nutrient_id"])
        .where(~col("value_per_100g").between(col("low_fence"), col("high_fence")))
        .select(*values_df.columns, "low_fence", "high_fence")
    )


def find_inconsistent_foods(release: Release) -> DataFrame:
    """Return foods whose proximates do not sum to 100 g or whose energy is inconsistent with their macronutrients."""

    def build_rule(
        name: str, observed: Column, expected: Column, tolerance: Column
    ) -> Column:
        return struct(
            lit(name).alias("rule"),
            observed.alias("observed"),
            expected.alias("expected"),
            tolerance.alias("allowance"),
        )

    expected_kcal = sum_columns(
        col(column) * factor for column, factor in KCAL_PER_GRAM.items()
    )
    kcal_tolerance = greatest(
        lit(_MIN_ENERGY_TOLERANCE_KCAL), expected_kcal * _ENERGY_RELATIVE_TOLERANCE
    )
    rules = array(
        build_rule(
            "mass",
            sum_columns(map(col, _PROXIMATES)),
            lit(100.0),
            lit(_MASS_TOLERANCE_G),
        ),
        build_rule("energy", col("energy"), expected_kcal, kcal_tolerance),
    )
    return (
        pivot_food_amounts(release, {"energy": ENERGY, **_PROXIMATES})
        .select("food_id", inline(rules))
        .where(
            round_for_comparison(F.abs(col("observed") - col("expected")))
            > round_for_comparison(col("allowance"))
        )
        .drop("allowance")
    )
