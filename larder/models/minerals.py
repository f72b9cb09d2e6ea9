"""Estimate mineral amounts from similarly named foods in the same category."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    expm1,
    floor,
    inline,
    lit,
    log1p,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from larder.catalog.amounts import pivot_food_amounts
from larder.models.features import name_ngrams, tokenize
from larder.models.holdout import with_token_statistics
from larder.sources.release import Release
from larder.vocabulary import MINERALS

_FALLBACK_WEIGHT = 0.01
# Logs are summed as integer multiples of this step, so a food's own contribution can be subtracted exactly.
_LOG_STEP = 1e-4


def estimate_minerals(
    release: Release, nutrient_names: Sequence[str] = MINERALS
) -> DataFrame:
    """Return the ``measured`` amount, if any, and an ``estimated`` amount per food and requested nutrient.

    The estimate is a weighted average of mean log amounts: one for the food's category, and one for each
    group in that category that shares a name n-gram with the food. Small groups get less weight. Averaging
    in log space limits the effect of outliers such as a misplaced decimal point.
    """
    nutrients = {f"amount_{index}": name for index, name in enumerate(nutrient_names)}
    foods = pivot_food_amounts(release, nutrients, "code", "name_zh", "category_id")
    fallback_token = array(lit(""))
    tokens = tokenize(
        foods, concat(name_ngrams(), fallback_token), *nutrients, within="category_id"
    )

    def build_log_stats(agg_fn: Callable[[Column], Column]) -> Column:
        def build_nutrient_stats(amount: Column) -> Column:
            scaled_log = floor(log1p(F.abs(amount)) / _LOG_STEP)
            return struct(
                agg_fn(amount.isNotNull().cast("long")).alias("foods"),
                agg_fn(scaled_log).alias("steps"),
            )

        return struct(
            *(build_nutrient_stats(col(column)).alias(column) for column in nutrients)
        )

    def summarize(df: DataFrame, keys: list[str]) -> DataFrame:
        return df.groupBy(*keys).agg(build_log_stats(F.sum))

    def estimate_nutrient(column: str) -> Column:
        food_count, scaled_log_sum = (
            col(f"overall.{column}.{stat}") - zeroifnull(f"own.{column}.{stat}")
            for stat in ("foods", "steps")
        )
        weight = when(col("is_fallback"), _FALLBACK_WEIGHT).otherwise(1.0) / (
            food_count + 1
        )
        mean_log = (
            try_divide(F.sum(weight * scaled_log_sum), F.sum(weight * food_count))
            * _LOG_STEP
        )
        return struct(
            lit(nutrients[column]).alias("nutrient_name"),
            F.max(column).alias("measured"),
            expm1(mean_log).alias("estimated"),
        )

    return (
        with_token_statistics(
            tokens, summarize, of_one_food=build_log_stats(zeroifnull)
        )
        .groupBy("food_id")
        .agg(array(*map(estimate_nutrient, nutrients)).alias("results"))
        .select("food_id", inline("results"))
    )
