"""Predicts each food's category from its names and macronutrients."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    array_size,
    ceil,
    col,
    collect_list,
    concat,
    desc,
    floor,
    get,
    isnotnull,
    lit,
    log2,
    posexplode,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from larder.catalog.amounts import pivot_food_amounts, select_food_columns
from larder.models.features import english_words, name_ngrams, tokenize
from larder.models.holdout import with_token_statistics
from larder.operators.joins import skew_join
from larder.operators.ranking import top_per_group
from larder.sources.release import Release
from larder.vocabulary import MACROS

_KNOWN = "known_category_id"
_PREDICTED = "predicted_category_id"
_VOTES_PER_TOKEN = 2
# Scale votes to integers so that sums are order-independent and near ties resolve deterministically.
_FULL_VOTE = 1e9


def predict_categories(release: Release) -> DataFrame:
    """Return ``known_category_id`` and ``predicted_category_id`` for every food.

    Each of a food's tokens votes for the categories that contain over a third of the other foods with that
    token, weighted by the square of that share. Tokens for a type of food therefore dominate, while tokens spread
    across categories, such as brands and cooking methods, cast no vote. Foods with no votes get the largest category.
    """
    categories = release.categories.select(
        col("id").alias("category_id"), col("id").alias(_KNOWN)
    )
    foods = pivot_food_amounts(
        release, MACROS, "code", "name_zh", "name_en", "category_id"
    )
    features = concat(name_ngrams(), english_words(), array(_macro_band()))
    tokens = tokenize(
        skew_join(foods, categories, ["category_id"], "left"), features, _KNOWN
    )
    one = lit(1).cast("long")
    single_food_counts = when(
        isnotnull(_KNOWN), _category_counts_struct(one, array(one), array(_KNOWN))
    )
    scores = _score_categories(
        with_token_statistics(tokens, _count_foods_per_category, single_food_counts)
    )
    predictions = top_per_group(
        scores, ["food_id"], ["is_fallback", desc("score"), desc(_PREDICTED)], 1
    )
    all_foods = skew_join(
        select_food_columns(release, "category_id"), categories, ["category_id"], "left"
    )
    return all_foods.join(predictions, "food_id", "left").select(
        "food_id", _KNOWN, _PREDICTED
    )


def _category_counts_struct(
    total: Column, food_counts: Column, categories: Column
) -> Column:
    return struct(
        total.alias("total"), food_counts.alias("foods"), categories.alias("categories")
    )


def _count_foods_per_category(tokens: DataFrame, keys: list[str]) -> DataFrame:
    """Count foods per category within each group, sorting the categories by descending count."""
    counts = tokens.dropna(subset=_KNOWN).groupBy(*keys, _KNOWN).count()
    ranked = sort_array(collect_list(struct("count", _KNOWN)), asc=False)
    return counts.groupBy(*keys).agg(
        _category_counts_struct(F.sum("count"), ranked["count"], ranked[_KNOWN])
    )


def _score_categories(tokens: DataFrame) -> DataFrame:
    # Holding out a food's code lowers only that code's categories, so one extra candidate for each is enough.
    candidates = F.slice(
        "overall.categories",
        1,
        zeroifnull(array_size("own.categories")) + _VOTES_PER_TOKEN,
    )
    own_count = get(
        "own.foods", array_position("own.categories", col(_PREDICTED)).cast("int") - 1
    )
    other_count = col("overall.foods")[col("index")] - zeroifnull(own_count)
    share = other_count / (col("overall.total") - zeroifnull("own.total") + 1)
    return (
        tokens.select("*", posexplode(candidates).alias("index", _PREDICTED))
        .where(
            share > when(col("is_fallback"), 0.0).otherwise(1 / (_VOTES_PER_TOKEN + 1))
        )
        .groupBy("food_id", "is_fallback", _PREDICTED)
        .agg(F.sum(ceil(F.pow(share, 2) * _FULL_VOTE)).alias("score"))
    )


def _macro_band() -> Column:
    """Build a feature from the log2 bucket of each macronutrient. This is the only feature for unnamed foods."""
    buckets = (floor(log2(F.abs(col(column)) + 1)).cast("string") for column in MACROS)
    return array_join(array(*buckets), "/", "?")
