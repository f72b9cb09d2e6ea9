"""Token features that the models use to identify similar foods."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
    regexp_extract_all,
    when,
    xxhash64,
)

from larder.functions.text import fold_ascii, grams
from larder.models.holdout import code_group
from larder.operators.joins import skew_join, repartition_for_fanout
from larder.sources.scratch import materialize


def name_ngrams() -> Column:
    """Return the character bigrams and trigrams of the Chinese name, used in place of word segmentation."""
    name = coalesce("name_zh", lit(""))
    return concat(grams(name, 2), grams(name, 3))


def english_words() -> Column:
    return regexp_extract_all(
        fold_ascii(coalesce("name_en", lit(""))), lit(r"\p{L}+"), 0
    )


def tokenize(
    foods: DataFrame, features: Column, *extra_cols: str, within: str | None = None
) -> DataFrame:
    """Return one row per food and feature with ``food_id``, ``code``, ``shares_code``, ``token`` and ``extra_cols``.

    Codes and tokens are hashed. If ``within`` is set, a feature maps to a different token for each value of that
    column. Every food also gets a shared fallback token, flagged by ``is_fallback``, so that a food with
    no features in common with any other still gets a prediction.
    """
    feature = col("piece")
    token = when(
        feature.isNotNull(), xxhash64(feature, *([within] if within else []))
    ).otherwise(0)
    with_fallback = array_append(array_distinct(features), lit(None).cast("string"))
    foods = foods.withColumn("code", code_group())
    codes = foods.groupBy("code").agg((count("*") > 1).alias("shares_code"))
    foods = materialize(
        repartition_for_fanout(skew_join(foods, codes, ["code"]), "food_id")
    )
    return foods.withColumn("piece", explode(with_fallback)).select(
        "food_id",
        "code",
        "shares_code",
        token.alias("token"),
        feature.isNull().alias("is_fallback"),
        *extra_cols
    )
