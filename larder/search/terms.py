"""Batch search over requests that have a ``request_id`` and a ``term``.

Each term is trimmed and matched as a literal phrase. Terms of three or more characters search all name
fields, ignoring case in any script. Shorter terms would match too broadly that way, so they search only
the Chinese name and ignore only ASCII case.

Terms are deduplicated, so each is evaluated once no matter how many requests contain it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    element_at,
    length,
    lit,
    when,
    zeroifnull,
)

from larder.functions.text import fold_ascii, fold_case, trim_spaces
from larder.operators.joins import skew_join
from larder.operators.substrings import GRAM_WIDTH, find_long_terms, find_short_terms
from larder.operators.wildcards import count_pattern_matches
from larder.search.index import SEARCHED_FIELDS, food_texts


def foods_for_long_terms(
    foods: DataFrame, requests: DataFrame, index: DataFrame | None = None
) -> DataFrame:
    """Return the case-folded ``term``, ``food_id`` and matching ``first_field`` for terms of 3+ characters."""
    return _long_food_hits(foods, _normalize_terms(requests), index)


def foods_for_short_terms(foods: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the lowercased ``term``, ``food_id`` and ``name_zh`` for terms of one or two characters."""
    names = foods.select(col("id").alias("food_id"), "name_zh")
    hits = _short_food_hits(foods, _normalize_terms(requests))
    return hits.join(names, "food_id").select("term", "food_id", "name_zh")


def answer_searches(
    foods: DataFrame, requests: DataFrame, index: DataFrame | None = None
) -> DataFrame:
    """Return the ``route`` (blank, short or long), ``hit_count`` and ``first_food_id`` for each request."""
    requests = _normalize_terms(requests)
    long_hits = _long_food_hits(foods, requests, index).drop("first_field")
    term_stats = (
        long_hits.unionByName(_short_food_hits(foods, requests))
        .groupBy("term")
        .agg(count("*").alias("hit_count"), F.min("food_id").alias("first_food_id"))
    )
    route = (
        when(_is_long(), "long").when(length("term") > 0, "short").otherwise("blank")
    )
    return skew_join(requests, term_stats, ["term"], "left").select(
        "request_id",
        route.alias("route"),
        zeroifnull("hit_count").alias("hit_count"),
        "first_food_id",
    )


def nutrients_for_requests(
    nutrients: DataFrame, requests: DataFrame, index: DataFrame | None = None
) -> DataFrame:
    """Return ``request_id``, ``nutrient_id``, ``name`` and ``unit`` for nutrients whose name contains the term."""
    requests = _normalize_terms(requests)
    terms = requests.select("term").distinct()
    nutrients = nutrients.withColumnRenamed("id", "nutrient_id")
    short_hits = find_short_terms(
        nutrients.select("nutrient_id", fold_ascii("name").alias("text")), terms
    )
    long_hits = find_long_terms(
        nutrients.select("nutrient_id", fold_case("name").alias("text")), terms, index
    )
    matches = short_hits.unionByName(long_hits).join(nutrients, "nutrient_id")
    return skew_join(requests, matches, ["term"]).select(
        "request_id", "nutrient_id", "name", "unit"
    )


def answer_patterns(foods: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the request count, match count and first matching food for each distinct wildcard ``pattern``.

    Patterns are not trimmed, and matching ignores ASCII case.
    """
    request_counts = (
        requests.dropna(subset="term")
        .groupBy("term")
        .agg(count("*").alias("request_count"))
        .withColumn("pattern", fold_ascii("term"))
    )
    names = foods.select("id", fold_ascii("name_zh").alias("text"))
    matches = count_pattern_matches(names, request_counts.select("pattern").distinct())
    return request_counts.join(matches, "pattern", "left").select(
        col("term").alias("pattern"),
        "request_count",
        zeroifnull("match_count").alias("match_count"),
        col("first_id").alias("first_food_id"),
    )


def chinese_names(foods: DataFrame) -> DataFrame:
    """Return ``food_id`` and the Chinese name as ``text``, with ASCII letters lowercased."""
    return foods.select(col("id").alias("food_id"), fold_ascii("name_zh").alias("text"))


def _normalize_terms(requests: DataFrame) -> DataFrame:
    trimmed = requests.select("request_id", trim_spaces("term").alias("term"))
    return trimmed.withColumn(
        "term", when(_is_long(), fold_case("term")).otherwise(fold_ascii("term"))
    )


def _is_long() -> Column:
    return length("term") >= GRAM_WIDTH


def _short_food_hits(foods: DataFrame, requests: DataFrame) -> DataFrame:
    return find_short_terms(chinese_names(foods), requests.select("term").distinct())


def _long_food_hits(
    foods: DataFrame, requests: DataFrame, index: DataFrame | None
) -> DataFrame:
    hits = find_long_terms(food_texts(foods), requests.select("term").distinct(), index)
    fields = lit(list(SEARCHED_FIELDS))
    first_field_pos = F.min(array_position(fields, col("field"))).cast("int")
    return hits.groupBy("term", "food_id").agg(
        element_at(fields, first_field_pos).alias("first_field")
    )
