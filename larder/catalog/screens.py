"""Dietary screens: filter foods by exclusive bounds on their nutrient amounts.

A food with no amount for a screened nutrient never matches.
"""

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    collect_list,
    desc,
    inline,
    isnotnull,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
)

from larder.catalog.amounts import (
    pivot_food_amounts,
    select_food_columns,
    get_food_amounts_long,
    filter_to_requested_nutrients,
    with_category,
)
from larder.functions.numbers import finite_or_null
from larder.operators.boxes import search_boxes
from larder.operators.joins import skew_join
from larder.operators.ranking import top_k
from larder.sources.release import Release
from larder.sources.scratch import materialize


class Bound(NamedTuple):
    """Exclusive lower and upper bounds on the amount of one nutrient."""

    nutrient_name: str
    above: float = -math.inf
    below: float = math.inf


def screen_foods(
    release: Release, bounds: Mapping[str, Bound], *, categorized_only: bool = False
) -> DataFrame:
    """Return the foods that satisfy all bounds, with their category and one amount column per bound."""
    nutrients = {column: bound.nutrient_name for column, bound in bounds.items()}
    foods = pivot_food_amounts(release, nutrients, "code", "name_zh", "category_id")
    for column, bound in bounds.items():
        foods = foods.where((col(column) > bound.above) & (col(column) < bound.below))
    foods = with_category(foods, release, "inner" if categorized_only else "left")
    return foods.select("food_id", "code", "name_zh", "category", *bounds)


def get_top_foods_in_category(
    release: Release, category: str, bounds: Sequence[Bound] = (), limit: int = 10
) -> DataFrame:
    """Return a category's top matching foods by the first bound's nutrient, or by lowest id if there are no bounds."""
    bounds_by_column = {
        f"amount_{index}": bound for index, bound in enumerate(bounds, 1)
    }
    if bounds_by_column:
        foods = screen_foods(release, bounds_by_column, categorized_only=True)
    else:
        foods = with_category(
            select_food_columns(release, "code", "name_zh", "category_id"),
            release,
            "inner",
        )
    order_by = [desc("amount_1"), "food_id"] if bounds_by_column else ["food_id"]
    top_foods = top_k(foods.where(col("category") == category), order_by, limit)
    return top_foods.select("place", "food_id", "code", "name_zh", *bounds_by_column)


def evaluate_screens(release: Release, requests: DataFrame, k: int = 10) -> DataFrame:
    """Return each request's match count and top ``k`` foods, ranked by the first nutrient in its ``bounds``."""
    matches = _search(
        release,
        requests,
        select_food_columns(release, lit(0).cast("bigint").alias("group")),
        k,
    )
    return matches.select("request_id", "place", "food_id", "amount", "match_count")


def evaluate_screens_by_category(release: Release, requests: DataFrame) -> DataFrame:
    """Return the match count and top food for each request and category with matches."""
    matches = _search(
        release,
        requests,
        select_food_columns(release, col("category_id").alias("group")).dropna(),
        1,
    )
    return with_category(
        matches.withColumnRenamed("group", "category_id"), release, "inner"
    ).select(
        "request_id",
        "category_id",
        "category",
        "match_count",
        col("food_id").alias("best_food_id"),
        col("amount").alias("best_amount"),
    )


def _search(
    release: Release, requests: DataFrame, foods: DataFrame, k: int
) -> DataFrame:
    """Evaluate screens as bounding-box queries, treating each food as a point with one axis per nutrient name.

    Requests with identical bounds are evaluated only once.
    """
    requests = requests.select("request_id", "bounds").where(size("bounds") > 0)
    screens = materialize(
        requests.groupBy("bounds").agg(F.min("request_id").alias("box"))
    )
    axes = release.nutrients.groupBy(col("name").alias("nutrient_name")).agg(
        F.min("id").alias("axis")
    )
    amounts = get_food_amounts_long(
        filter_to_requested_nutrients(release, screens.select(inline("bounds")))
    ).join(foods, "food_id")
    points = skew_join(amounts, axes, ["nutrient_name"]).withColumnsRenamed(
        {"food_id": "id", "amount": "value"}
    )
    matches = search_boxes(points, _to_bounding_boxes(screens, axes), k).join(
        screens, "box"
    )
    renames = {"id": "food_id", "value": "amount", "count": "match_count"}
    return skew_join(requests, matches, ["bounds"]).withColumnsRenamed(renames)


def _to_bounding_boxes(screens: DataFrame, axes: DataFrame) -> DataFrame:
    """Convert screens to bounding boxes, treating null or non-finite limits as unbounded.

    Screens with a null element in ``bounds`` or an unknown nutrient are dropped, so they match no foods.
    """
    bounds = screens.select("box", posexplode("bounds").alias("pos", "bound")).select(
        "box", "pos", "bound.*"
    )
    limits = struct(
        "axis",
        coalesce(finite_or_null(col("above")), lit(-math.inf)).alias("low"),
        coalesce(finite_or_null(col("below")), lit(math.inf)).alias("high"),
    )
    ordered_limits = sort_array(collect_list(struct("pos", limits.alias("limits"))))[
        "limits"
    ]
    return (
        skew_join(bounds, axes, ["nutrient_name"], "left")
        .groupBy("box")
        .agg(
            ordered_limits.alias("limits"),
            bool_and(isnotnull("axis")).alias("is_known"),
        )
        .where("is_known")
    )
