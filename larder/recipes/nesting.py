"""Compute the energy of recipes with arbitrarily nested sub-recipes.

A recipe's energy per gram is a constant from its direct ingredients plus a weighted sum of the energy per
gram of its sub-recipes. These linear equations are stored as a table of *terms*:

    recipe_id   the recipe whose equation contains the term
    uses        the sub-recipe that the term depends on, or null for the constant term
    weight      the coefficient of that sub-recipe, or the value of the constant
    depth       the length of the longest dependency chain contributing to the term
    missing     whether any such chain ends at a recipe that does not exist

Each iteration substitutes every equation with at most one dependency into the equations that reference it.
This never lengthens an equation, and it halves every chain, as in Miller and Reif's parallel tree contraction.
Paths are never enumerated, so recipes reachable through many paths add no extra cost.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from larder.catalog.amounts import pivot_food_amounts
from larder.functions.numbers import scale_to_portion, is_positive
from larder.operators.joins import skew_join
from larder.sources.release import Release
from larder.sources.scratch import IterationCheckpointer, materialize
from larder.vocabulary import ENERGY


def compute_nested_energy(release: Release, items_df: DataFrame) -> DataFrame:
    """Return each recipe's ``status``, nesting ``depth``, ``total_grams`` and ``energy``.

    The status is ``cycle`` if a cycle is reachable from the recipe, otherwise ``missing`` if it depends on a
    recipe with no positive-weight items, otherwise ``ok``. Depth and energy are null unless the status is ``ok``.
    """
    components_df = materialize(_aggregate_components(release, items_df))
    recipes_df = materialize(
        components_df.groupBy("recipe_id").agg(
            F.sum("grams").alias("total_grams"), F.sum("energy").alias("own_energy")
        )
    )
    solution_df = _solve(_initial_terms(components_df, recipes_df))
    status = (
        when(col("open_uses") > 0, "cycle")
        .when(col("missing"), "missing")
        .otherwise("ok")
    )
    energy = when(col("depth") > 0, col("constant") * col("total_grams")).otherwise(
        col("own_energy")
    )
    return recipes_df.join(solution_df, "recipe_id", "left").select(
        "recipe_id",
        status.alias("status"),
        when(status == "ok", zeroifnull("depth")).cast("int").alias("depth"),
        "total_grams",
        when(status == "ok", energy).alias("energy"),
    )


def _aggregate_components(release: Release, items_df: DataFrame) -> DataFrame:
    """Sum ``grams`` and ``energy`` per recipe and sub-recipe. Direct ingredients are grouped under a null ``uses``."""
    kcal_df = (
        pivot_food_amounts(release, {"kcal": ENERGY}, "name_zh")
        .groupBy("name_zh")
        .agg(F.max("kcal").alias("kcal"))
    )
    valid_items_df = items_df.where(is_positive(col("grams"))).select(
        "recipe_id",
        col("sub_recipe_id").alias("uses"),
        when(isnull("sub_recipe_id"), col("ingredient")).alias("name_zh"),
        "grams",
    )
    energy = scale_to_portion(zeroifnull("kcal"), col("grams"))
    return (
        skew_join(valid_items_df, kcal_df, ["name_zh"], "left")
        .groupBy("recipe_id", "uses")
        .agg(F.sum("grams").alias("grams"), F.sum(energy).alias("energy"))
    )


def _initial_terms(components_df: DataFrame, recipes_df: DataFrame) -> DataFrame:
    """Build the equation terms for recipes in the dependency graph; standalone recipes are already solved.

    Depths are stored as doubles because they grow exponentially inside a cycle, where they are meaningless.
    """
    total_grams = col("total_grams")
    edges_df = components_df.dropna(subset="uses")
    vertices_df = edges_df.select(
        explode(array("recipe_id", "uses")).alias("recipe_id")
    ).distinct()
    constants_df = recipes_df.join(vertices_df, "recipe_id", "left_semi").select(
        "recipe_id",
        (col("own_energy") / total_grams).alias("weight"),
        lit(0.0).alias("depth"),
    )
    dependencies_df = skew_join(edges_df, recipes_df, ["recipe_id"]).select(
        "recipe_id",
        "uses",
        (col("grams") / total_grams).alias("weight"),
        lit(1.0).alias("depth"),
    )
    return dependencies_df.unionByName(
        constants_df, allowMissingColumns=True
    ).withColumn("missing", lit(False))


def _solve(terms_df: DataFrame) -> DataFrame:
    """Substitute until no term depends on a solved recipe. Each unsolved one then needs another, so reaches a cycle."""
    checkpointer = IterationCheckpointer()
    replacement = _replacement()
    terms_df = checkpointer.advance(terms_df)
    while True:
        terms_df = checkpointer.advance(_substitute(terms_df, replacement))
        if terms_df.where("gained").isEmpty():
            return _build_equations(terms_df)


def _build_equations(terms_df: DataFrame) -> DataFrame:
    """Return one row per recipe. The ``next_`` columns describe its unresolved dependency, if it has exactly one."""
    is_dependency = col("uses").isNotNull()
    return terms_df.groupBy("recipe_id").agg(
        F.max(when(~is_dependency, col("weight"))).alias("constant"),
        F.max(when(~is_dependency, col("depth"))).alias("depth"),
        bool_or("missing").alias("missing"),
        count("uses").alias("open_uses"),
        F.max("uses").alias("next_use"),
        F.max(when(is_dependency, col("weight"))).alias("next_weight"),
        F.max(when(is_dependency, col("depth"))).alias("next_depth"),
    )


def _replacement() -> Column:
    """Expand a term with the sub-recipe equation in ``used``. ``gained`` flags a solved or missing sub-recipe."""
    uses = col("uses")
    weight = col("weight")
    depth = col("depth")
    child = col("used")
    is_solved = child["open_uses"] == 0
    constant_term = _term(
        None,
        weight * child["constant"],
        depth + child["depth"],
        child["missing"],
        gained=is_solved,
    )
    next_term = _term(
        child["next_use"],
        weight * child["next_weight"],
        depth + child["next_depth"],
        False,
        gained=False,
    )
    return (
        when(
            uses.isNull() | (child["open_uses"] > 1),
            array(_term(uses, weight, depth, col("missing"), False)),
        )
        .when(child.isNull(), array(_term(None, 0.0, depth, missing=True, gained=True)))
        .when(is_solved, array(constant_term))
        .otherwise(array(constant_term, next_term))
    )


def _substitute(terms_df: DataFrame, replacement: Column) -> DataFrame:
    """Run one substitution iteration, then combine each recipe's terms that depend on the same sub-recipe."""
    lookup_df = _build_equations(terms_df)
    lookup_df = lookup_df.select(
        col("recipe_id").alias("uses"), struct(*lookup_df.columns[1:]).alias("used")
    )
    return (
        skew_join(terms_df.where(isnotnull("uses")), lookup_df, ["uses"], "left")
        .unionByName(terms_df.where(isnull("uses")), allowMissingColumns=True)
        .select("recipe_id", inline(replacement))
        .groupBy("recipe_id", "uses")
        .agg(
            F.sum("weight").alias("weight"),
            F.max("depth").alias("depth"),
            bool_or("missing").alias("missing"),
            bool_or("gained").alias("gained"),
        )
    )


def _term(
    sub_recipe_id: Column | None,
    weight: Column | float,
    depth: Column,
    missing: Column | bool,
    gained: Column | bool,
) -> Column:
    return struct(
        lit(sub_recipe_id).cast("long").alias("uses"),
        lit(weight).alias("weight"),
        depth.alias("depth"),
        lit(missing).alias("missing"),
        lit(gained).alias("gained"),
    )
