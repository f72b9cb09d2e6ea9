"""Catalog jobs over the release and the ``catalog_requests`` table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from larder.catalog import (
    amounts,
    browse,
    questions,
    rankings,
    requests,
    screens,
    substitutes,
    summaries,
)
from larder.catalog.screens import Bound
from larder.operators.ranking import top_k
from larder.sources.lookups import Lookups, missing_layouts, update_layouts
from larder.sources.release import open_release
from larder.sources.scratch import scratch_path
from larder.sources.tables import read_requests, write_table
from larder.vocabulary import FAT, MAIN_NUTRIENTS, PROTEIN, SODIUM, VITAMIN

CHICKEN = "雞"
CHICKEN_FILLET = "家常嫩雞柳"
CHICKEN_RICE = (("家常香粳飯", 200.0), (CHICKEN_FILLET, 120.0), ("家常炒菜油", 10.0))


def catalog_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count foods, nutrients and categories for a dashboard."""
    return browse.count_table_rows(
        open_release(spark, data_dir).tables(["foods", "nutrients", "categories"])
    )


def find_foods_by_name(
    spark: SparkSession, data_dir: str, text: str = CHICKEN, limit: int = 20
) -> DataFrame:
    """Return the first ``limit`` foods whose Chinese name contains ``text``, with their category."""
    return browse.find_foods(open_release(spark, data_dir), text, limit)


def find_vitamins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nutrients that are vitamins, ranked by name."""
    return browse.find_nutrients(open_release(spark, data_dir), VITAMIN)


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the foods per category and rank by descending count."""
    return browse.count_foods_by_category(open_release(spark, data_dir))


def foods_in_category(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Return the first ``limit`` foods by id in each category."""
    return browse.preview_categories(open_release(spark, data_dir), limit)


def export_measurements(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the release as a single denormalized table. Writes ``measurements``."""
    return write_table(
        browse.denormalize_measurements(open_release(spark, data_dir)),
        output_dir,
        "measurements",
    )


def food_macro_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per food, with energy, macronutrients and sodium as columns."""
    return amounts.pivot_food_amounts(
        open_release(spark, data_dir), MAIN_NUTRIENTS, "code", "name_zh"
    )


def top_protein_foods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest protein measurements."""
    return rankings.get_top_measurements(
        open_release(spark, data_dir), PROTEIN
    ).withColumnRenamed("value", "protein")


def top_foods_per_nutrient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five foods by value for each nutrient."""
    return rankings.rank_foods_per_nutrient(open_release(spark, data_dir))


def high_protein_low_fat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten foods by protein among those with over 20 g of protein and under 5 g of fat."""
    bounds = {"protein": Bound(PROTEIN, above=20), "fat": Bound(FAT, below=5)}
    foods = screens.screen_foods(
        open_release(spark, data_dir), bounds, categorized_only=True
    )
    return top_k(foods, [desc("protein"), "food_id"], 10).select(
        "place", "food_id", "name_zh", "category", *bounds
    )


def low_sodium_foods(
    spark: SparkSession, data_dir: str, limit_mg: float = 120.0
) -> DataFrame:
    """Return all foods with a known sodium amount below ``limit_mg`` per 100 g."""
    return screens.screen_foods(
        open_release(spark, data_dir), {"sodium": Bound(SODIUM, below=limit_mg)}
    )


def answer_screen_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the match count and top ten foods for each requested set of nutrient ranges."""
    return screens.evaluate_screens(
        open_release(spark, data_dir), read_requests(spark, data_dir, "screen")
    )


def screen_foods_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the match count and top food for each screen request and category with matches."""
    return screens.evaluate_screens_by_category(
        open_release(spark, data_dir), read_requests(spark, data_dir, "screen")
    )


def answer_food_questions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    food_id: int = 1,
    name: str = CHICKEN_FILLET,
) -> DataFrame:
    """Look up food profiles by id and by name, and one recipe's totals. Writes lookup tables if missing or stale."""
    lookup_dir = data_dir
    if missing_layouts(spark, data_dir):
        lookup_dir = output_dir or scratch_path(spark, "lookups")
        update_layouts(spark, data_dir, lookup_dir)
    lookups = Lookups(spark, data_dir, lookup_dir)

    def format_result(
        label: str, df: DataFrame, value_col: str = "value_per_100g"
    ) -> DataFrame:
        return df.select(
            lit(label).alias("question"),
            "nutrient_name",
            col(value_col).alias("value"),
            "unit",
        )

    return (
        format_result("by_id", questions.get_food_profile(lookups, "id", food_id))
        .union(
            format_result(
                "by_name", questions.get_food_profile(lookups, "name_zh", name)
            )
        )
        .union(
            format_result(
                "recipe",
                questions.compute_single_recipe_totals(lookups, CHICKEN_RICE),
                "total",
            )
        )
    )


def lookup_food_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested measurements for each exact-name lookup."""
    return requests.get_profiles_by_exact_name(
        open_release(spark, data_dir), read_requests(spark, data_dir, "lookup")
    )


def lookup_partial_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to twenty foods whose name contains each lookup's term, with their main nutrient amounts."""
    return requests.find_variants_by_partial_name(
        open_release(spark, data_dir), read_requests(spark, data_dir, "lookup")
    )


def compare_foods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nutrient amounts of the foods in each comparison request."""
    return requests.build_food_comparisons(
        open_release(spark, data_dir), read_requests(spark, data_dir, "compare")
    )


def category_nutrient_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for each nutrient, per food category and overall."""
    return summaries.compute_nutrient_distributions(open_release(spark, data_dir))


def approx_nutrient_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and 99th percentile of each nutrient."""
    return summaries.estimate_nutrient_quantiles(
        open_release(spark, data_dir).food_nutrients
    )


def cooking_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize energy, fat and sodium by cooking method within each category."""
    return summaries.summarize_by_cooking_method(open_release(spark, data_dir))


def protein_substitutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each food's five nearest neighbours by protein within its category."""
    neighbours = substitutes.find_nearest_by_nutrient(
        open_release(spark, data_dir), PROTEIN
    )
    return neighbours.withColumnsRenamed(
        {"amount": "protein", "substitute_amount": "substitute_protein"}
    )


def healthier_alternatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each food, find the three lowest-fat foods in its category with similar protein and less fat."""
    alternatives = substitutes.find_lighter_alternatives(
        open_release(spark, data_dir), keep=PROTEIN, reduce=FAT
    )
    renames = {
        "kept": "alternative_protein",
        "reduced": "alternative_fat",
        "saved": "fat_saved",
    }
    return alternatives.withColumnsRenamed(renames)


def similar_food_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each food's five nearest neighbours by macronutrients across all categories."""
    return substitutes.find_nearest_by_macros(open_release(spark, data_dir))
