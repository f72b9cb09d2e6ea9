"""Search jobs over the release and the ``catalog_requests`` table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from larder.feed.cleaning import clean_distinct
from larder.search import index, synonyms, terms
from larder.search.phrase import filter_by_phrase
from larder.sources.derived import fingerprint
from larder.sources.release import open_release
from larder.sources.scratch import scratch_path
from larder.sources.tables import read_requests, read_table, write_table

CHICKEN_THIGH = "雞腿排"


def index_food_trigrams(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the substring index over food names and aliases. Writes ``food_trigrams``."""
    return index.index_release(spark, data_dir, index.FOOD_INDEX, output_dir)


def index_nutrient_trigrams(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the substring index over nutrient names. Writes ``nutrient_trigrams``."""
    return index.index_release(spark, data_dir, index.NUTRIENT_INDEX, output_dir)


def search_food_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    phrase: str = CHICKEN_THIGH,
) -> DataFrame:
    """Use the index to find foods whose names contain a phrase. Writes ``food_trigrams`` if needed."""
    food_index = index.current_index(spark, data_dir, index.FOOD_INDEX, output_dir)
    matches = filter_by_phrase(
        _foods(spark, data_dir), index.SEARCHED_FIELDS, phrase, food_index
    )
    return matches.select(matches.id.alias("food_id"), *index.SEARCHED_FIELDS)


def match_food_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all matching foods for each search term of three or more characters."""
    food_index = index.load_indexes(spark, data_dir).get(index.FOOD_INDEX)
    return terms.foods_for_long_terms(
        _foods(spark, data_dir), read_requests(spark, data_dir, "search"), food_index
    )


def scan_short_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all matching foods for each search term of one or two characters."""
    return terms.foods_for_short_terms(
        _foods(spark, data_dir), read_requests(spark, data_dir, "search")
    )


def answer_search_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matching foods per search request, choosing the matching rule by term length."""
    food_index = index.load_indexes(spark, data_dir).get(index.FOOD_INDEX)
    return terms.answer_searches(
        _foods(spark, data_dir), read_requests(spark, data_dir, "search"), food_index
    )


def search_nutrients(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each search request, return the nutrients whose name contains its term."""
    nutrient_index = index.load_indexes(spark, data_dir).get(index.NUTRIENT_INDEX)
    nutrients = open_release(spark, data_dir).nutrients
    return terms.nutrients_for_requests(
        nutrients, read_requests(spark, data_dir, "search"), nutrient_index
    )


def match_name_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the food names that match each requested wildcard pattern."""
    return terms.answer_patterns(
        _foods(spark, data_dir), read_requests(spark, data_dir, "pattern")
    )


def refresh_food_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the entries to add and remove to bring the index of the stored foods in line with the feed.

    Writes them to ``code_trigram_changes`` and applies them to that index, ``code_trigrams``. The full index is
    written once; later runs rewrite only the buckets whose changes differ. Read it with ``index_by_code``.
    """
    output_dir = output_dir or scratch_path(spark, "index")
    source_fingerprint = fingerprint(spark, data_dir, "foods")
    stored_texts = index.texts_by_code(_foods(spark, data_dir))
    feed_foods = clean_distinct(
        read_table(spark, data_dir, "feed_records"), ("code", *index.SEARCHED_FIELDS)
    )
    feed_texts = index.texts_by_code(feed_foods)
    changes = write_table(
        index.diff_index_entries(stored_texts, feed_texts),
        output_dir,
        "code_trigram_changes",
    )
    code_index = index.index_by_code(spark, output_dir)
    code_index.update(
        index.entries_by_code(stored_texts),
        source_fingerprint,
        changes,
        index.apply_index_changes,
    )
    return changes


def build_synonyms(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the mapping from common names to official names. Writes ``synonyms``."""
    return write_table(
        synonyms.synonym_table(_foods(spark, data_dir)), output_dir, "synonyms"
    )


def synonym_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group foods that are connected by shared official or common names."""
    return synonyms.group_by_shared_names(_foods(spark, data_dir))


def near_duplicate_foods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of foods with identical or near-duplicate names."""
    return synonyms.find_near_duplicates(_foods(spark, data_dir))


def _foods(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_release(spark, data_dir).foods
