"""Case-folded trigram indexes over the food names and nutrient names of a release.

Trigrams do not depend on word boundaries, so they work for Chinese as well as Latin or Greek text. Each
index is a regular table sorted by gram, so a search reads only the row groups containing its trigrams.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    explode,
    lit,
    map_from_arrays,
    when,
)

from larder.functions.text import fold_case, fold_literal
from larder.operators.joins import skew_join, repartition_for_fanout
from larder.operators.substrings import GRAM_WIDTH, trigram_postings
from larder.sources.derived import fingerprint, is_current, record_source
from larder.sources.filesystem import Location
from larder.sources.patched import PatchedTable
from larder.sources.release import open_release
from larder.sources.scratch import materialize, scratch_path
from larder.sources.tables import read_table, write_table

FOOD_INDEX = "food_trigrams"
NUTRIENT_INDEX = "nutrient_trigrams"
INDEXES = {FOOD_INDEX: "foods", NUTRIENT_INDEX: "nutrients"}
SEARCHED_FIELDS = ("name_zh", "name_en", "alias")

_ENTRY_COLUMNS = ["code", "field", "pos", "gram"]


def food_texts(foods: DataFrame) -> DataFrame:
    """Return ``food_id``, ``field`` and case-folded ``text`` for each non-null searchable field."""
    return _case_folded_fields(foods.withColumnRenamed("id", "food_id"), ["food_id"])


def food_index(foods: DataFrame) -> DataFrame:
    return trigram_postings(repartition_for_fanout(food_texts(foods), "food_id"))


def nutrient_index(nutrients: DataFrame) -> DataFrame:
    return trigram_postings(
        nutrients.select(
            col("id").alias("nutrient_id"), fold_case("name").alias("text")
        )
    )


def write_index(index: DataFrame, folder: str | None, name: str) -> DataFrame:
    """Write an index clustered by gram, overwriting any existing one."""
    return write_table(index, folder, name, cluster_by=("gram", index.columns[0]))


def index_release(
    spark: SparkSession, release_dir: str, name: str, folder: str | None = None
) -> DataFrame:
    """Build and write one index for a stored release, recording the fingerprint of its source table."""
    folder = folder or scratch_path(spark, "index")
    source_fingerprint = fingerprint(spark, release_dir, INDEXES[name])
    build_index = food_index if name == FOOD_INDEX else nutrient_index
    index = write_index(
        build_index(open_release(spark, release_dir).table(INDEXES[name])), folder, name
    )
    record_source(spark, folder, name, source_fingerprint)
    return index


def load_indexes(
    spark: SparkSession, release_dir: str, folder: str | None = None
) -> dict[str, DataFrame]:
    """Load indexes by name from ``folder`` (default: ``release_dir``), skipping incomplete or stale ones."""
    folder = folder or release_dir
    return {
        name: read_table(spark, folder, name)
        for name, table in INDEXES.items()
        if is_current(spark, folder, name, fingerprint(spark, release_dir, table))
    }


def current_index(
    spark: SparkSession, release_dir: str, name: str, folder: str | None = None
) -> DataFrame:
    """Return the release's own index, falling back to ``folder`` and rebuilding it there if missing or stale."""
    indexes = load_indexes(spark, release_dir, folder) | load_indexes(
        spark, release_dir
    )
    return (
        indexes[name]
        if name in indexes
        else index_release(spark, release_dir, name, folder)
    )


def index_by_code(spark: SparkSession, folder: str) -> PatchedTable:
    """Open the code-keyed index that ``refresh_food_index`` maintains in ``folder``."""
    schema = "code string, field string, pos int, gram string"
    return PatchedTable(Location(spark, folder) / "code_trigrams", schema, "code")


def match_phrase(index: DataFrame, phrase: str) -> DataFrame:
    """Return the ids whose text contains a literal phrase, using only the index.

    A phrase matches when all of its trigrams align on the same start position. A phrase shorter than a
    trigram matches nothing.
    """
    folded = fold_literal(phrase)
    offsets: dict[str, list[int]] = {}
    for offset in range(len(folded) - GRAM_WIDTH + 1):
        offsets.setdefault(folded[offset : offset + GRAM_WIDTH], []).append(offset)
    key_columns = [column for column in index.columns if column not in ("pos", "gram")]
    if not offsets:
        return index.select(key_columns[0]).limit(0)
    offsets_by_gram = map_from_arrays(lit(list(offsets)), lit(list(offsets.values())))
    return (
        index.where(col("gram").isin(list(offsets)))
        .withColumn("offset", explode(offsets_by_gram[col("gram")]))
        .groupBy(*key_columns, col("pos") - col("offset"))
        .count()
        .where(col("count") == len(folded) - GRAM_WIDTH + 1)
        .select(key_columns[0])
        .distinct()
    )


def texts_by_code(foods: DataFrame) -> DataFrame:
    """Return distinct case-folded texts by ``code`` and ``field``. Unlike ids, codes are stable across releases."""
    return _case_folded_fields(foods.dropna(subset="code"), ["code"]).distinct()


def entries_by_code(texts: DataFrame) -> DataFrame:
    """Build index entries from ``texts_by_code`` output, merging the entries of foods that share a code."""
    return trigram_postings(repartition_for_fanout(texts, "code", "text")).distinct()


def diff_index_entries(old_texts: DataFrame, new_texts: DataFrame) -> DataFrame:
    """Return the index entries that changed from old to new, each with an ``action`` of add or remove.

    Full texts are compared first, so only changed fields are tokenized into trigrams.
    """
    texts = old_texts.withColumn("is_new", lit(False)).unionByName(
        new_texts.withColumn("is_new", lit(True))
    )
    texts = materialize(texts)

    def symmetric_difference(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
        flags = df.groupBy(*key_columns).agg(
            bool_and("is_new").alias("only_new"), bool_or("is_new").alias("is_new")
        )
        return flags.where(col("only_new") | ~col("is_new"))

    changed_fields = (
        symmetric_difference(texts, ["code", "field", "text"])
        .select("code", "field")
        .distinct()
    )
    entries = trigram_postings(
        repartition_for_fanout(
            skew_join(texts, changed_fields, ["code", "field"], "left_semi"),
            "code",
            "text",
        )
    )
    action = when(col("is_new"), "add").otherwise("remove")
    return symmetric_difference(entries, _ENTRY_COLUMNS).select(
        *_ENTRY_COLUMNS, action.alias("action")
    )


def apply_index_changes(entries: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply additions and removals to the index entries. This operation is idempotent."""
    added = changes.where(col("action") == "add").select(*_ENTRY_COLUMNS)
    return entries.join(changes, _ENTRY_COLUMNS, "left_anti").unionByName(added)


def _case_folded_fields(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    texts = df.unpivot(
        list(key_columns), list(SEARCHED_FIELDS), "field", "text"
    ).dropna(subset="text")
    return texts.withColumn("text", fold_case("text"))
