"""Computes the inserts, updates and deletes from a stored release to a newly built one, preserving stored ids."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    lit,
    struct,
    when,
    zeroifnull,
)

from larder.functions.numbers import finite_or_null
from larder.operators.joins import skew_join
from larder.operators.ordering import running_sum, sliced_window
from larder.session import run_concurrently
from larder.sources.release import Release
from larder.sources.scratch import materialize

# Columns used to match a built row to a stored row, per table.
_NATURAL_KEYS = {
    "categories": ["name"],
    "nutrient_categories": ["name"],
    "foods": ["code"],
    "nutrients": ["name", "unit"],
}
# (table, foreign key column, referenced table)
_FOREIGN_KEYS = (
    ("foods", "category_id", "categories"),
    ("nutrients", "category_id", "nutrient_categories"),
    ("food_nutrients", "food_id", "foods"),
    ("food_nutrients", "nutrient_id", "nutrients"),
)
_ID_COLUMNS = (*((name, "id", name) for name in _NATURAL_KEYS), *_FOREIGN_KEYS)
_ACTIONS = {"update": "updated", "insert": "inserted", "delete": "deleted"}


def with_stored_ids(built: Release, stored: Release) -> Release:
    """Return the built release with its ids and foreign keys remapped to the ids of matching stored rows.

    Rows are matched by natural key, and duplicate keys are matched one to one in id order. A null code or name never
    matches. Unmatched rows get ids that the stored release does not use, not even in a dangling foreign key.
    """
    results = run_concurrently(
        built.spark,
        [partial(_build_id_map, built, stored, name) for name in _NATURAL_KEYS],
    )
    id_maps = dict(zip(_NATURAL_KEYS, results, strict=True))
    tables = built.tables()
    for name, column, target in _ID_COLUMNS:
        mapped = skew_join(
            tables[name], id_maps[target].toDF(column, "new_id"), [column], "left"
        )
        tables[name] = mapped.withColumn(column, col("new_id")).select(
            tables[name].columns
        )
    return Release.of(**tables)


def compute_table_delta(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the rows that differ, each with its ``action``: insert, update or delete.

    Rows are matched by ``id``. Tables without an id are matched one to one on all columns, so they have no updates.
    """
    old = _nullify_non_finite(old)
    new = _nullify_non_finite(new)
    if "id" not in old.columns:
        inserts = new.exceptAll(old).withColumn("action", lit("insert"))
        return inserts.union(old.exceptAll(new).withColumn("action", lit("delete")))
    before, after = col("before"), col("after")
    action = (
        when(before.isNull(), "insert")
        .when(after.isNull(), "delete")
        .when(before != after, "update")
    )
    return (
        old.select("id", struct("*").alias("before"))
        .join(new.select("id", struct("*").alias("after")), "id", "full")
        .select(coalesce(after, before).alias("row"), action.alias("action"))
        .dropna(subset="action")
        .select("row.*", "action")
    )


def apply_delta(old: DataFrame, delta: DataFrame) -> DataFrame:
    old = _nullify_non_finite(old)
    is_delete = col("action") == "delete"
    if "id" in old.columns:
        unchanged = old.join(delta, "id", "left_anti")
    else:
        unchanged = old.exceptAll(delta.where(is_delete).drop("action"))
    return unchanged.unionByName(delta.where(~is_delete).drop("action"))


def summarize_update(updated: Release, deltas: Mapping[str, DataFrame]) -> DataFrame:
    """Count the unchanged, updated, inserted and deleted rows per table, along with the final ``row_count``."""

    def summarize_table(name: str, df: DataFrame) -> DataFrame:
        actions = deltas[name].select("action").union(df.select(lit("present")))
        aliases = {**_ACTIONS, "present": "row_count"}
        counts = actions.agg(
            *(
                count_if(col("action") == action).alias(alias)
                for action, alias in aliases.items()
            )
        )
        unchanged = col("row_count") - col("updated") - col("inserted")
        return counts.select(
            lit(name).alias("table_name"), unchanged.alias("unchanged"), "*"
        )

    return reduce(
        DataFrame.union, (summarize_table(*table) for table in updated.tables().items())
    )


def _build_id_map(built: Release, stored: Release, name: str) -> DataFrame:
    key_columns = _NATURAL_KEYS[name]

    def rank_within_key(release: Release) -> DataFrame:
        df = release.table(name).select(
            "id", array(*key_columns).alias("key"), lit(1).alias("one")
        )
        return sliced_window(df, ["key"], ["id"], rank=running_sum("one")).drop("one")

    id_dfs = [
        stored.table(table).select(column).toDF("id")
        for table, column, target in _ID_COLUMNS
        if target == name
    ]
    min_id, max_id = (
        reduce(DataFrame.union, id_dfs)
        .agg(zeroifnull(F.min("id")), zeroifnull(F.max("id")))
        .first()
    )
    unused_id = max_id + col("id") if max_id < 2**62 else min_id - col("id")
    stored_ids = (
        rank_within_key(stored)
        .where(col("key")[0].isNotNull())
        .withColumnRenamed("id", "stored_id")
    )
    joined = rank_within_key(built).join(stored_ids, ["key", "rank"], "left")
    return materialize(
        joined.select("id", coalesce("stored_id", unused_id).alias("new_id"))
    )


def _nullify_non_finite(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            column: finite_or_null(col(column))
            for column, dtype in df.dtypes
            if dtype == "double"
        }
    )
