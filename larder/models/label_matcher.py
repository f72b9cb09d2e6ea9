"""Match photo labels to foods using user confirmations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, desc, when

from larder.diary.photos import clean_label
from larder.functions.text import fold_case, trim_spaces
from larder.models.holdout import assign_fold
from larder.operators.joins import skew_join
from larder.operators.ordering import number_rows
from larder.operators.ranking import top_per_group
from larder.search.fuzzy import find_nearest_names
from larder.search.synonyms import synonym_pairs
from larder.sources.scratch import materialize

_FOLDS = 32
# Name match weights, in user confirmations. An exact, unambiguous match outweighs one mistaken confirmation.
_HIGH_CONFIDENCE_NAME_VOTES = 1.5
_LOW_CONFIDENCE_NAME_VOTES = 0.5


def match_labels(foods: DataFrame, intake_log: DataFrame) -> DataFrame:
    """Return the ``confirmed_code`` and ``predicted_code`` of every entry with a photo label.

    Each user who confirmed a food for a label counts as one vote, which captures aliases missing from the
    reference tables. The closest Chinese, English or common name adds a weighted vote, which covers unseen
    labels. Users are split into folds, and predictions are out-of-fold to prevent target leakage.
    """
    codes = foods.select(
        col("code").alias("food_code"), col("code").alias("code")
    ).distinct()
    entries = (
        intake_log.dropna(subset="photo_label")
        .select("entry_id", "user_id", "photo_label", "food_code")
        .distinct()
    )
    entries = entries.withColumns(
        {"fold": assign_fold("user_id", _FOLDS), "label": fold_case(clean_label())}
    )
    entries = materialize(
        skew_join(entries, codes, ["food_code"], "left").drop(
            "photo_label", "food_code"
        )
    )
    label_folds = materialize(entries.select("label", "fold").dropna().distinct())
    votes = (
        _count_user_votes(entries, label_folds)
        .unionByName(_count_name_votes(foods, label_folds))
        .groupBy("label", "fold", "code")
        .agg(F.sum("votes").alias("votes"))
        .where(col("votes") > 0)
    )
    matches = top_per_group(votes, ["label", "fold"], [desc("votes"), "code"], 1)
    return skew_join(
        entries,
        matches.withColumnRenamed("code", "predicted_code"),
        ["label", "fold"],
        "left",
    ).select("entry_id", col("code").alias("confirmed_code"), "predicted_code")


def _count_user_votes(entries: DataFrame, label_folds: DataFrame) -> DataFrame:
    """Return overall votes and negated in-fold votes per label and fold, which sum to the out-of-fold votes."""
    per_fold = (
        entries.dropna(subset=["label", "code"])
        .groupBy("label", "code", "fold")
        .agg(count_distinct("user_id").alias("votes"))
    )
    overall = per_fold.groupBy("label", "code").agg(F.sum("votes").alias("votes"))
    return skew_join(overall, label_folds, ["label"]).unionByName(
        per_fold.withColumn("votes", -col("votes"))
    )


def _count_name_votes(foods: DataFrame, label_folds: DataFrame) -> DataFrame:
    """Return one weighted vote per label and fold, for the lowest food code with the closest name."""
    distinct_names = (
        foods.unpivot("code", ["name_zh", "name_en"], "field", "name")
        .select("name", "code")
        .union(synonym_pairs(foods, "code").select("synonym", "code"))
        .dropna()
        .groupBy(fold_case(trim_spaces("name")).alias("text"))
        .agg(
            F.min("code").alias("code"),
            (F.min("code") == F.max("code")).alias("is_unique"),
        )
    )
    names = number_rows(distinct_names, ["text"])
    is_high_confidence = (col("distance") == 0) & col("is_unique")
    votes = find_nearest_names(
        names, label_folds.select(col("label").alias("query")).distinct()
    ).select(
        col("query").alias("label"),
        "code",
        when(is_high_confidence, _HIGH_CONFIDENCE_NAME_VOTES)
        .otherwise(_LOW_CONFIDENCE_NAME_VOTES)
        .alias("votes"),
    )
    return label_folds.join(votes, "label")
