"""Tests for model accuracy on held-out rows and for target leakage."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from larder.models.category import predict_categories
from larder.models.energy import predict_energy
from larder.models.exchange_groups import cluster_exchange_groups
from larder.models.label_matcher import match_labels
from larder.models.minerals import estimate_minerals
from larder.sources.release import open_release
from larder.sources.tables import read_table
from larder.vocabulary import ENERGY, MACROS, MINERALS
from tests.comparison import assert_same_rows
from tests.tables import make_release, table

SHARED_CODE = "A1"


@pytest.fixture(scope="module")
def sample(spark, medium_dir):
    return open_release(spark, medium_dir)


@pytest.fixture(scope="module")
def awkward(spark, awkward_dir):
    return open_release(spark, awkward_dir)


@pytest.fixture(scope="module")
def has_shared_code(awkward):
    return col("food_id").isin(
        [food.id for food in awkward.foods.collect() if food.code == SHARED_CODE]
    )


def compute_relative_median_error(pdf, actual_col: str, predicted_col: str) -> float:
    labeled = pdf.dropna(subset=actual_col)
    return (labeled[predicted_col] - labeled[actual_col]).abs().median() / (
        labeled[actual_col] - labeled[actual_col].median()
    ).abs().median()


def with_modified_nutrient_values(release, food_filter, nutrient_names):
    ids = [
        nutrient.id
        for nutrient in release.nutrients.collect()
        if nutrient.name in nutrient_names
    ]
    value = when(food_filter & col("nutrient_id").isin(ids), 333.0).otherwise(
        col("value_per_100g")
    )
    return release.replace(
        food_nutrients=release.food_nutrients.withColumn("value_per_100g", value)
    )


def test_energy_accuracy(sample):
    assert (
        compute_relative_median_error(
            predict_energy(sample).toPandas(), "measured_energy", "predicted_energy"
        )
        <= 0.1
    )


def test_energy_model_is_robust_to_sign_and_scale_errors(spark):
    rng, foods = random.Random(3), []
    for i in range(300):
        amounts = {name: rng.uniform(0, 30) for name in MACROS.values()}
        amounts[ENERGY] = float(np.dot(list(amounts.values()), [17, 37, 16]))
        if i % 10 == 0:
            amounts[rng.choice(list(amounts))] *= rng.choice([-1, 1000])
        foods.append({"code": str(i), "amounts": amounts})
    pdf = predict_energy(make_release(spark, foods)).toPandas()
    assert (
        compute_relative_median_error(pdf, "measured_energy", "predicted_energy")
        <= 0.01
    )


def test_energy_predictions_are_held_out_finite_and_non_negative(
    awkward, has_shared_code
):
    before_df = predict_energy(awkward)
    after_df = predict_energy(
        with_modified_nutrient_values(awkward, has_shared_code, [ENERGY])
    )
    assert_same_rows(
        *(
            df.where(has_shared_code).drop("measured_energy")
            for df in (before_df, after_df)
        )
    )
    assert all(0 <= row.predicted_energy < np.inf for row in before_df.collect())


def test_category_accuracy(sample):
    pdf = predict_categories(sample).toPandas().dropna(subset="known_category_id")
    assert (pdf.known_category_id == pdf.predicted_category_id).mean() >= 0.95


def test_category_predictions_are_held_out_and_cover_every_food(
    awkward, has_shared_code, as_if_large
):
    modified_category = when(col("code") == SHARED_CODE, 2).otherwise(
        col("category_id")
    )
    before_df = predict_categories(awkward)
    after_df = predict_categories(
        awkward.replace(
            foods=awkward.foods.withColumn("category_id", modified_category)
        )
    )
    assert_same_rows(
        *(
            df.where(has_shared_code).drop("known_category_id")
            for df in (before_df, after_df)
        )
    )
    rows = before_df.collect()
    assert len(rows) == awkward.foods.count()
    assert {row.predicted_category_id for row in rows} <= {
        row.known_category_id for row in rows
    } - {None}


def test_mineral_accuracy(sample):
    pdf = estimate_minerals(sample).toPandas()
    for name in MINERALS:
        assert (
            compute_relative_median_error(
                pdf[pdf.nutrient_name == name], "measured", "estimated"
            )
            <= 0.6
        )


def test_mineral_estimates_are_held_out_and_null_only_without_training_data(
    awkward, has_shared_code, as_if_large
):
    before_df = estimate_minerals(awkward)
    after_df = estimate_minerals(
        with_modified_nutrient_values(awkward, has_shared_code, MINERALS)
    )
    assert_same_rows(
        *(df.where(has_shared_code).drop("measured") for df in (before_df, after_df))
    )
    rows = before_df.collect()
    measured_minerals = {row.nutrient_name for row in rows if row.measured is not None}
    assert len(rows) == len(MINERALS) * awkward.foods.count()
    assert all(
        (
            row.estimated >= 0
            if row.nutrient_name in measured_minerals
            else row.estimated is None
        )
        for row in rows
    )


def test_label_accuracy(spark, sample, medium_dir):
    log_df = read_table(spark, medium_dir, "intake_log")
    pdf = match_labels(sample.foods, log_df).toPandas()
    confirmed = pdf.dropna(subset="confirmed_code")
    assert (confirmed.confirmed_code == confirmed.predicted_code).mean() >= 0.85
    assert (
        len(pdf)
        == log_df.dropna(subset="photo_label").select("entry_id").distinct().count()
    )


def test_label_alias_is_learned_only_from_other_users(spark):
    foods = [
        {
            "id": 1,
            "code": "K1",
            "name_zh": "糙米飯",
            "name_en": "Brown rice",
            "alias": "玄米、胚芽飯",
        }
    ]
    entries = [
        (1, "阿嬤的味道", "K1"),
        (1, "阿嬤的味道", None),
        (2, "阿嬤的味道", "k1"),
    ]
    entries += [(2, " BROWN RICCE", None), (2, "玄米", None), (2, " ", None)]
    log_rows = [
        {
            "entry_id": entry_id,
            "user_id": user_id,
            "photo_label": label,
            "food_code": code,
        }
        for entry_id, (user_id, label, code) in enumerate(entries)
    ]
    assert_same_rows(
        match_labels(
            table(spark, "foods", foods), table(spark, "intake_log", log_rows * 2)
        ),
        [
            (0, "K1", None),
            (1, None, None),
            (2, None, "K1"),
            (3, None, "K1"),
            (4, None, "K1"),
            (5, None, None),
        ],
    )


@pytest.mark.parametrize("release", ["sample", "awkward"])
def test_exchange_group_clusters_are_compact_and_converged(request, release):
    pdf = cluster_exchange_groups(request.getfixturevalue(release)).toPandas()
    points = pdf[list(MACROS)].to_numpy()
    centroids = pdf[[f"center_{column}" for column in MACROS]].to_numpy()
    dist_to_assigned = np.linalg.norm(points - centroids, axis=1)
    dist_to_nearest = np.linalg.norm(
        points[:, None] - np.unique(centroids, axis=0), axis=2
    ).min(axis=1)
    cluster_means = pdf.groupby("cluster_id")[list(MACROS)].transform("mean").to_numpy()

    assert set(pdf.cluster_id) <= set(range(1, 13))
    assert (dist_to_assigned <= dist_to_nearest + 1e-9).all()
    assert np.linalg.norm(cluster_means - centroids, axis=1).max() <= 0.5
    assert (dist_to_assigned**2).sum() <= 0.12 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()


def test_predictions_are_non_null_when_all_food_codes_are_null(sample):
    null_code_release = sample.replace(
        foods=sample.foods.withColumn("code", lit(None).cast("string"))
    )
    assert (
        predict_categories(null_code_release)
        .where("predicted_category_id IS NULL")
        .isEmpty()
    )
    assert estimate_minerals(null_code_release).where("estimated IS NULL").isEmpty()
