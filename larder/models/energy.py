"""Estimates the energy per gram of protein, fat and carbohydrate by regression."""

import sys

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    nanvl,
)

from larder.catalog.amounts import pivot_food_amounts
from larder.catalog.substitutes import REFERENCE_PORTION_GRAMS
from larder.functions.numbers import sum_columns
from larder.models.holdout import code_group, assign_fold
from larder.sources.release import Release
from larder.sources.scratch import materialize
from larder.vocabulary import ENERGY_AND_MACROS, KCAL_PER_GRAM, MACROS

_FOLDS = 5
_NUM_ITERATIONS = 5
# Lower bound on residuals, in kcal, so that a perfectly fitted food does not get infinite weight.
_MIN_RESIDUAL = 1.0
# Weak regularization towards the standard factors, just enough to determine any that the data does not constrain.
_PRIOR_WEIGHT = 1e-6


def predict_energy(release: Release) -> DataFrame:
    """Return ``measured_energy`` and ``predicted_energy`` for every food whose three macronutrients are known."""
    foods = pivot_food_amounts(release, ENERGY_AND_MACROS, "code").dropna(
        subset=list(MACROS)
    )
    foods = materialize(
        foods.withColumn("fold", assign_fold(code_group(), _FOLDS)).drop("code")
    )
    predicted = nanvl(_predicted_energy(_fit_factors(foods), col("fold")), lit(0.0))
    return foods.select(
        "food_id",
        col("energy").alias("measured_energy"),
        least(greatest(predicted, lit(0.0)), lit(sys.float_info.max)).alias(
            "predicted_energy"
        ),
    )


def _fit_factors(foods: DataFrame) -> np.ndarray:
    """Fit the three energy factors for each fold by minimizing absolute error on the other folds.

    Absolute error is robust to outliers in energy. It is minimized by iteratively reweighted least squares,
    with one aggregation per iteration computing the 3 x 3 normal equations for all folds.
    """
    is_valid = (least("energy", *MACROS) >= 0) & (
        greatest(*MACROS) <= REFERENCE_PORTION_GRAMS
    )
    training = (
        foods.dropna(subset="energy")
        .where(is_valid)
        .withColumn("held_out", explode(lit(list(range(_FOLDS)))))
        .where(col("held_out") != col("fold"))
    )
    moments = array(
        *(
            expr(f"sum(weight * {row} * {column})")
            for row in MACROS
            for column in (*MACROS, "energy")
        )
    )
    prior = np.array([KCAL_PER_GRAM[column] for column in MACROS])
    factors = np.tile(prior, (_FOLDS, 1))
    for _ in range(_NUM_ITERATIONS):
        residual = F.abs(col("energy") - _predicted_energy(factors, col("held_out")))
        weighted = training.withColumn(
            "weight", 1 / greatest(residual, lit(_MIN_RESIDUAL))
        )
        for fold, sums in weighted.groupBy("held_out").agg(moments).collect():
            system = np.reshape(
                sums, (len(MACROS), -1)
            ) + _PRIOR_WEIGHT * np.column_stack([np.eye(len(MACROS)), prior])
            factors[fold] = np.linalg.lstsq(system[:, :-1], system[:, -1], rcond=None)[
                0
            ]
    return factors


def _predicted_energy(factors: np.ndarray, fold: Column) -> Column:
    factors_by_macro = dict(zip(MACROS, factors.T.tolist(), strict=True))
    return sum_columns(
        col(column) * get(lit(factors_by_macro[column]), fold) for column in MACROS
    )
