"""Holdout helpers that prevent target leakage: grouped k-fold and leave-one-group-out statistics."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, isnull, lit, pmod, when, xxhash64

from larder.operators.joins import measured, skew_join
from larder.session import run_concurrently

Summarize = Callable[[DataFrame, list[str]], DataFrame]


def code_group() -> Column:
    """Return the holdout group key: a hash of ``code``, or of ``food_id`` if the code is null."""
    return when(isnull("code"), xxhash64("food_id")).otherwise(xxhash64("code"))


def assign_fold(group: Column | str, num_folds: int) -> Column:
    """Hash each group to a fold in ``[0, num_folds)``, for models that are fitted once per fold."""
    return pmod(xxhash64(group), lit(num_folds)).cast("int")


def with_token_statistics(
    tokens: DataFrame, summarize: Summarize, of_one_food: Column
) -> DataFrame:
    """Add token statistics to each food-token row: ``overall`` for all foods and ``own`` for the food's code.

    For counts and sums, ``overall - own`` equals the statistics computed without that code, so a single
    pass replaces fitting one model per held-out code. ``summarize`` aggregates token rows by the given
    keys into one statistics column. ``of_one_food`` computes the same statistics from a single row, which
    suffices for foods with a unique code. Tokens without statistics are dropped; ``own`` may be null.
    """
    overall = summarize(tokens, ["token"]).toDF("token", "overall")
    per_code = summarize(tokens.where("shares_code"), ["code", "token"]).toDF(
        "code", "token", "own"
    )
    overall, per_code = run_concurrently(
        tokens.sparkSession, [partial(measured, df) for df in (overall, per_code)]
    )
    joined = skew_join(
        skew_join(tokens, per_code, ["code", "token"], "left"), overall, ["token"]
    )
    return joined.withColumn("own", coalesce("own", of_one_food))
