"""Mixes sources according to target weights, truncating each at its exact word budget.

Every document gets a pseudo-random hash key. Prefix sums of document sizes in key order locate each source's
cutoff. They are computed over range partitions, so no source has to fit in a single task. The cutoffs, one row per
source, are joined back to compute each document's allocation, so texts are never sorted.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    count,
    explode,
    expr,
    get,
    least,
    lit,
    regexp_count,
    sequence,
    split,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from larder.llm.rows import checkpoint_rows
from larder.operators.joins import measured, skew_join
from larder.operators.ordering import number_rows, running_sum, sliced_window

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_WORD_END_PATTERN = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"
_SOURCE_COL = "_mix_source"
_CUTOFF_COL = "_mix_cut"


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign the weights in ``pattern`` round-robin to the sources, ordered by code point with nulls last."""
    sources = number_rows(
        docs.select("source").distinct(), [col("source").asc_nulls_last()], "place"
    )
    weight_idx = ((col("place") - 1) % len(pattern)).cast("int")
    return sources.select(
        "source",
        get(lit([float(weight) for weight in pattern]), weight_idx).alias("weight"),
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add ``size``, ``source_size``, the source's ``target`` and ``taken`` (words sampled across all epochs).

    The total budget, ``share`` times the corpus word count, is split across sources by ``weight``. Each target is
    capped at ``max_epochs`` times the source's size, and the excess is redistributed. Null is treated as a regular
    source. Sources without a positive weight get no budget, and multiple weights for one source are summed.

    A source's budget is its rounded target. It is allocated to full epochs first, then to documents in key order,
    truncating the last one. Duplicates of that document (same id and text) split its allocation evenly, rounded down.
    """
    word_count = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast(
        "bigint"
    )
    hash_key = xxhash64(lit(seed), "doc_id", "text")
    # Wrap the source in an array to make the join key null-safe.
    source_key = array("source").alias(_SOURCE_COL)

    doc_sizes = checkpoint_rows(
        docs.groupBy(source_key, hash_key.alias("key"), word_count.alias("size"))
        .agg(count("*").alias("copies"))
        .withColumn("words", col("size") * col("copies"))
    )
    sources = checkpoint_rows(
        doc_sizes.groupBy(_SOURCE_COL)
        .agg(F.sum("words").alias("source_size"))
        .join(
            weights.where("weight > 0")
            .groupBy(source_key)
            .agg(F.sum("weight").alias("weight")),
            _SOURCE_COL,
            "left",
        )
        .withColumn("weight", zeroifnull("weight").cast("double"))
    )
    cutoffs = measured(
        _compute_source_cutoffs(doc_sizes, _with_targets(sources, share, max_epochs))
    )

    cutoff = col(_CUTOFF_COL)
    sort_key = struct(hash_key.alias("key"), col("size"))
    partial_epoch_words = (
        when(sort_key < cutoff["place"], col("size"))
        .when(sort_key == cutoff["place"], cutoff["part"])
        .otherwise(0)
    )
    docs_with_size = docs.withColumns({"size": word_count, _SOURCE_COL: source_key})
    output_cols = {
        "source_size": cutoff["source_size"],
        "target": cutoff["target"],
        "taken": cutoff["epochs"] * col("size") + partial_epoch_words,
    }
    return (
        skew_join(docs_with_size, cutoffs, [_SOURCE_COL])
        .withColumns(output_cols)
        .drop(_SOURCE_COL, _CUTOFF_COL)
    )


def apply_mix(plan: DataFrame) -> DataFrame:
    """Explode the output of ``plan_mix`` into one row per document and zero-based ``epoch`` that samples it.

    ``taken`` becomes the word count of that row. A partially sampled text is truncated after its last sampled word.
    """
    last_epoch = expr("(taken - 1) DIV size").cast("int")
    exploded = plan.where("taken > 0").withColumn(
        "epoch", explode(sequence(lit(0), last_epoch))
    )
    n_words = least("size", col("taken") - col("epoch") * col("size"))
    truncated_text = array_join(
        F.slice(split("text", _WORD_END_PATTERN), 1, n_words.cast("int")), ""
    )
    return exploded.withColumns(
        {
            "text": when(n_words < col("size"), truncated_text).otherwise(col("text")),
            "taken": n_words,
        }
    )


def _with_targets(sources: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Add ``target`` by water-filling: raise the words per unit weight until uncapped sources use up the budget."""
    max_words = col("source_size") * max_epochs
    words_per_weight = 0.0
    while True:
        is_capped = max_words <= col("weight") * words_per_weight
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            zeroifnull(F.sum(when(is_capped, max_words))),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        next_words_per_weight = (
            (share * total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else words_per_weight
        )
        if next_words_per_weight <= words_per_weight:
            return sources.withColumn(
                "target",
                least(max_words.cast("double"), col("weight") * words_per_weight),
            )
        words_per_weight = next_words_per_weight


def _compute_source_cutoffs(doc_sizes: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each source's full epoch count, the sort key where its partial epoch ends, and the words sampled there."""
    budgets = sources.withColumn(
        "budget", F.round("target").cast("bigint")
    ).withColumns(
        {
            "epochs": expr("budget DIV greatest(source_size, 1)"),
            "rest": expr("budget % greatest(source_size, 1)"),
        }
    )
    cumulative_sizes = sliced_window(
        doc_sizes, [_SOURCE_COL], ["key", "size"], through=running_sum("words")
    )
    remaining_budget = col("rest") - (col("through") - col("words"))
    cutoff_docs = (
        skew_join(cumulative_sizes, budgets.select(_SOURCE_COL, "rest"), [_SOURCE_COL])
        .withColumn("left_over", remaining_budget)
        .where(col("left_over").between(1, col("words")))
        .select(
            _SOURCE_COL,
            struct("key", "size").alias("place"),
            expr("left_over DIV copies").alias("part"),
        )
    )
    cutoff = struct("source_size", "target", "epochs", "place", "part")
    return budgets.join(cutoff_docs, _SOURCE_COL, "left").select(
        _SOURCE_COL, cutoff.alias(_CUTOFF_COL)
    )
