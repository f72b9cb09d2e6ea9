import random
from collections import Counter

from pyspark.sql.functions import lit, xxhash64

from larder.llm.mixing import apply_mix, assign_cyclic_weights, plan_mix
from larder.sources.tables import literal_table
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    tokenize_on_whitespace,
    with_conflicting_columns,
)

WEIGHT_SCHEMA = "source string, weight double"


def test_weights_are_assigned_in_code_point_order_with_nulls_last(spark):
    docs_df = documents(
        spark, [(1, "x", None, source) for source in ("b", None, "😀", "B", "￮", "b")]
    )
    expected = [("B", 1.0), ("b", 2.0), ("￮", 3.0), ("😀", 1.0), (None, 2.0)]
    assert_same_rows(assign_cyclic_weights(docs_df, (1, 2, 3)), expected)


def test_excess_budget_of_capped_sources_is_redistributed_iteratively(spark):
    sizes = {"a": 10, "b": 90, "c": 400, None: 450, "empty": 0, "unweighted": 50}
    docs_df = documents(
        spark, [(1, "w " * size, None, source) for source, size in sizes.items()]
    )
    weights_df = literal_table(
        spark,
        [(source, 1.0) for source in ("a", "b", "c", None, "empty")],
        WEIGHT_SCHEMA,
    )
    targets = {"a": 30, "b": 270, "c": 350, None: 350, "empty": 0, "unweighted": 0}
    expected = [
        (source, sizes[source], float(target), target)
        for source, target in targets.items()
    ]
    assert_same_rows(
        plan_mix(docs_df, weights_df).select(
            "source", "source_size", "target", "taken"
        ),
        expected,
    )


def test_each_source_is_truncated_to_exact_budget_in_hash_order(spark, as_if_large):
    rng = random.Random(1)
    sources = rng.choices(["hot", "b", "c", None], [20, 5, 1, 4], k=300)
    docs_df = documents(
        spark,
        [
            (i, generate_text(rng, rng.randint(0, 50)), None, source)
            for i, source in enumerate(sources)
        ],
    )
    plan_df = plan_mix(
        with_conflicting_columns(docs_df),
        assign_cyclic_weights(docs_df, (1, 2, 3)),
        seed=5,
    )
    plan_rows = plan_df.orderBy(xxhash64(lit(5), "doc_id", "text")).collect()
    cumulative_tokens = Counter()
    for row in plan_rows:
        epochs, remainder = divmod(int(row.target + 0.5), row.source_size)
        assert row.size == len(tokenize_on_whitespace(row.text))
        assert (
            row.taken
            == epochs * row.size
            + min(max(remainder - cumulative_tokens[row.source], 0), row.size)
            <= 3 * row.size
        )
        cumulative_tokens[row.source] += row.size
    assert len(plan_rows) == 300 and all(
        cumulative_tokens[row.source] == row.source_size for row in plan_rows
    )

    mixed_rows = apply_mix(plan_df).collect()
    originals_by_id = {row.doc_id: row for row in plan_rows}
    assert all(len(tokenize_on_whitespace(row.text)) == row.taken for row in mixed_rows)
    assert all(
        originals_by_id[row.doc_id].text.startswith(row.text) for row in mixed_rows
    )
    assert sum(row.taken for row in mixed_rows) == sum(row.taken for row in plan_rows)
    assert len({(row.doc_id, row.epoch) for row in mixed_rows}) == len(mixed_rows)


def test_duplicate_rows_at_cutoff_split_remaining_budget(spark):
    docs_df = documents(spark, [(None, "a b c d e", None, "s")] * 4)
    plan_df = plan_mix(
        docs_df, literal_table(spark, [("s", 1.0)], WEIGHT_SCHEMA), share=0.5
    )
    assert [row.taken for row in plan_df.collect()] == [2] * 4


def test_single_source_mix_samples_edge_case_rows_once(spark):
    docs_df = documents(spark, make_edge_case_rows())
    plan_df = plan_mix(docs_df, assign_cyclic_weights(docs_df, (1,))).select(
        "doc_id", "size", "taken"
    )
    assert_same_rows(
        plan_df,
        [
            (doc_id, *[len(tokenize_on_whitespace(text))] * 2)
            for doc_id, text in make_edge_case_rows()
        ],
    )
