import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from larder.llm.near_dedup import (
    NearDedupRule,
    drop_near_duplicates,
    find_near_duplicates,
)
from larder.llm.probminhash import (
    probability_jaccard,
    compute_signatures,
    compute_similarity_upper_bounds,
    build_weighted_shingles,
)
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    tokenize_words,
    generate_text,
    with_conflicting_columns,
)

DECISION_COLUMNS = ["doc_id", "class_id", "class_size", "kept"]


def count_shingles(text: str, width: int) -> Counter:
    words = tokenize_words(text)
    return Counter(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    )


def similarity(x: Counter, y: Counter) -> Fraction:
    weight_pair_counts = Counter((x[j], y[j]) for j in x | y)
    return sum(
        count
        / sum(
            n * max(Fraction(xj, xi), Fraction(yj, yi))
            for (xj, yj), n in weight_pair_counts.items()
        )
        for (xi, yi), count in weight_pair_counts.items()
        if xi and yi
    )


def perturb_words(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = generate_text(rng, 1, "de")
    return " ".join(words)


def test_signature_estimates_and_upper_bounds_agree_with_exact_similarity():
    rng = random.Random(1)
    texts = [
        " ".join(
            rng.choices("abcdefghijkl", [rng.random() ** 3 for _ in range(12)], k=50)
        )
        for _ in range(8)
    ]
    shingles = build_weighted_shingles(pa.array(texts), 1)
    indices = np.arange(len(texts))
    signatures = compute_signatures(shingles, 4096)
    upper_bounds = compute_similarity_upper_bounds(
        shingles, slice(0, len(texts)), indices, indices
    )
    for a, b in combinations(indices, 2):
        exact = float(
            similarity(count_shingles(texts[a], 1), count_shingles(texts[b], 1))
        )
        assert probability_jaccard(shingles, a, b) == pytest.approx(exact)
        assert np.mean(signatures[a] == signatures[b]) == pytest.approx(
            exact, abs=0.035
        )
        assert upper_bounds[a, b] >= exact - 1e-6


def test_signature_is_independent_of_other_texts_in_batch():
    texts = ["one", generate_text(random.Random(2), 3000), "", "a b c d e f g"]
    batched = compute_signatures(build_weighted_shingles(pa.array(texts), 5), 64)
    individual = [
        compute_signatures(build_weighted_shingles(pa.array([text]), 5), 64)[0]
        for text in texts
    ]
    np.testing.assert_array_equal(batched, individual)


@pytest.mark.parametrize("block_rows", [512, 5])
def test_clustering_matches_brute_force_on_dense_clusters_and_chains(
    spark, as_if_large, configure, block_rows
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "37"})
    rng = random.Random(3)
    base_text, texts = generate_text(rng, 100), [generate_text(rng, 100)]
    for _ in range(20):
        texts.append(perturb_words(rng, texts[-1], 2))
    texts += [perturb_words(rng, base_text, rng.randint(1, 3)) for _ in range(50)] + [
        generate_text(rng, 30) for _ in range(10)
    ]
    texts += texts[:5] + [base_text[:60] * 8, base_text[:60] * 9]
    rng.shuffle(texts)

    counts, labels = [count_shingles(text, 5) for text in texts], list(
        range(len(texts))
    )
    for a, b in combinations(range(len(texts)), 2):
        if labels[a] != labels[b] and similarity(counts[a], counts[b]) >= Fraction(
            4, 5
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    assert 15 < len(set(labels)) < 60
    result_df = find_near_duplicates(
        documents(spark, enumerate(texts)), NearDedupRule(block_rows=block_rows)
    )
    assert_same_rows(
        result_df.select(DECISION_COLUMNS),
        [(i, c, labels.count(c), i == c) for i, c in enumerate(labels)],
    )


def test_similarity_threshold_is_inclusive(spark):
    rows = [
        (1, "a b c d e f g h"),
        (2, "A b, c d e f g h i"),
        (3, "p q r s t u v"),
        (4, "p q r s t u v w"),
    ]
    expected = [(1, 1, 2, True), (2, 1, 2, False), (3, 3, 1, True), (4, 4, 1, True)]
    assert_same_rows(
        find_near_duplicates(documents(spark, rows)).select(DECISION_COLUMNS), expected
    )


def test_keeps_one_full_row_per_cluster_for_edge_cases(spark):
    rows = make_edge_case_rows()
    docs_df = with_conflicting_columns(
        documents(spark, rows + [(9008, rows[-1][1] + " more")])
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        set(rows) - {(9002, ""), (None, None), (None, rows[5][1])},
    )
