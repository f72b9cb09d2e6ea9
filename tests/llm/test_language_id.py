import random

import numpy as np
import pyarrow as pa
import pytest

from larder.llm import language_id
from larder.llm.inputs import read_corpus_table
from larder.llm.language_id import (
    drop_unidentified,
    fit_language_classifier,
    identify_language,
)
from larder.llm.queries import predict_languages
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

LANGUAGES = ["de", "en", "ru"]


def make_labelled_rows(seed: int, count: int) -> list[tuple]:
    rng = random.Random(seed)
    return [
        (i, generate_text(rng, rng.randint(3, 80), LANGUAGES[i % 3]), LANGUAGES[i % 3])
        for i in range(count)
    ]


@pytest.fixture(scope="module")
def classifier(spark):
    docs_df = with_conflicting_columns(
        documents(
            spark,
            make_labelled_rows(1, 150) + make_edge_case_rows() + [(1, "...", "xx")],
        )
    )
    return fit_language_classifier(docs_df, texts_per_language=30, landmarks=24)


def test_kernel_computes_ngram_cosine_similarity():
    texts = ["banana bread", "Bandana", "übel"]
    padded = [f" {text.lower()} ".encode() for text in texts]
    ngram_sets = [
        {text[i : i + n] for n in (1, 2, 3) for i in range(len(text) - n + 1)}
        for text in padded
    ]
    (block,) = language_id._iter_ngram_presence_blocks(pa.array(texts), 3)
    bitsets = np.packbits(block, axis=1).view(np.uint64)
    expected = [
        [len(a & b) / (len(a) * len(b)) ** 0.5 for b in ngram_sets] for a in ngram_sets
    ]
    np.testing.assert_allclose(
        language_id._compute_cosine_kernel(bitsets, bitsets), expected
    )


def test_identifies_language_of_unseen_texts(spark, classifier):
    assert classifier.languages == LANGUAGES
    rows = identify_language(
        documents(spark, make_labelled_rows(2, 90)), classifier
    ).collect()
    assert all(row.lang_pred == row.lang and 0.5 < row.score <= 1 for row in rows)


def test_prediction_uses_full_text(spark, classifier):
    rng = random.Random(3)
    text = "the " * 5000 + generate_text(rng, 2000, "ru")
    assert (
        identify_language(documents(spark, [(1, text)]), classifier).first().lang_pred
        == "ru"
    )


def test_texts_without_letters_are_undetermined(spark, classifier):
    docs_df = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    for row in identify_language(docs_df, classifier).collect():
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in LANGUAGES and row.score > 0
        else:
            assert (row.lang_pred, row.score) == ("und", 0)
    assert drop_unidentified(docs_df, classifier).columns == docs_df.columns


def test_untrained_classifier_predicts_undetermined_and_keeps_texts_with_letters(spark):
    docs_df = documents(spark, [(1, "some words"), (2, "123")])
    untrained_classifier = fit_language_classifier(docs_df)
    assert {
        row.lang_pred
        for row in identify_language(docs_df, untrained_classifier).collect()
    } == {"und"}
    assert [
        row.doc_id for row in drop_unidentified(docs_df, untrained_classifier).collect()
    ] == [1]


def test_held_out_accuracy_on_sample_corpus(spark, medium_dir):
    predictions_df = predict_languages(spark, medium_dir).join(
        read_corpus_table(spark, medium_dir), "doc_id"
    )
    is_correct = [
        row.lang == row.lang_pred for row in predictions_df.where("held_out").collect()
    ]
    assert len(is_correct) > 250 and np.mean(is_correct) > 0.98
