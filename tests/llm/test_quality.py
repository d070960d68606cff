import numpy as np
import pyarrow as pa
import pytest

from tallyard.llm.quality import (
    _build_feature_bags,
    _softmax,
    score_quality,
    train_quality_model,
)
from tallyard.llm.training import bounded_sample
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    random_words,
)
from tests.support import make_df, collect_rows


def make_examples(seeds):
    """Yield synthetic examples: prose labelled 1, and all-caps or repetitive low-quality text labelled 0."""
    for seed in seeds:
        yield 1, random_text(seed, 40)
        yield 0, (
            "!! ".join(random_words(seed, 40)).upper()
            if seed % 2
            else " ".join(random_words(seed, 1) * 40)
        )


def make_labelled_df(spark, rows):
    return make_df(spark, "quality int, text string", list(rows))


def score_texts(spark, model, texts):
    return [
        score
        for _, score in collect_rows(
            score_quality(make_documents_df(spark, texts), model),
            "doc_id",
            "quality_score",
        )
    ]


@pytest.fixture(scope="module")
def model(spark):
    return train_quality_model(make_labelled_df(spark, make_examples(range(100))))


def test_classifies_held_out_examples_accurately(spark, model):
    labels, texts = zip(*make_examples(range(100, 150)))
    assert (
        np.mean((np.array(score_texts(spark, model, texts)) >= 0.5) == labels) >= 0.98
    )


def test_scores_match_softmax_of_per_text_mean_embedding(spark, model):
    bags = [next(_build_feature_bags(pa.array([text]))) for text in EDGE_CASE_TEXTS]
    expected = [
        _softmax(model.output @ (weights @ model.embeddings[feature_ids]) + model.bias)[
            1
        ]
        for feature_ids, weights in bags
    ]
    assert score_texts(spark, model, EDGE_CASE_TEXTS) == pytest.approx(
        expected, abs=1e-4
    )


def test_model_is_unaffected_by_partitioning_duplicates_and_invalid_labels(
    spark, model
):
    rows = [
        *make_examples(range(100)),
        *make_examples(range(50)),
        (None, "no label"),
        (7, "odd label"),
    ]
    assert np.array_equal(
        train_quality_model(make_labelled_df(spark, rows).repartition(5)).embeddings,
        model.embeddings,
    )


def test_empty_training_set_gives_neutral_scores(spark):
    assert score_texts(
        spark, train_quality_model(make_labelled_df(spark, [])), ["words", None]
    ) == [0.5, 0.5]


def test_bounded_sample_respects_row_and_size_limits_and_keeps_every_class(spark):
    labelled_df = make_labelled_df(
        spark,
        [
            *[(1, random_text(seed, 10)) for seed in range(3000)],
            (0, "rare"),
            (0, "x" * 9000),
        ],
    )
    sample = collect_rows(bounded_sample(labelled_df, 100, 3000, by="quality"))
    assert (0, "rare") in sample and 10 < len(sample) <= 100
    assert sum(len(text) for _, text in sample) <= 3000
    assert 20 < bounded_sample(labelled_df, 40).count() <= 40
