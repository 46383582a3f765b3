"""Tests for quality scoring against hand-computed statistics and reference Gaussian densities."""

import numpy as np
import pytest

from cinderband.llm import quality
from tests.llm.corpus import (
    collect_by_doc_id,
    make_documents,
    random_text,
    with_clashing_columns,
)


def make_labels(spark, values):
    return spark.createDataFrame(list(enumerate(values)), "doc_id long, label int")


def test_statistics_match_hand_computed_values(spark):
    docs = make_documents(spark, ["Go on now, go on now.\nwrite 42 #", None]).coalesce(
        1
    )
    text_stats, null_stats = collect_by_doc_id(
        quality.with_statistics(docs), "statistics"
    )
    ratios = [1 / 19, 2 / 24, 2 / 24, 1 / 24, 7 / 8, 3 / 8, 2 / 8, 1 / 6]
    assert text_stats == pytest.approx(
        [*np.log1p([8, 21 / 8, 4]), *np.arcsin(np.sqrt(ratios))]
    )
    assert null_stats == [0] * len(quality.STATISTICS)


def test_scores_match_two_class_gaussian_posterior(spark, rng):
    labels = (rng.random(600) < 0.7).astype(int)
    features = (
        rng.normal(size=(600, len(quality.STATISTICS)))
        * np.where(labels, 1, 1.4)[:, None]
        + 3
    )
    docs = spark.createDataFrame(
        enumerate(features.tolist()), "doc_id long, statistics array<double>"
    )
    model = quality.fit_quality(
        docs, make_labels(spark, labels.tolist()), quality.ShrinkageConfig(0, 0, 0)
    )
    densities = []
    for class_features in (features[labels == 0], features[labels == 1]):
        covariance = np.cov(class_features.T, bias=True)
        centred = features - class_features.mean(axis=0)
        squared_distances = (centred @ np.linalg.inv(covariance) * centred).sum(axis=1)
        densities.append(
            (len(class_features) + 1)
            * np.exp(-squared_distances / 2)
            / np.linalg.det(covariance) ** 0.5
        )
    expected = densities[1] / sum(densities)
    assert collect_by_doc_id(
        quality.score_quality(docs, model), "score"
    ) == pytest.approx(expected)


def test_classifies_held_out_documents_and_handles_edge_case_rows(spark, rng):
    def make_text(variant, size):
        plain_text = random_text(rng, size)
        return [
            plain_text,
            plain_text.upper(),
            plain_text,
            plain_text.replace(" ", " ### "),
        ][variant]

    texts = [
        make_text(i % 4, size) for i, size in enumerate(rng.integers(20, 400, 120))
    ]
    edge_case_rows = [
        (200, None),
        (201, ""),
        (202, make_text(3, 100_000)),
        (0, texts[0]),
        (None, texts[0]),
    ]
    docs = quality.with_statistics(
        with_clashing_columns(
            make_documents(spark, [*enumerate(texts), *edge_case_rows])
        )
    )
    model = quality.fit_quality(docs, make_labels(spark, [1, 0] * 40))
    scores = collect_by_doc_id(quality.score_quality(docs, model), "score")
    assert [score >= 0.5 for score in scores[82:122]] == [True, False] * 20
    assert scores[0] == scores[1] == scores[2] and 0 <= scores[-3] == scores[-2] <= 1
    assert scores[-1] < 0.5


@pytest.mark.parametrize(("values", "score"), [([], 0.5), ([1, 1], 0.75), ([0], 1 / 3)])
def test_score_falls_back_to_prior_when_a_class_is_missing(spark, values, score):
    docs = quality.with_statistics(make_documents(spark, ["one two", None]))
    model = quality.fit_quality(docs, make_labels(spark, values))
    assert collect_by_doc_id(
        quality.score_quality(docs, model), "score"
    ) == pytest.approx([score] * 2)
    assert quality.score_quality(docs.limit(0), model).collect() == []
