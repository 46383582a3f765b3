"""Tests for language identification: n-gram features, FTRL and accuracy on synthetic languages."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from cinderband.llm.char_ngrams import NgramCounter
from cinderband.llm.language_id import (
    FtrlConfig,
    TrainingConfig,
    fit_language_model,
    identify_language,
)
from tests.llm.corpus import (
    collect_by_doc_id,
    make_documents,
    get_executed_plan,
    random_text,
    collect_sorted_rows,
    with_clashing_columns,
)

LETTERS_BY_LANGUAGE = {
    "aa": "aaaeeioukkttnrs",
    "bb": "aeiiiooukllmmns",
    "cc": "aeiouuükrrssßtz",
}


def make_labelled_documents(spark, rng, num_docs, num_words):
    languages = [list(LETTERS_BY_LANGUAGE)[i % 3] for i in range(num_docs)]
    rows = [
        (i, random_text(rng, num_words, letters=LETTERS_BY_LANGUAGE[x]), x)
        for i, x in enumerate(languages)
    ]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


def test_identifies_held_out_texts_with_calibrated_scores(spark, rng):
    config = TrainingConfig(sample_documents=3000, shard_documents=700)
    model = fit_language_model(make_labelled_documents(spark, rng, 4500, 2), config)
    short_text_preds = identify_language(
        make_labelled_documents(spark, rng, 1500, 2), model
    ).toPandas()
    accuracy = (short_text_preds.lang == short_text_preds.lang_pred).mean()
    assert accuracy > 0.85 and short_text_preds.score.mean() == pytest.approx(
        accuracy, abs=0.03
    )
    long_text_preds = identify_language(
        make_labelled_documents(spark, rng, 60, 40), model
    )
    assert long_text_preds.where("lang <> lang_pred").isEmpty()
    assert get_executed_plan(long_text_preds).count("read_texts(") == 1


def test_handles_edge_case_rows(spark, rng):
    invalid_rows = [(1, None, "xx"), (2, "123", "xx"), (None, "abc", None)]
    docs = make_labelled_documents(spark, rng, 30, 30)
    docs = docs.union(docs).union(spark.createDataFrame(invalid_rows, docs.schema))
    model = fit_language_model(with_clashing_columns(docs))
    assert model.languages == list(LETTERS_BY_LANGUAGE)
    long_text = random_text(rng, 100_000, letters=LETTERS_BY_LANGUAGE["cc"])
    rows = [
        (None, long_text),
        (1, None),
        (2, ""),
        (3, "12 !?"),
        (3, "12 !?"),
        (4, "漢字"),
    ]
    predictions_df = identify_language(
        with_clashing_columns(make_documents(spark, rows)), model
    )
    *preds, unseen_script_pred = collect_by_doc_id(predictions_df, "lang_pred")
    assert (
        preds == ["cc", "und", "und", "und", "und"]
        and unseen_script_pred in LETTERS_BY_LANGUAGE
    )
    assert collect_by_doc_id(predictions_df, "score")[1:5] == [0] * 4
    assert identify_language(make_documents(spark, []), model).collect() == []


def test_predicts_undetermined_without_training_data(spark, rng):
    model = fit_language_model(make_labelled_documents(spark, rng, 0, 0))
    assert collect_sorted_rows(
        identify_language(make_documents(spark, ["abc"]), model)
    ) == [(0, "abc", "und", 0.0)]


def test_counts_ngrams_within_padded_words():
    features = NgramCounter(3)(pa.array(["Banana, ban a", "", "ö"]))
    ngram_counts = Counter(
        padded[i : i + n]
        for padded in (" banana ", " ban ", " a ")
        for n in (1, 2, 3)
        for i in range(len(padded) - n + 1)
    )
    del ngram_counts[" "]
    assert features.lengths.tolist() == [len(ngram_counts) + 1, 1, 5]
    assert sorted(features.values[1 : len(ngram_counts) + 1]) == sorted(
        ngram_counts.values()
    )


def test_unregularized_ftrl_matches_adagrad(rng):
    ftrl = FtrlConfig(alpha=0.5, beta=1, l1=0, l2=0)
    state = np.zeros((2, 4, 3))
    weights = np.zeros((4, 3))
    squared_gradient_sum = np.zeros((4, 3))
    for features, label in zip(
        rng.normal(size=(30, 1, 4)), rng.integers(3, size=(30, 1)), strict=True
    ):
        ftrl.learn(state, np.arange(4), features, label)
        exp_logits = np.exp(features @ weights)
        gradient = features.T @ (exp_logits / exp_logits.sum() - np.eye(3)[label])
        squared_gradient_sum += gradient**2
        weights -= 0.5 * gradient / (1 + np.sqrt(squared_gradient_sum))
    assert ftrl.weights(*state) == pytest.approx(weights)
    assert (FtrlConfig(l1=np.median(np.abs(state[0]))).weights(*state) == 0).sum() == 6
