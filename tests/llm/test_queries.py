"""Tests for the operators with their production settings on the sample tables."""

import hashlib

import pandas as pd
import pytest

from cinderband.llm import queries
from tests.llm.corpus import sort_rows, collect_sorted_rows
from tests.llm.test_repeated_spans import brute_force_spans
from tests.tables import assert_matches_sql
from tests.test_lost_work import simulate_executor_loss


def table(input_dir, name):
    return pd.read_parquet(f"{input_dir}/{name}.parquet")


@pytest.mark.parametrize(
    "job",
    [queries.nearest_embeddings, queries.near_duplicates, queries.boilerplate_removal],
)
def test_job_matches_reference_sql(spark, sample_folder, job):
    assert_matches_sql(job(spark, sample_folder), sample_folder, job.__name__)


@pytest.mark.parametrize(
    ("job", "truths", "truth", "answer"),
    [
        (queries.toxicity_scores, "labels", "toxic", "predicted"),
        (queries.quality_scores, "labels", "quality", "predicted"),
        (queries.document_languages, "documents", "lang", "lang_pred"),
    ],
)
def test_predicts_held_out_labels_without_label_leakage(
    spark, sample_folder, tmp_path, job, truths, truth, answer
):
    scored_df = job(spark, sample_folder).sort("doc_id").toPandas()
    tables = {name: table(sample_folder, name) for name in ("documents", "labels")}
    held_out_df = scored_df[scored_df.held_out].merge(tables[truths])
    assert (
        len(scored_df) == len(tables["documents"])
        and scored_df.score.between(0, 1).all()
    )
    assert (
        len(held_out_df) > 50
        and (held_out_df[truth] == held_out_df[answer]).mean() >= 0.95
    )

    is_held_out = tables[truths].doc_id.isin(held_out_df.doc_id)
    tables[truths].loc[is_held_out, truth] = tables[truths][truth].max()
    for name, df in tables.items():
        df.to_parquet(tmp_path / f"{name}.parquet")
    rescored_df = job(spark, str(tmp_path)).sort("doc_id").toPandas()
    assert rescored_df.score.tolist() == pytest.approx(
        scored_df.score.tolist(), abs=1e-6
    )


def test_leak_counts_match_substring_search(spark, sample_folder):
    docs = table(sample_folder, "documents")
    benchmark_df = table(sample_folder, "benchmark")
    expected_counts = [
        sum(item.lower() in text.lower() for item in benchmark_df.text)
        for text in docs.text
    ]
    actual_df = queries.benchmark_leaks(spark, sample_folder).select(
        "doc_id", "n_items"
    )
    assert any(expected_counts) and collect_sorted_rows(actual_df) == sort_rows(
        zip(docs.doc_id, expected_counts, strict=True)
    )


def test_repeated_spans_match_brute_force(spark, tiny_folder):
    docs = table(tiny_folder, "documents")
    expected = [
        (
            doc_id,
            size,
            size - len(cleaned_bytes),
            len(spans),
            hashlib.sha256(cleaned_bytes).hexdigest(),
        )
        for doc_id, size, spans, cleaned_bytes in brute_force_spans(
            docs[["doc_id", "text"]].values.tolist(), 200
        )
    ]
    assert collect_sorted_rows(
        queries.repeated_span_removal(spark, tiny_folder)
    ) == sort_rows(expected)


@pytest.mark.parametrize(
    "job",
    [queries.near_duplicates, queries.repeated_span_removal, queries.packed_pieces],
)
def test_result_is_unchanged_after_executor_loss(spark, tiny_folder, job):
    result_df = job(spark, tiny_folder)
    expected = collect_sorted_rows(result_df)
    simulate_executor_loss(spark)
    assert collect_sorted_rows(result_df) == expected
