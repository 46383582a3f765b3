"""Tests for the pipeline on a synthetic corpus with one case per stage, plus edge-case rows."""

import pandas as pd
import pytest

import corpus_pipeline
from cinderband.storage.scratch import materialize
from tests.llm.corpus import (
    collect_by_doc_id,
    replace_random_words,
    random_text,
    with_clashing_columns,
)

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_pipeline_inputs(input_dir, labels, items):
    labels_df = pd.DataFrame(labels, columns=["doc_id", "toxic"], dtype="int64")
    labels_df.to_parquet(input_dir / "labels.parquet")
    benchmark_df = pd.DataFrame(
        {"item_id": range(len(items)), "text": pd.array(items, "string")}
    )
    benchmark_df.to_parquet(input_dir / "benchmark.parquet")
    return str(input_dir)


def test_each_stage_removes_only_its_target_content(spark, rng, tmp_path):
    item, texts = random_text(rng, 30), [random_text(rng, 150) for _ in range(60)]
    texts[:8] = [f"{text} you nitwit" for text in texts[:8]]
    texts[10:20] = [f"Share this page\n{text}" for text in texts[10:20]]
    texts[21:23] = [texts[20], replace_random_words(rng, texts[20], 1)]
    texts[30] += f" {item}"
    texts += [None, "", random_text(rng, 30_000)]
    rows = [(i, text, "en", "site", len(text or "")) for i, text in enumerate(texts)]
    rows += [rows[40], (None, None, None, None, None)]
    input_dir = write_pipeline_inputs(tmp_path, [(i, i < 8) for i in range(60)], [item])
    docs = with_clashing_columns(spark.createDataFrame(rows, DOCUMENT_SCHEMA))

    *filter_stages, (_, packing_stage) = corpus_pipeline.STAGES
    expected_ids = collect_by_doc_id(docs, "doc_id")
    expected_columns = docs.columns
    for (_, stage), removed_ids in zip(
        filter_stages, [range(8), [], [21, 22, 40], [30]], strict=True
    ):
        docs = materialize(stage(spark, docs, input_dir))
        for doc_id in removed_ids:
            expected_ids.remove(doc_id)
        assert (docs.columns, collect_by_doc_id(docs, "doc_id")) == (
            expected_columns,
            expected_ids,
        )
    for row in docs.where("text IS NOT NULL").collect():
        assert row.text == texts[row.doc_id].removeprefix("Share this page\n")
        assert row.n_chars == len(row.text)
    assert (
        collect_by_doc_id(
            packing_stage(spark, docs, input_dir).where("piece = 0"), "doc_id"
        )
        == expected_ids
    )


def test_keeps_one_intact_copy_of_heavily_duplicated_page(spark, rng, tmp_path):
    duplicated_text = "\n".join(random_text(rng, 20) for _ in range(5))
    texts = [duplicated_text] * 10 + [random_text(rng, 40) for _ in range(20)]
    rows = [
        (i, f"Share this page\n{text}", "en", "site", None)
        for i, text in enumerate(texts)
    ]
    docs = spark.createDataFrame(rows, DOCUMENT_SCHEMA)
    for _, stage in corpus_pipeline.STAGES[1:3]:
        docs = materialize(stage(spark, docs, str(tmp_path)))
    assert collect_by_doc_id(docs, "text") == [duplicated_text, *texts[10:]]


@pytest.mark.parametrize("rows", [[], [(1, "one", "en", "site", 3)]])
def test_runs_end_to_end_on_empty_or_single_row_corpus(spark, tmp_path, rows):
    spark.createDataFrame(rows, DOCUMENT_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(
        spark, write_pipeline_inputs(tmp_path, [], [])
    ).count() == len(rows)
