"""Queries that run each operator over a full corpus with its production settings.

The three classifiers exclude one fold of documents from training and flag it as ``held_out``, so
every run can be evaluated on unseen labels.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_size,
    coalesce,
    col,
    floor,
    get,
    lit,
    octet_length,
    sha2,
    transform,
    when,
)

from cinderband.llm import quality
from cinderband.llm.boilerplate import remove_boilerplate
from cinderband.llm.decontamination import find_leaks
from cinderband.llm.language_id import fit_language_model, identify_language
from cinderband.llm.minhash import MinHashConfig
from cinderband.llm.near_duplicates import near_duplicate_classes
from cinderband.llm.packing import packing_plan
from cinderband.llm.repeated_spans import remove_repeated_spans
from cinderband.llm.tables import (
    binary_labels,
    in_fold,
    read_documents,
    read_table,
    tokenizer_file,
)
from cinderband.llm.token_counts import UnigramModel, count_tokens
from cinderband.llm.toxic_lexicon import learn_lexicon
from cinderband.llm.toxicity import TOXICITY_THRESHOLD, score_toxicity
from cinderband.llm.vector_search import top_inner_products
from cinderband.storage.scratch import materialize


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a lexicon trained on 75% of the labels."""
    docs = read_documents(spark, folder)
    held_out = in_fold(4, 2)
    labels = binary_labels(
        read_table(spark, folder, "labels").filter(~held_out), "toxic"
    )
    scored = score_toxicity(docs, learn_lexicon(docs, labels))
    n_hits = array_size("hits").alias("n_hits")
    return scored.select(*_score_columns(held_out, TOXICITY_THRESHOLD), n_hits)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 20 inner products for every 20th embedding, quantised in steps of 1/64."""
    quantized = transform("embedding", lambda x: _quantize_component(x.cast("double")))
    vectors = read_table(spark, folder, "embeddings").select(
        "vec_id", quantized.alias("vector")
    )
    return top_inner_products(vectors.filter(col("vec_id") % 20 == 0), vectors, k=20)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contamination flag, benchmark match count and best-matching item."""
    with_leaks = find_leaks(
        read_documents(spark, folder), read_table(spark, folder, "benchmark")
    )
    max_similarity = array_max("leaks.similarity")
    best_match = get(
        F.filter("leaks", lambda leak: leak["similarity"] == max_similarity), 0
    )
    return with_leaks.select(
        "doc_id",
        (array_size("leaks") > 0).alias("contaminated"),
        array_size("leaks").alias("n_items"),
        coalesce(max_similarity, lit(0.0)).alias("similarity"),
        best_match["item_id"].alias("item_id"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents at 85% similarity over three-word shingles."""
    config = MinHashConfig(shingle_words=3, percent=85)
    return near_duplicate_classes(read_documents(spark, folder), config)


def unigram_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count words and tokens per document using a unigram model with a 32,000-piece vocabulary."""
    model = UnigramModel.from_sentencepiece(tokenizer_file("piece_bpe_32k.model"))
    return count_tokens(
        read_documents(spark, folder).select("doc_id", "text"), model
    ).drop("text")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained on 80% of the documents."""
    docs = read_documents(spark, folder)
    held_out = in_fold(5, 0)
    predictions = identify_language(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def repeated_span_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated 200-byte spans and return per-document counts and a hash of the remainder."""
    return remove_repeated_spans(read_documents(spark, folder), span_bytes=200).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        array_size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def boilerplate_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Remove source-specific boilerplate lines from each document."""
    cleaned = remove_boilerplate(read_documents(spark, folder))
    return cleaned.select("doc_id", "source", "n_lines", "n_lines_removed", "text")


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document chunk in packed 4,096-token training sequences."""
    return packing_plan(read_documents(spark, folder))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality with a QDA model trained on two thirds of the labels."""
    with_features = quality.with_statistics(read_documents(spark, folder))
    docs = materialize(with_features.select("doc_id", "statistics"))
    held_out = in_fold(3, 1)
    labels = binary_labels(
        read_table(spark, folder, "labels").filter(~held_out), "quality"
    )
    scored = quality.score_quality(docs, quality.fit_quality(docs, labels))
    return scored.select(*_score_columns(held_out, 0.5))


def _score_columns(held_out: Column, threshold: float) -> list[Column | str]:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return ["doc_id", held_out.alias("held_out"), "score", predicted]


def _quantize_component(component: Column) -> Column:
    """Quantise in steps of 1/64. Non-finite values become null, excluding the vector from search."""
    return when(F.abs(component) < float("inf"), floor(64 * component))
