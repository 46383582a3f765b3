"""Pipeline from raw documents to packed training sequences, built on ``cinderband.llm``.

Each stage consumes the full output of the previous one. All but the last preserve their input
columns, whatever their names. Texts are never truncated, and empty input is supported.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from cinderband.llm.boilerplate import remove_boilerplate
from cinderband.llm.decontamination import drop_contaminated
from cinderband.llm.near_duplicates import drop_near_duplicates
from cinderband.llm.packing import packing_plan
from cinderband.llm.tables import binary_labels, read_documents, read_table
from cinderband.llm.toxic_lexicon import learn_lexicon
from cinderband.llm.toxicity import drop_toxic
from cinderband.storage.scratch import materialize


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a lexicon learned from the labels in ``sf_dir``.

    Each row is classified by its text alone. Rows with null or empty text are kept.
    """
    labels = binary_labels(read_table(spark, sf_dir, "labels"), "toxic")
    return drop_toxic(docs, learn_lexicon(docs, labels))


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines from its documents and update ``n_chars``.

    No rows are dropped, and rows without boilerplate are unchanged. Null sources form one group.
    Duplicate pages count once, so a heavily duplicated text reaches the next stage intact.
    """
    pages = docs.select(struct("*").alias("row"), "doc_id", "source", "text")
    n_chars = when(col("n_lines_removed") > 0, length("text")).otherwise(
        col("row.n_chars")
    )
    row = col("row").withField("text", col("text")).withField("n_chars", n_chars)
    cleaned = remove_boilerplate(pages, copies_count_once=True)
    return cleaned.select(row.alias("row")).select("row.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ``doc_id`` per near-duplicate cluster (80% similarity of five-word shingles).

    Rows with no words or no ID are not clustered. Repeated rows are deduplicated.
    """
    return drop_near_duplicates(docs)


def reject_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``sf_dir``.

    Each row is classified by its text alone. Rows with null or empty text are kept.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a sequence. Null or empty text yields only an EOS token."""
    return packing_plan(docs)


STAGES = [
    ("toxicity", reject_toxic),
    ("line_dedup", strip_boilerplate),
    ("near_dedup", keep_one_of_each),
    ("decontamination", reject_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
