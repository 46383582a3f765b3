"""Helpers for reading corpus tables and assigning documents to held-out folds."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, isnotnull

from cinderband.errors import SettingError
from cinderband.operators.relational import repartition_for_parallelism

TOKENIZER_FOLDER_VARIABLE = "TOKENIZER_DIR"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``labels``, ``benchmark`` or ``embeddings``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read all documents, partitioned across cores even if the input is a single file."""
    return repartition_for_parallelism(read_table(spark, folder, "documents"), "doc_id")


def in_fold(n_folds: int, fold: int) -> Column:
    """Test whether ``crc32(str(doc_id)) % n_folds`` equals ``fold``. False for a null id."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def binary_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one 0/1 ``label`` per ``doc_id``, dropping nulls and resolving conflicts to 1."""
    non_null = labels.filter(isnotnull("doc_id") & isnotnull(label_col))
    return non_null.groupBy("doc_id").agg(
        F.max((col(label_col) != 0).cast("int")).alias("label")
    )


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path to a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get(TOKENIZER_FOLDER_VARIABLE)
    if not folder:
        raise SettingError(
            f"set {TOKENIZER_FOLDER_VARIABLE} to the folder that holds {name}"
        )
    return os.path.join(folder, name)
