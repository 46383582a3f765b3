"""Second moments of a vector column, computed from per-partition partial sums."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from cinderband.llm.arrays import lists_to_matrix


def gram_matrix(df: DataFrame, vector: Column, dim: int) -> np.ndarray:
    """Sum each vector's outer product with itself. At most ``dim * dim`` values are collected."""

    def sum_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dim, dim))
        for batch in batches:
            vectors = lists_to_matrix(batch.column(0), dim).astype(float)
            total += vectors.T @ vectors
        indices = np.flatnonzero(total)
        yield pa.record_batch({"cell": indices, "total": total.ravel()[indices]})

    partials_df = df.select(vector.alias("vector")).mapInArrow(
        sum_products, "cell long, total double"
    )
    indices, totals = partials_df.groupBy("cell").sum("total").toArrow().columns
    gram = np.zeros(dim * dim)
    gram[indices.to_numpy()] = totals.to_numpy()
    return gram.reshape(dim, dim)
