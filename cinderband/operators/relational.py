"""General-purpose DataFrame transformations shared across jobs."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    inline,
    lit,
    row_number,
    spark_partition_id,
)

from cinderband.functions.values import percent
from cinderband.storage.files import count_input_files
from cinderband.storage.scratch import materialize


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add or replace a column, evaluating its expression only once per row.

    The optimizer inlines a plain expression into every filter and join condition that references
    its column. Wrapping the expression in a generator prevents this.
    """
    return df.withColumn(name, explode(array(expr)))


def with_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of an expensive struct expression as columns, evaluating it once per row."""
    return df.select("*", inline(array(struct)))


def repartition_for_parallelism(df: DataFrame, key: str) -> DataFrame:
    """Repartition ahead of expensive per-row work if there are fewer input files than cores."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, key) if count_input_files(df) < parallelism else df
    )


def union_parts(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, widening types and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order_by``. Older rows are also pruned pre-shuffle."""
    window = Window.partitionBy(*keys).orderBy(*map(desc, order_by))
    return (
        df.withColumn("_rank", row_number().over(window))
        .filter("_rank = 1")
        .drop("_rank")
    )


def percent_of_total(
    df: DataFrame,
    keys: Sequence[str | Column],
    name: str = "n",
    count_expr: Column | None = None,
) -> DataFrame:
    """Return each group's count and ``pct`` of the total. The window runs on aggregated rows."""
    counts = df.groupBy(*keys).agg(
        (count("*") if count_expr is None else count_expr).alias(name)
    )
    grand_total = F.sum(name).over(Window.partitionBy())
    return counts.withColumn("pct", percent(col(name), grand_total, 2))


def top_rows(df: DataFrame, order_by: Sequence[Column], k: int) -> DataFrame:
    """Return the top ``k`` rows, numbered from 1 in a leading ``position`` column."""
    position = row_number().over(Window.orderBy(*order_by)).alias("position")
    return df.orderBy(*order_by).limit(k).select(position, "*")


def sum_with_zero_fill(df: DataFrame, axis: str, values: range) -> DataFrame:
    """Sum the other columns for each ``axis`` value in a fixed range, filling gaps with zeros."""
    measures = [name for name in df.columns if name != axis]
    zero_rows = _build_axis(df.sparkSession, axis, values).withColumns(
        dict.fromkeys(measures, lit(0))
    )
    rows_in_range = df.filter(col(axis).between(values[0], values[-1]))
    sums = (F.sum(name).alias(name) for name in measures)
    return rows_in_range.unionByName(zero_rows).groupBy(axis).agg(*sums)


def _build_axis(spark: SparkSession, name: str, values: range) -> DataFrame:
    range_df = spark.range(values.start, values.stop, values.step, numPartitions=1)
    return range_df.select(col("id").cast("int").alias(name))


def prefix_columns(
    df: DataFrame, prefix: str, columns: Iterable[str] | None = None
) -> DataFrame:
    """Prefix the given columns (all by default) to avoid name collisions in a join."""
    to_rename = set(df.columns if columns is None else columns)
    return df.toDF(
        *(prefix + name if name in to_rename else name for name in df.columns)
    )


def with_exclusive_prefix_sum(
    df: DataFrame, order_by: Sequence[Column], weight: Column, name: str
) -> DataFrame:
    """Add the sum of ``weight`` over all preceding rows; a weight of 1 gives a zero-based index.

    An unpartitioned window would process the whole table in one task. Instead, each range partition
    is summed independently, and only the per-partition subtotals go through a global window.
    """

    def sum_preceding(value: Column, window: WindowSpec) -> Column:
        preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
        return coalesce(F.sum(value).over(preceding_rows), lit(0))

    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    )
    subtotals = partitioned.groupBy("_range").agg(F.sum(weight).alias("_subtotal"))
    offsets = subtotals.withColumn(
        "_offset", sum_preceding(col("_subtotal"), Window.orderBy("_range"))
    )
    local_prefix_sum = sum_preceding(
        weight, Window.partitionBy("_range").orderBy(*order_by)
    )
    return partitioned.join(broadcast(offsets), "_range").select(
        *df.columns, (col("_offset") + local_prefix_sum).alias(name)
    )


def dictionary_encode(
    df: DataFrame, column: str, code_col: str
) -> tuple[DataFrame, DataFrame]:
    """Assign zero-based integer codes to a column's distinct values in sorted order, nulls last.

    Return the input with ``code_col`` added, and the dictionary that maps values to codes.
    """
    indexed_values = with_exclusive_prefix_sum(
        df.select(column).distinct(), [asc_nulls_last(column)], lit(1), code_col
    )
    dictionary = materialize(
        indexed_values.withColumn(code_col, col(code_col).cast("int"))
    )
    lookup = dictionary.withColumnRenamed(column, "_value")
    return (
        df.join(lookup, col(column).eqNullSafe(col("_value"))).drop("_value"),
        dictionary,
    )
