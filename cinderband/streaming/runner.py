"""Replay stored tables as streams and run streaming queries over all available input."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from cinderband.sources.inputs import InputReader
from cinderband.storage.scratch import scratch_scope

BATCH_BYTES = 1 << 30

# Each landing write reads this many batches' worth of input and repartitions it to match.
_BATCHES_PER_LANDING_WRITE = 3


def replay(
    inputs: InputReader, name: str, work_folder: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream an input in micro-batches of one file per core, regardless of its file layout.

    Input files added since the last call are first staged under ``work_folder``, exactly once.
    Batches are limited to roughly ``batch_bytes``, unless a single input file is several times
    that size. Files that already have a suitable layout can be streamed in place with
    ``InputReader.stream``.
    """
    spark = inputs.spark
    landing_path = f"{work_folder}/landing"
    num_cores = spark.sparkContext.defaultParallelism
    source_df = inputs.stream(name, _BATCHES_PER_LANDING_WRITE * batch_bytes)
    writer = source_df.repartition(_BATCHES_PER_LANDING_WRITE * num_cores).writeStream
    _run(
        writer.format("parquet").option("path", landing_path),
        f"{work_folder}/landing_checkpoint",
    )
    reader = spark.readStream.schema(source_df.schema)
    return reader.option("maxFilesPerTrigger", num_cores).parquet(landing_path)


def process_available_batches(
    stream: DataFrame, work_folder: str, write_batch: Callable[[DataFrame, int], None]
) -> None:
    """Call ``write_batch`` on each micro-batch of new or updated rows until no input remains.

    Scratch tables created by ``write_batch`` are deleted after each batch.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(stream.sparkSession):
            write_batch(batch_df, batch_id)

    writer = stream.writeStream.outputMode("update").foreachBatch(process_batch)
    _run(writer, f"{work_folder}/checkpoint")


def _run(writer: DataStreamWriter, checkpoint: str) -> None:
    query = (
        writer.trigger(availableNow=True)
        .option("checkpointLocation", checkpoint)
        .start()
    )
    query.awaitTermination()
