"""Sharded JSON documents whose arrays may be too large for a single task's memory.

A document is a folder with the same layout regardless of size. Each large array is split into
ordered shards. Each shard is a standalone JSON object containing the document's inline (unsharded)
members and a slice of that array. ``index.json`` stores the inline ``members`` and lists the
``shards`` of each array in order.
"""

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from cinderband.storage import files
from cinderband.storage.scratch import materialize_with_metric

INDEX_FILE = "index.json"


@dataclass(frozen=True)
class JsonArray:
    """A JSON array built from each row's serialized ``text``, sorted by ``order``.

    If ``opening`` is set, consecutive rows in a shard with the same ``opening`` are comma-separated
    and wrapped in ``opening`` and ``closing``. This allows an array element to exceed the maximum
    size of a single column value.
    """

    rows: DataFrame
    order: Sequence[str]
    text: Column
    opening: Column | None = None
    closing: str = ""


def write_json_document(
    spark: SparkSession, path: str, members: Mapping[str, object]
) -> None:
    """Write or overwrite a document whose members are inline values or ``JsonArray`` instances.

    The index is truncated first and written last, so it never references an incomplete write.
    """
    arrays = {
        name: value for name, value in members.items() if isinstance(value, JsonArray)
    }
    inline_members = {
        name: value for name, value in members.items() if name not in arrays
    }
    files.write_text(spark, f"{path}/{INDEX_FILE}", "")
    shards = {
        name: _write_shards(array, inline_members, path, name)
        for name, array in arrays.items()
    }
    files.write_text(
        spark,
        f"{path}/{INDEX_FILE}",
        _to_compact_json({"members": inline_members, "shards": shards}),
    )


def merge_json_shards(spark: SparkSession, path: str, output_path: str) -> None:
    """Merge a document's shards into a single JSON file, holding one shard in memory at a time."""
    index = json.loads(files.read_text(spark, f"{path}/{INDEX_FILE}"))

    def iter_chunks() -> Iterator[str]:
        yield _to_compact_json(index["members"]).removesuffix("}")
        for member_index, (name, shards) in enumerate(
            index["shards"].items(), len(index["members"])
        ):
            yield f"{',' if member_index else ''}{json.dumps(name)}:["
            shard_texts = (
                files.read_text(spark, f"{path}/{shard}") for shard in shards
            )
            chunks = ("".join(text.split("\n")[1:-2]) for text in shard_texts)
            for chunk_index, chunk in enumerate(filter(None, chunks)):
                yield f",{chunk}" if chunk_index else chunk
            yield "]"
        yield "}"

    files.write_text_chunks(spark, output_path, iter_chunks())


def _to_compact_json(value: object) -> str:
    return json.dumps(value, separators=(",", ":"))


def _write_shards(
    array: JsonArray, inline_members: dict[str, object], path: str, name: str
) -> list[str]:
    """Write one shard per range partition and return the shard paths relative to ``path``."""
    header = _to_compact_json(inline_members | {name: []}).removesuffix("]}")
    closing = array.closing

    def serialize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        lines, current_opening = [header], None
        for batch in batches:
            for opening, text in zip(*batch.to_pydict().values(), strict=True):
                separator = "" if current_opening is None else f"{closing},"
                lines.append(
                    f",{text}"
                    if opening == current_opening
                    else separator + opening + text
                )
                current_opening = opening
            yield pa.record_batch({"line": pa.array(lines, pa.string())})
            lines = []
        yield pa.record_batch(
            {"line": [*lines, "" if current_opening is None else closing, "]}"]}
        )

    opening = lit("") if array.opening is None else array.opening
    serialized = array.rows.select(
        *array.order, opening.alias("_opening"), array.text.alias("_text")
    )
    materialized, row_count = materialize_with_metric(serialized, dense=True)
    ordered = materialized.repartitionByRange(*array.order).sortWithinPartitions(
        *array.order
    )
    shards = ordered.select("_opening", "_text").mapInArrow(
        serialize_partition, "line string"
    )
    files.safe_overwrite_writer(shards, f"{path}/{name}").text(f"{path}/{name}")
    part_files = (
        files.matching(materialized.sparkSession, f"{path}/{name}/part-*")
        if row_count
        else []
    )
    return [f"{name}/{file.rpartition('/')[2]}" for file in part_files]
