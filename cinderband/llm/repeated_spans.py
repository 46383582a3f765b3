"""Exact substring deduplication using a suffix sort limited to the span length.

A full suffix array would shuffle one row per byte. Instead, the first radix sort pass buckets
suffixes by their window's anchor (see ``find_anchor_runs``). Adjacent windows that share an anchor
are shuffled together as a single text segment:

1. Count anchors. Windows whose anchor occurs once are unique, so their bytes skip the shuffle.
2. Extract the remaining segments, deduplicating them before and during the shuffle.
3. Sort each bucket's suffixes by their raw bytes, up to the window length.
4. Before sorting, split any bucket with too many distinct segments using a longer anchor. The
   longest anchor is the whole window, which leaves one segment per bucket, so even very frequent
   phrases cannot cause oversized buckets.

Hashes are only used for bucketing, so collisions cannot affect the result. For motivation, see Lee
et al., "Deduplicating training data makes language models better" (2022).
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    inline,
    isnull,
    lit,
    octet_length,
    sequence,
    struct,
    substring,
    xxhash64,
)
from pyspark.sql.types import StructType

from cinderband.errors import SettingError
from cinderband.llm.arrays import find_runs, slice_by_weight
from cinderband.llm.joins import GroupStats
from cinderband.llm.suffix_sort import (
    DIGIT_BYTES,
    ByteWindows,
    find_anchor_runs,
    find_unique_windows,
)
from cinderband.llm.text import MAX_SLICE_BYTES, text_slices
from cinderband.operators.relational import with_fields
from cinderband.storage.scratch import (
    eager_shuffle_cleanup,
    materialize,
    scratch_path,
    scratch_scope,
)

_SPAN_ARROW_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
_REMOVAL_ARROW_TYPE = pa.struct(
    {"spans": pa.list_(_SPAN_ARROW_TYPE), "kept": pa.binary()}
)


def remove_repeated_spans(
    docs: DataFrame, span_bytes: int = 200, bucket_segments: int = 2_000
) -> DataFrame:
    """Remove every substring of ``span_bytes`` bytes that occurs more than once in the corpus.

    Returns ``doc_id``, ``n_bytes``, the maximal removed ``spans`` (``start`` and ``end`` as UTF-8
    byte offsets) and the ``kept`` bytes, which may contain partial characters. All occurrences are
    removed, including overlapping ones and repeats within a document. Matches never cross document
    boundaries.

    Each input row produces one output row, even if its id is null. Duplicate rows count as repeats.
    Null text is treated as empty, and text shorter than ``span_bytes`` is unchanged.
    ``bucket_segments`` limits the work per bucket and does not affect the result.

    Texts are never truncated, other columns are ignored, and empty input returns an empty
    DataFrame.
    """
    if span_bytes < DIGIT_BYTES:
        raise SettingError(f"spans must be at least {DIGIT_BYTES} bytes long")
    content = coalesce("text", lit("")).cast("binary")
    doc_key = struct("doc_id", xxhash64(content).alias("hash"))
    texts = docs.select(doc_key.alias("doc"), content.alias("bytes"))
    anchor_sizes = _anchor_sizes(span_bytes)
    candidates_path = scratch_path(docs.sparkSession, "suspects")
    with eager_shuffle_cleanup(docs.sparkSession):
        with scratch_scope(docs.sparkSession):
            candidates = materialize(
                _find_candidate_runs(texts, span_bytes, anchor_sizes[0]),
                candidates_path,
            )
        segments = _extract_segments(texts, candidates, span_bytes)
        unique_runs = materialize(
            _find_unique_runs(segments, span_bytes, anchor_sizes[1:], bucket_segments)
        )
    joined = texts.join(candidates.hint("shuffle_hash"), "doc", "left")
    joined = joined.join(unique_runs.hint("shuffle_hash"), "doc", "left")
    return with_fields(joined, _cut(span_bytes)).select(
        "doc.doc_id",
        octet_length("bytes").cast("long").alias("n_bytes"),
        "spans",
        "kept",
    )


def _anchor_sizes(span_bytes: int) -> list[int]:
    """Return the anchor sizes in ascending order.

    Short anchors produce fewer, longer segments; long anchors are more selective.
    """
    fractions = (0.32, 0.75, 1.0)
    return sorted(
        {max(DIGIT_BYTES, round(span_bytes * fraction)) for fraction in fractions}
    )


def _find_candidate_runs(
    texts: DataFrame, span_bytes: int, anchor_bytes: int
) -> DataFrame:
    """Collect each document's runs of windows with a non-unique anchor into ``suspects``."""
    starts = sequence(lit(0), octet_length("bytes"), lit(MAX_SLICE_BYTES))
    content = substring("bytes", col("start") + 1, MAX_SLICE_BYTES + span_bytes - 1)
    chunks = texts.withColumn("start", explode(starts)).withColumn("bytes", content)
    all_runs = materialize(
        _split_by_anchor(chunks, span_bytes, anchor_bytes, keep_bytes=False)
    )
    anchor_counts = all_runs.groupBy("anchor").agg(count("*").alias("members"))
    duplicate_anchors = GroupStats.store(
        anchor_counts.filter("members > 1"), ["anchor"]
    )
    candidates = collect_set(struct("anchor", "start", "windows")).alias("suspects")
    return duplicate_anchors.matching(all_runs).groupBy("doc").agg(candidates)


def _extract_segments(
    texts: DataFrame, candidates: DataFrame, span_bytes: int
) -> DataFrame:
    joined = texts.join(candidates.hint("shuffle_hash"), "doc")
    content = substring("bytes", col("start") + 1, col("windows") + span_bytes - 1)
    return joined.select("doc", "bytes", inline("suspects")).select(
        "doc",
        "start",
        col("anchor").alias("bucket"),
        content.alias("bytes"),
        lit(1).alias("copies"),
    )


def _find_unique_runs(
    segments: DataFrame,
    span_bytes: int,
    longer_anchor_sizes: list[int],
    bucket_segments: int,
) -> DataFrame:
    """Collect each document's runs of candidate windows that occur only once into ``unique``."""
    segments, sortable = _deduplicate_segments(segments), []
    for anchor_bytes in longer_anchor_sizes:
        sizes = segments.groupBy("bucket").agg(count("*").alias("members"))
        oversized = GroupStats.store(
            sizes.filter(col("members") > bucket_segments), ["bucket"]
        )
        if not oversized.members:
            break
        sortable.append(
            oversized.attach(segments).filter(isnull("members")).drop("members")
        )
        to_rebucket = oversized.matching(segments).drop("bucket", "members")
        rebucketed = _split_by_anchor(
            to_rebucket, span_bytes, anchor_bytes, keep_bytes=True
        )
        segments = _deduplicate_segments(
            rebucketed.withColumnRenamed("anchor", "bucket")
        )
    runs = reduce(
        DataFrame.union,
        (_find_unique_runs_in_buckets(df, span_bytes) for df in [*sortable, segments]),
    )
    return runs.groupBy("doc").agg(
        collect_list(struct("start", "windows")).alias("unique")
    )


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    """Merge identical segments. ``doc`` and ``start`` are valid and needed only if ``copies`` is 1."""
    doc_key = struct(
        F.min("doc.doc_id").alias("doc_id"), F.min("doc.hash").alias("hash")
    )
    aggregates = (
        doc_key.alias("doc"),
        F.min("start").alias("start"),
        F.sum("copies").alias("copies"),
    )
    return materialize(segments.groupBy("bucket", "bytes").agg(*aggregates))


def _split_by_anchor(
    segments: DataFrame, span_bytes: int, anchor_bytes: int, keep_bytes: bool
) -> DataFrame:
    """Emit one row per run of windows sharing an anchor, copying the segment's metadata columns."""
    passthrough = segments.drop("start", "bytes").schema
    added_ddl = "anchor long, start int, windows int" + (
        ", bytes binary" if keep_bytes else ""
    )

    def split_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        windows = ByteWindows.of(batch["bytes"].to_pylist(), span_bytes)
        anchors, positions, lengths = find_anchor_runs(windows, anchor_bytes)
        row_ids, offsets = windows.locate(positions)
        columns = {name: batch[name].take(row_ids) for name in passthrough.names}
        columns["anchor"] = anchors
        columns["start"] = (batch["start"].to_numpy()[row_ids] + offsets).astype(
            np.int32
        )
        columns["windows"] = lengths.astype(np.int32)
        if keep_bytes:
            bounds = zip(
                positions.tolist(),
                (positions + lengths + span_bytes - 1).tolist(),
                strict=True,
            )
            columns["bytes"] = pa.array(
                [windows.data[a:b] for a, b in bounds], pa.binary()
            )
        return pa.record_batch(columns)

    def split_by_anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in text_slices(batch["bytes"], MAX_SLICE_BYTES // 4):
                yield split_batch(batch[row_slice])

    return segments.mapInArrow(
        split_by_anchor, StructType([*passthrough, *StructType.fromDDL(added_ddl)])
    )


def _find_unique_runs_in_buckets(segments: DataFrame, span_bytes: int) -> DataFrame:
    """Return ``doc``, ``start`` and ``windows`` for each run of windows that occur only once."""

    def sort_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_bucket(batches):
            windows = ByteWindows.of(batch["bytes"].to_pylist(), span_bytes)
            unique_positions = find_unique_windows(windows, batch["bucket"].to_numpy())
            run_starts, lengths = find_runs(
                unique_positions - np.arange(len(unique_positions))
            )
            row_ids, offsets = windows.locate(unique_positions[run_starts])
            source_rows = batch.select(["doc", "start", "copies"]).take(row_ids)
            starts = source_rows["start"].to_numpy() + offsets
            runs = pa.record_batch(
                {"doc": source_rows["doc"], "start": starts, "windows": lengths}
            )
            yield runs.filter(pc.equal(source_rows["copies"], 1))

    schema = StructType(
        [segments.schema["doc"], *StructType.fromDDL("start long, windows long")]
    )
    partitioned = segments.repartition("bucket").sortWithinPartitions("bucket")
    return partitioned.mapInArrow(sort_buckets, schema)


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup batches sorted by bucket into small batches without splitting any bucket."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        starts, _ = find_runs(batch["bucket"].to_numpy())
        sizes = np.add.reduceat(pc.binary_length(batch["bytes"]).to_numpy(), starts)
        *complete, last = slice_by_weight(sizes, MAX_SLICE_BYTES)
        yield from (batch[starts[part.start] : starts[part.stop]] for part in complete)
        pending = [batch[starts[last.start] :]]
    yield from pending


def _cut(span_bytes: int) -> Column:
    """Build a struct column of the removed ``spans`` and the ``kept`` bytes.

    A window is repeated if it is a candidate and is not in a unique run.
    """

    def remove_spans(
        text: bytes, candidates: list[dict] | None, unique_runs: list[dict] | None
    ) -> dict:
        if not candidates:
            return {"spans": [], "kept": text}
        is_repeated = np.zeros(len(text), bool)
        for runs, value in ((candidates, True), (unique_runs or [], False)):
            for run in runs:
                is_repeated[run["start"] : run["start"] + run["windows"]] = value
        is_removed = np.zeros(len(text), bool)
        for start, end in _true_runs(is_repeated):
            is_removed[start : end + span_bytes - 1] = True
        kept_bytes = np.frombuffer(text, np.uint8)[~is_removed].tobytes()
        return {"spans": _true_runs(is_removed), "kept": kept_bytes}

    def remove_spans_batched(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for columns in batches:
            for row_slice in text_slices(columns[0]):
                yield pa.array(
                    map(remove_spans, *(x[row_slice].to_pylist() for x in columns)),
                    _REMOVAL_ARROW_TYPE,
                )

    return_type = "spans array<struct<start: long, end: long>>, kept binary"
    return arrow_udf(remove_spans_batched, return_type)("bytes", "suspects", "unique")


def _true_runs(mask: np.ndarray) -> list[tuple[int, int]]:
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False)).tolist()
    return list(zip(boundaries[::2], boundaries[1::2], strict=True))
