"""Benchmark decontamination: find benchmark items in documents using sliding-window SimHash.

Items are grouped by window size. For each size, every window of every document gets a SimHash of
its word bigrams, and a multi-index finds all item windows within the Hamming radius. Each candidate
is then verified against the actual words by weighted shingle overlap.

An item's window is no longer than the shortest excerpt that reaches the threshold at equal weights,
and all its windows are indexed, so such an excerpt is found at distance 0. The radius catches
near-duplicates with changed words. Documents are never shuffled: the benchmark is broadcast in
shards of bounded size, each requiring one pass over the documents.
"""

import math
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    collect_set,
    concat,
    count,
    explode,
    floor,
    log1p,
    map_from_entries,
    sort_array,
    struct,
    xxhash64,
)

from cinderband.llm.arrays import concat_ranges
from cinderband.llm.joins import GroupStats
from cinderband.llm.simhash import MAX_FEATURES, HammingIndex, SlidingSimHash
from cinderband.llm.text import (
    CharacterMap,
    Words,
    lower_alphanumeric,
    read_text,
    ngram_hashes,
    sanitized_text,
)
from cinderband.operators.relational import (
    with_exclusive_prefix_sum,
    with_column_evaluated_once,
)
from cinderband.storage.scratch import materialize, materialize_with_metric

# Window sizes in words. Even sizes have an odd number of bigrams, so SimHash bit votes cannot tie.
_WINDOW_WORDS = (2, 4, 6, 8, 12, 16, 22, 30, 40, 54, 72, 96, 128, 180, MAX_FEATURES + 1)

_LEAKS_SCHEMA = "array<struct<item_id: long, similarity: double, start: int, end: int>>"
_LEAK_ARROW_TYPE = pa.struct(
    {
        "item_id": pa.int64(),
        "similarity": pa.float64(),
        "start": pa.int32(),
        "end": pa.int32(),
    }
)


@dataclass(frozen=True)
class OverlapConfig:
    """Settings that determine when a document matches a benchmark item.

    An item-sized span of the document must contain ``threshold`` of the item's total shingle
    weight. Shingles have ``shingle_words`` words (at least 2) and are weighted by inverse frequency
    across items, which downweights shared instructions. ``radius`` is the Hamming radius in bits
    out of 64, and ``shard_keys`` bounds the index size per pass, at eight bytes per key.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    radius: int = 8
    shard_keys: int = 12_000_000

    def window_words(self, item_words: int) -> int:
        """Return the window size, in words, for an item with at least one shingle."""
        overlap = self.shingle_words - 1
        min_excerpt_words = math.ceil(self.threshold * (item_words - overlap)) + overlap
        return _WINDOW_WORDS[bisect_right(_WINDOW_WORDS, min_excerpt_words) - 1]

    def shingles(self, words: list[str]) -> list[str]:
        """Return all word shingles, in order of start position."""
        size = self.shingle_words
        return [" ".join(words[i : i + size]) for i in range(len(words) - size + 1)]


def find_leaks(
    docs: DataFrame, items: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Add ``leaks``: the ``item_id``, best ``similarity`` and span of each matched item.

    ``items`` has ``item_id`` and ``text`` columns. Case and punctuation are ignored. Spans are
    character offsets, and ties go to the first span. Items that are null or shorter than a shingle
    cannot be matched and are skipped. Duplicate items count once. Each document row is evaluated
    on its text alone; null or empty text has no leaks.

    Texts are never truncated, and empty input gives empty output. Other columns pass through,
    unless an added column of the same name replaces them.
    """
    result_df = docs.withColumn("leaks", array().cast(_LEAKS_SCHEMA))
    for shard_index, shard in enumerate(_shard_items(items, config)):
        leaks = _find_shard_leaks(
            docs.sparkSession.sparkContext.broadcast(shard), config
        )
        # Materialize between passes so that only one shard's index is in memory at a time.
        result_df = materialize(result_df) if shard_index else result_df
        result_df = with_column_evaluated_once(
            result_df, "leaks", sort_array(concat("leaks", leaks))
        )
    return result_df


def drop_contaminated(
    docs: DataFrame, items: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop rows that match a benchmark item, leaving the rest unchanged."""
    annotated_df = find_leaks(
        docs.select(struct("*").alias("row"), "text"), items, config
    )
    return annotated_df.filter(array_size("leaks") == 0).select("row.*")


def _find_shard_leaks(shard: Broadcast, config: OverlapConfig) -> Column:
    return read_text(lambda: _LeakFinder(shard.value, config), _LEAKS_SCHEMA)


def _shard_items(items: DataFrame, config: OverlapConfig) -> Iterator[pa.Table]:
    """Yield the items and their shingle ``weights`` as Arrow shards with bounded index size."""
    parsed = read_text(
        lambda: _ItemParser(config), "windows int, shingles array<string>"
    )
    parsed_df = with_column_evaluated_once(
        items.select("item_id", "text").distinct(), "parsed", parsed
    )
    item = struct(
        col("item_id").cast("long").alias("item_id"), sanitized_text().alias("text")
    )
    valid_df, item_count = materialize_with_metric(
        parsed_df.select(item.alias("item"), "parsed.*").filter("windows > 0")
    )
    valid_df = valid_df.withColumn("key", xxhash64("item"))
    shingles_df = valid_df.select("key", explode("shingles").alias("shingle"))
    shingle_counts_df = shingles_df.groupBy("shingle").agg(count("*").alias("members"))
    idf_entry = struct("shingle", log1p(item_count / col("members")))
    weights_df = (
        GroupStats.store(shingle_counts_df, ["shingle"])
        .attach(shingles_df)
        .groupBy("key")
        .agg(map_from_entries(collect_set(idf_entry)).alias("weights"))
    )
    key_count = col("windows").cast("long") * HammingIndex.keys_per_fingerprint(
        config.radius
    )
    offsets_df = with_exclusive_prefix_sum(
        valid_df.join(weights_df, "key").drop("shingles"), [col("key")], key_count, "at"
    )
    sharded_df, shard_ids = materialize_with_metric(
        offsets_df.select(
            "item.*", "weights", floor(col("at") / config.shard_keys).alias("shard")
        ),
        collect_set("shard"),
    )
    for shard_id in sorted(shard_ids or []):
        yield sharded_df.filter(col("shard") == shard_id).toArrow()


class _ItemParser:
    def __init__(self, config: OverlapConfig):
        self._rule = config
        self._fold = CharacterMap(lower_alphanumeric)

    def __call__(self, texts: pa.StringArray) -> pa.StructArray:
        words, parsed = Words.of(texts, self._fold), []
        for start, end in pairwise(words.offsets.tolist()):
            shingles = set(self._rule.shingles(words.strings(start, end)))
            window_count = (
                end - start - self._rule.window_words(end - start) + 1
                if shingles
                else 0
            )
            parsed.append((window_count, sorted(shingles)))
        return pa.array(
            parsed, pa.struct({"windows": pa.int32(), "shingles": pa.list_(pa.utf8())})
        )


def _build_bigram_simhash(words: Words) -> SlidingSimHash:
    return SlidingSimHash(ngram_hashes(words.hashes(), 2))


class _LeakFinder:
    """Finds one shard's items in texts, using a Hamming index per window size."""

    def __init__(self, shard: pa.Table, config: OverlapConfig):
        self._rule = config
        self._fold = CharacterMap(lower_alphanumeric)
        self._ids = shard["item_id"].to_pylist()
        self._weights = [dict(entries) for entries in shard["weights"].to_pylist()]
        words = Words.of(shard["text"], self._fold)
        self._lengths = words.counts.tolist()
        window_sizes = np.array(
            [config.window_words(length) for length in self._lengths]
        )
        simhash = _build_bigram_simhash(words)
        self._classes = []
        for size in np.unique(window_sizes).tolist():
            members = np.flatnonzero(window_sizes == size)
            positions = concat_ranges(
                words.offsets[members], words.counts[members] - size + 1
            )
            items = words.text_of(positions)
            index = HammingIndex(simhash.of_size(size - 1)[positions], config.radius)
            self._classes.append((size, index, items, positions - words.offsets[items]))

    def __call__(self, texts: pa.StringArray) -> pa.ListArray:
        words = Words.of(texts, self._fold)
        best_leaks: dict[int, dict[int, dict]] = defaultdict(dict)
        for row, item, start in self._candidates(words):
            best_similarity = best_leaks[row].get(item, {"similarity": 0.0})[
                "similarity"
            ]
            leak = (
                self._verify(words, row, item, start) if best_similarity < 1 else None
            )
            if leak and leak["similarity"] > best_similarity:
                best_leaks[row][item] = leak
        return pa.array(
            [list(best_leaks[row].values()) for row in range(len(texts))],
            pa.list_(_LEAK_ARROW_TYPE),
        )

    def _candidates(self, words: Words) -> list[list[int]]:
        """Return distinct (row, item, implied item start) for window matches within the radius."""
        simhash = _build_bigram_simhash(words)
        candidate_arrays = []
        for size, index, items, window_offsets in self._classes:
            positions, entries = index.search(simhash.of_size(size - 1))
            rows = words.text_of(positions)
            candidates = np.column_stack(
                [rows, items[entries], positions - window_offsets[entries]]
            )
            candidate_arrays.append(
                candidates[positions + size <= words.offsets[rows + 1]]
            )
        return np.unique(np.vstack(candidate_arrays), axis=0).tolist()

    def _verify(self, words: Words, row: int, item: int, start: int) -> dict | None:
        """Compare an item with the span at ``start``, padded to allow for inserted words."""
        weights = self._weights[item]
        length = self._lengths[item]
        padding = math.ceil(length * (1 - self._rule.threshold))
        span_start = max(words.offsets[row], start - padding)
        span = words.strings(
            span_start, min(words.offsets[row + 1], start + length + padding)
        )
        positions = {}
        for position, shingle in enumerate(self._rule.shingles(span), span_start):
            if shingle in weights:
                positions.setdefault(shingle, position)
        containment = math.fsum(map(weights.get, positions)) / math.fsum(
            weights.values()
        )
        if (similarity := round(containment, 12)) < self._rule.threshold:
            return None
        last_word = max(positions.values()) + self._rule.shingle_words - 1
        text_offset = words.text_offsets[row]
        return {
            "item_id": self._ids[item],
            "similarity": similarity,
            "start": words.starts[min(positions.values())] - text_offset,
            "end": words.starts[last_word] + words.lengths[last_word] - text_offset,
        }
