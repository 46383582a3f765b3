"""Tests for repeated-span removal against a brute-force count of all byte windows."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings, strategies

from cinderband.llm.repeated_spans import remove_repeated_spans
from cinderband.llm.suffix_sort import (
    ByteWindows,
    find_anchor_runs,
    find_unique_windows,
)
from tests.llm.corpus import (
    make_documents,
    sort_rows,
    random_text,
    with_clashing_columns,
)


def brute_force_spans(rows, size):
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[i : i + size] for text in texts for i in range(len(text) - size + 1)
    )
    for (doc_id, _), text in zip(rows, texts, strict=True):
        spans = []
        for i in range(len(text) - size + 1):
            if counts[text[i : i + size]] > 1:
                start = spans.pop()[0] if spans and spans[-1][1] >= i else i
                spans.append((start, i + size))
        cleaned_bytes = text
        for start, end in reversed(spans):
            cleaned_bytes = cleaned_bytes[:start] + cleaned_bytes[end:]
        yield doc_id, len(text), spans, cleaned_bytes


def assert_matches_brute_force(spark, rows, size, **options):
    result_df = remove_repeated_spans(
        with_clashing_columns(make_documents(spark, rows)), size, **options
    )
    actual = [
        (x.doc_id, x.n_bytes, list(map(tuple, x.spans)), bytes(x.kept))
        for x in result_df.collect()
    ]
    assert sort_rows(actual) == sort_rows(brute_force_spans(rows, size))


def test_handles_shared_passages_duplicates_periodic_text_and_edge_case_rows(
    spark, rng
):
    passage = random_text(rng, 80)
    duplicate = random_text(rng, 90, letters="äßé漢ab")
    long_text = random_text(rng, 90_000)
    texts = [
        f"{random_text(rng, 50)}<{passage[:200]}>{random_text(rng, 50)}",
        f"[{passage[:200]}]",
        f"<{passage[201:400]}>",
        f"[{passage[201:400]}]",
        *[duplicate, duplicate, duplicate[:300] + "!" + duplicate[300:]],
        *["x" * 200, "y" * 201, "abc" * 100, None, "", "short", "short"],
        long_text + long_text[262_000:262_300],
    ]
    same_id_text = random_text(rng, 60)
    split_text = random_text(rng, 60)[:240]
    edge_case_rows = [
        (50, same_id_text),
        (50, same_id_text),
        (50, random_text(rng, 60)),
        (None, duplicate),
        (None, random_text(rng, 60)),
    ]
    cross_document_rows = [
        (60, split_text[:120]),
        (61, split_text[120:]),
        (62, split_text),
    ]
    assert_matches_brute_force(
        spark, [*enumerate(texts), *edge_case_rows, *cross_document_rows], 200
    )


@pytest.mark.parametrize("size", [21, 200])
def test_repartitioning_oversized_buckets_preserves_all_spans(spark, rng, size):
    phrases = [
        random_text(rng, 60)[: round(size * ratio)] for ratio in (0.5, 0.9, 0.99, 1.3)
    ]
    padding = [random_text(rng, 40, letters="ab") for _ in range(400)]
    texts = [padding[i] + phrases[i % 4] + padding[-i] for i in range(200)]
    assert_matches_brute_force(spark, list(enumerate(texts)), size, bucket_segments=3)


def test_handles_empty_input(spark):
    assert remove_repeated_spans(make_documents(spark, [])).collect() == []


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(
    strategies.lists(
        strategies.text("a\0", max_size=60).map(str.encode), min_size=1, max_size=6
    ),
    strategies.integers(8, 19),
)
def test_finds_unique_windows_and_anchors_on_binary_alphabet(strings, size):
    windows = ByteWindows.of(strings, size)
    windows_by_offset = {
        offset: windows.data[offset : offset + size]
        for offset in windows.places().tolist()
    }
    counts = Counter(windows_by_offset.values())
    unique_offsets = find_unique_windows(windows, np.zeros(len(strings)))
    assert unique_offsets.tolist() == [
        offset for offset, window in windows_by_offset.items() if counts[window] == 1
    ]
    anchors, _, run_lengths = find_anchor_runs(windows, (size + 8) // 2)
    pairs = set(
        zip(windows_by_offset.values(), np.repeat(anchors, run_lengths), strict=True)
    )
    assert len(pairs) == len(counts)
    assert all(
        (anchors == anchor).sum() > 1 for window, anchor in pairs if counts[window] > 1
    )
