"""Tests for benchmark leak detection, SimHash fingerprints and exact Hamming radius search."""

import numpy as np
import pytest

from cinderband.llm.decontamination import OverlapConfig, drop_contaminated, find_leaks
from cinderband.llm.simhash import HammingIndex, SlidingSimHash
from tests.llm.corpus import (
    collect_by_doc_id,
    make_documents,
    replace_random_words,
    random_text,
    with_clashing_columns,
)


def make_benchmark(spark, rows):
    return make_documents(spark, rows).withColumnRenamed("doc_id", "item_id")


def collect_leaked_item_ids(leaks_df):
    return [
        [leak.item_id for leak in leaks]
        for leaks in collect_by_doc_id(leaks_df, "leaks")
    ]


@pytest.mark.parametrize("shard_keys", [12_000_000, 30_000])
def test_detects_copies_and_long_excerpts_across_item_sizes(spark, rng, shard_keys):
    items = [random_text(rng, size) for size in (5, 9, 14, 23, 38, 59, 130, 700)]

    def make_excerpt(item, fraction):
        return " ".join(
            item.split()[: 4 + int(np.ceil(fraction * (len(item.split()) - 4)))]
        )

    contaminated = [*items, *(item.upper().replace(" ", ",\n") for item in items)]
    contaminated += [make_excerpt(item, 0.8) for item in items]
    clean = [make_excerpt(item, 0.6) for item in items[1:]] + [
        " ".join(items[4].split()[::-1])
    ]
    texts = [
        f"{random_text(rng, i)} {text} {random_text(rng, 30)}"
        for i, text in enumerate(contaminated + clean)
    ]
    leaks_df = find_leaks(
        make_documents(spark, texts),
        make_benchmark(spark, items),
        OverlapConfig(shard_keys=shard_keys),
    )
    assert collect_leaked_item_ids(leaks_df) == [
        [i % 8] for i in range(len(contaminated))
    ] + [[]] * len(clean)


def test_detects_single_word_edits_and_reports_exact_similarity(spark, rng):
    items = [random_text(rng, size) for size in rng.integers(30, 60, 200)]
    texts = [replace_random_words(rng, item, 1) for item in items]
    leaks_per_doc = collect_by_doc_id(
        find_leaks(make_documents(spark, texts), make_benchmark(spark, items)), "leaks"
    )
    assert np.mean([len(leaks) for leaks in leaks_per_doc]) >= 0.95
    for item, text, leaks in zip(items, texts, leaks_per_doc, strict=True):
        item_shingles, doc_shingles = (
            set(OverlapConfig().shingles(x.split())) for x in (item, text)
        )
        assert all(
            x.similarity
            == pytest.approx(len(item_shingles & doc_shingles) / len(item_shingles))
            for x in leaks
        )


def test_downweights_instruction_shared_by_all_items(spark, rng):
    instruction = random_text(rng, 50)
    items = [f"{instruction} {random_text(rng, 8)}" for _ in range(30)]
    leaks_df = find_leaks(
        make_documents(spark, [instruction, items[7]]), make_benchmark(spark, items)
    )
    assert collect_leaked_item_ids(leaks_df) == [[], [7]]


def test_handles_edge_case_rows(spark, rng):
    item = random_text(rng, 20)
    long_text = random_text(rng, 80_000)
    benchmark_df = make_benchmark(
        spark, [(1, item), (1, item), (None, item), (2, None), (3, ""), (4, "a b c")]
    )
    split_item_rows = [
        (5, " ".join(item.split()[:10])),
        (6, " ".join(item.split()[10:])),
    ]
    rows = [
        (None, item),
        (1, None),
        (2, ""),
        (3, "a b c"),
        (4, f"{long_text} {item} {item}"),
        *split_item_rows,
    ]
    docs = with_clashing_columns(make_documents(spark, [*rows, (3, "a b c")])).coalesce(
        1
    )
    leaks_per_doc = collect_by_doc_id(
        find_leaks(docs, with_clashing_columns(benchmark_df)), "leaks"
    )
    assert [len(x) for x in leaks_per_doc] == [2, 0, 0, 0, 0, 2, 0, 0]
    assert tuple(leaks_per_doc[5][1]) == (
        1,
        1.0,
        len(long_text) + 1,
        len(long_text) + 1 + len(item),
    )
    filtered_df = drop_contaminated(docs, benchmark_df)
    assert filtered_df.columns == docs.columns and collect_by_doc_id(
        filtered_df, "doc_id"
    ) == [1, 2, 3, 3, 5, 6]


def test_handles_empty_inputs(spark, rng):
    texts = [random_text(rng, 20)]
    assert collect_leaked_item_ids(
        find_leaks(make_documents(spark, texts), make_benchmark(spark, []))
    ) == [[]]
    assert (
        find_leaks(make_documents(spark, []), make_benchmark(spark, texts)).collect()
        == []
    )


@pytest.mark.parametrize("size", [1, 11, 255])
def test_fingerprints_match_bitwise_majority_vote(rng, size):
    features = np.append(
        rng.integers(2**64, size=900, dtype=np.uint64), [~np.uint64(0)] * 300
    )
    bits = np.unpackbits(features.view(np.uint8)).reshape(-1, 64)
    votes = np.lib.stride_tricks.sliding_window_view(bits, size, axis=0).sum(axis=2)
    expected = np.packbits(2 * votes > size).view(np.uint64)
    assert SlidingSimHash(features).of_size(size).tolist() == expected.tolist()


@pytest.mark.parametrize("radius", [0, 3, 8])
def test_hamming_radius_search_matches_brute_force(rng, radius):
    fingerprints = rng.integers(2**64, size=300, dtype=np.uint64)
    noise = np.packbits(rng.random((6000, 64)) < (radius + 1) / 64).view(np.uint64)
    queries = np.tile(fingerprints, 20) ^ noise
    expected = np.argwhere(np.bitwise_count(queries[:, None] ^ fingerprints) <= radius)
    actual = np.unique(HammingIndex(fingerprints, radius).search(queries).T, axis=0)
    assert len(expected) > 1000 and actual.tolist() == expected.tolist()
