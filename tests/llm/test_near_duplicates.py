"""Tests for near-duplicate clustering against a brute-force pairwise comparison."""

import re
import string
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from cinderband.llm.minhash import MinHashConfig, MinHashSketcher, find_candidate_pairs
from cinderband.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from tests.llm.corpus import (
    collect_by_doc_id,
    make_documents,
    replace_random_words,
    sort_rows,
    random_text,
    collect_sorted_rows,
    with_clashing_columns,
    random_words,
)

SIMILARITY_RULE = MinHashConfig(shingle_words=3, percent=85)
ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingle_set(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWERCASE_TABLE)
    )
    return {tuple(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))}


def brute_force_clusters(rows):
    shingles = [shingle_set(text) for _, text in rows]
    valid_indices = [
        i for i, (doc_id, _) in enumerate(rows) if doc_id is not None and shingles[i]
    ]
    edges = [
        (a, b)
        for a, b in combinations(valid_indices, 2)
        if 100 * len(shingles[a] & shingles[b]) >= 85 * len(shingles[a] | shingles[b])
    ]
    cluster_ids = [doc_id for doc_id, _ in rows]
    while unmerged_edges := [
        (a, b) for a, b in edges if cluster_ids[a] != cluster_ids[b]
    ]:
        for a, b in unmerged_edges:
            cluster_ids[a] = cluster_ids[b] = min(cluster_ids[a], cluster_ids[b])
    return [
        (row[0], len(x), y, row[0] == y)
        for row, x, y in zip(rows, shingles, cluster_ids, strict=True)
    ]


def assert_matches_brute_force(spark, rows, **options):
    actual_df = near_duplicate_classes(
        with_clashing_columns(make_documents(spark, rows)), SIMILARITY_RULE, **options
    )
    assert collect_sorted_rows(actual_df) == sort_rows(brute_force_clusters(rows))


def test_handles_transitive_matches_threshold_boundary_and_edge_case_rows(spark, rng):
    words = random_words(rng, 300)
    boundary_words = random_words(rng, 102)
    long_text = random_text(rng, 60_000)
    texts = [" ".join(words[start : start + 100]) for start in rng.permutation(30) * 5]
    texts += [
        " ".join(boundary_words),
        " ".join(boundary_words[:87]),
        " ".join(boundary_words[16:]),
    ]
    texts += [
        None,
        None,
        "",
        " \t",
        "One",
        "one\r\n",
        "one two",
        "ONE\vTWO",
        "one\xa0two",
        "É",
        "é",
    ]
    texts += [
        "a a a",
        "a a a a a",
        "a\0",
        "a",
        long_text,
        replace_random_words(rng, long_text, 500),
    ]
    edge_case_rows = [
        (3, texts[3]),
        (90, "lone"),
        (90, "lone"),
        (90, "one"),
        (None, "one"),
        (None, None),
    ]
    assert_matches_brute_force(spark, [*enumerate(texts), *edge_case_rows])


def test_chunking_large_buckets_preserves_all_matches(spark, rng):
    base = random_text(rng, 150)
    passage = random_text(rng, 100)
    dissimilar_base = random_text(rng, 100)
    texts = [replace_random_words(rng, base, 1) for _ in range(80)] + [base] * 100
    overlapping = [f"{passage} {random_text(rng, 25)}" for _ in range(80)]
    dissimilar = [replace_random_words(rng, dissimilar_base, 3) for _ in range(80)]
    texts += (
        overlapping
        + dissimilar
        + [
            replace_random_words(rng, text, 2)
            for text in overlapping[:15] + dissimilar[:15]
        ]
    )
    assert_matches_brute_force(spark, list(enumerate(texts)), chunk_documents=12)


def test_deduplication_keeps_one_row_per_cluster_and_all_columns(spark, rng):
    text = random_text(rng, 200)
    rows = [
        (5, text),
        (2, replace_random_words(rng, text, 1)),
        (7, None),
        (8, None),
        (9, "x"),
        (9, "x"),
    ]
    docs = with_clashing_columns(make_documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_by_doc_id(deduplicated_df, "doc_id") == [2, 7, 8, 9]


def test_handles_empty_input(spark):
    assert near_duplicate_classes(make_documents(spark, [])).collect() == []


def test_posterior_matches_upper_tail_of_likelihood():
    grid = (np.arange(100_000) + 0.5) / 100_000
    likelihood = grid**25 * (1 - grid) ** 7
    assert SIMILARITY_RULE.posterior(25, 32) == pytest.approx(
        likelihood[grid > 0.85].sum() / likelihood.sum()
    )
    assert (
        1 - 0.85**SIMILARITY_RULE.band_rows
    ) ** SIMILARITY_RULE.bands <= SIMILARITY_RULE.miss_probability / 2


def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(rng):
    word_lists = [random_words(rng, 102) for _ in range(150)]
    texts = [" ".join(words[:size]) for words in word_lists for size in (102, 87, 30)]
    signatures = (
        MinHashSketcher(SIMILARITY_RULE)(pa.array(texts)).field("signature").to_pylist()
    )
    pairs = find_candidate_pairs(signatures, SIMILARITY_RULE.fewest_matches())
    assert pairs.T.tolist() == [[i, i + 1] for i in range(0, len(texts), 3)]
