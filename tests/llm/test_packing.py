"""Tests for tokenization against the reference tokenizer, and packing validity and efficiency."""

import math
import zlib
from itertools import accumulate, groupby

import numpy as np
import pytest
from pyspark.sql.functions import lit, shiftright
from tokenizers import Tokenizer

from cinderband.errors import SettingError
from cinderband.llm.packing import (
    PackingConfig,
    best_fit,
    pack,
    packed_sequences,
    packing_plan,
)
from cinderband.llm.tables import tokenizer_file
from cinderband.llm.token_pieces import DEFAULT_TOKENIZER, token_pieces
from tests.llm.corpus import (
    make_documents,
    sort_rows,
    random_text,
    collect_sorted_rows,
    with_clashing_columns,
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n",
    "It's ~ a~b ~",
    "ΟΔΟΣ İ é ́x",
    "a\xa0b\x1cc<|endoftext|>d 🙂",
]


def reference_chunks(rows, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_file(DEFAULT_TOKENIZER))
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = token_ids[start : start + capacity]
            yield doc_id, chunk_index, start, len(chunk), chunk.tobytes()


def get_validated_sequence_lengths(packed_df):
    """Return the length of each sequence, asserting that it has no gaps or overlaps."""
    sequence_lengths = []
    for _, rows in groupby(
        packed_df.sort("sequence_id", "offset", "length").collect(), lambda x: x[-2]
    ):
        rows = list(rows)
        *offsets, total_length = accumulate(
            (row.length or 0 for row in rows), initial=0
        )
        assert [row.offset for row in rows] == offsets
        sequence_lengths.append(total_length)
    return sequence_lengths


def items(spark, lengths):
    return spark.createDataFrame(list(enumerate(lengths)), "item long, length long")


def test_chunks_match_reference_tokenizer(spark, rng):
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(rng, 30_000),
        *(random_text(rng, n) for n in rng.integers(1, 900, 60)),
    ]
    alphabets = ["".join(map(chr, range(32, 0x600))), "aAsStTßİΣé\u0301'.,!-1"]
    texts += [random_text(rng, 5000, letters=letters) for letters in alphabets]
    rows = [*enumerate(texts), (3, texts[3]), (None, "no id")]
    plan_df = packing_plan(with_clashing_columns(make_documents(spark, rows)))
    expected = [
        (*chunk[:4], zlib.crc32(chunk[4])) for chunk in reference_chunks(rows, 4096)
    ]
    assert collect_sorted_rows(plan_df.drop("sequence_id", "offset")) == sort_rows(
        expected
    )
    assert max(get_validated_sequence_lengths(plan_df)) <= 4096


def test_packed_sequences_round_trip_all_chunks(spark, rng):
    rows = [
        *enumerate(random_text(rng, n) for n in rng.integers(0, 40, 50)),
        (70, "a"),
        (70, "a"),
    ]
    chunks_df = token_pieces(make_documents(spark, rows), capacity=32)
    actual = []
    for row in packed_sequences(chunks_df, PackingConfig(capacity=32)).collect():
        chunks = np.split(np.frombuffer(row.ids, "<u4"), row.offsets[1:])
        actual += zip(row.doc_ids, (chunk.tobytes() for chunk in chunks), strict=True)
    assert sort_rows(actual) == sort_rows(
        (x[0], x[4]) for x in reference_chunks(rows, 32)
    )


def test_packing_many_small_groups_is_near_optimal(spark, rng):
    lengths = rng.lognormal(5.5, 1.2, 6000).clip(1, 4096).astype(int).tolist()
    config = PackingConfig(group_items=200, fan_in=4)
    packed_df = pack(items(spark, lengths), config)
    sequence_lengths = get_validated_sequence_lengths(packed_df)
    assert sum(sequence_lengths) == sum(lengths) and max(sequence_lengths) <= 4096
    assert len(sequence_lengths) <= 1.01 * math.ceil(sum(lengths) / 4096)
    assert collect_sorted_rows(
        pack(items(spark, lengths).repartition(3), config)
    ) == collect_sorted_rows(packed_df)


def test_merges_underfull_bins_across_groups(spark):
    assert get_validated_sequence_lengths(
        pack(items(spark, [10] * 400), PackingConfig(group_items=20, fan_in=3))
    ) == [4000]


def test_packs_all_items_with_unmergeable_bins_and_edge_case_lengths(spark):
    packed_df = pack(
        items(spark, [2100] * 100 + [None, 0, 5000]), PackingConfig(group_items=16)
    )
    assert packed_df.count() == 103 and sorted(
        get_validated_sequence_lengths(packed_df)
    ) == [2100] * 100 + [5000]


def test_duplicate_rows_are_spread_across_groups(spark):
    duplicates_df = with_clashing_columns(
        spark.range(1000).select(lit(4096).alias("length"))
    )
    packed_df = pack(duplicates_df, PackingConfig(group_items=100))
    group_sizes = (
        packed_df.groupBy(shiftright("sequence_id", 24)).count().toPandas()["count"]
    )
    assert (
        get_validated_sequence_lengths(packed_df) == [4096] * 1000
        and group_sizes.max() < 150
    )


def test_best_fit_selects_fullest_bin():
    assert best_fit([7, 5, 4, 1], 10) == ([0, 1, 1, 1], [0, 0, 5, 9], [7, 10])


def test_handles_empty_input(spark):
    assert packing_plan(make_documents(spark, [])).collect() == []


def test_rejects_whitespace_preserving_tokenizer(spark):
    with pytest.raises(SettingError):
        token_pieces(make_documents(spark, []), 8, tokenizer_file("byte_bpe_50k.json"))
