"""Tests for token counts against brute-force enumeration and an independent unigram tokenizer."""

from tokenizers import Tokenizer
from tokenizers.models import Unigram

from cinderband.llm.tables import read_documents, tokenizer_file
from cinderband.llm.token_counts import WORD_BOUNDARY_MARKER, UnigramModel, count_tokens
from tests.llm.corpus import (
    collect_by_doc_id,
    make_documents,
    sort_rows,
    random_text,
    collect_sorted_rows,
    with_clashing_columns,
)

PIECE_SCORES = {
    "▁": -2,
    "a": -1,
    "b": -1,
    "ab": -2,
    "▁a": -2,
    "aba": -4,
    "bab": -2,
    "cb": -1,
    "▁abba": -3,
}
MODEL = UnigramModel(PIECE_SCORES, byte_score=-8)


def score_segmentations(word):
    """Yield the score and negated token count of every segmentation of a word."""
    if not word:
        yield 0, 0
    for end in range(1, len(word) + 1):
        if word[:end] in PIECE_SCORES or end == 1:
            num_tokens = 1 if word[:end] in PIECE_SCORES else len(word[0].encode())
            for score, negated_count in score_segmentations(word[end:]):
                yield score + PIECE_SCORES.get(
                    word[:end], num_tokens * MODEL.byte_score
                ), negated_count - num_tokens


def test_selects_segmentation_by_highest_score_then_fewest_tokens(spark, rng):
    texts = [
        None,
        "",
        " \t\n",
        "ab",
        *(random_text(rng, 12, letters="aaabbbcé漢🙂") for _ in range(60)),
    ]
    rows = [*enumerate(texts), (3, "ab"), (None, " abba\n")]
    expected = []
    for doc_id, text in rows:
        best_per_word = [
            max(score_segmentations(WORD_BOUNDARY_MARKER + word))
            for word in (text or "").split()
        ]
        expected.append(
            (
                doc_id,
                len(best_per_word),
                -sum(x[1] for x in best_per_word),
                float(sum(x[0] for x in best_per_word)),
            )
        )
    counts_df = count_tokens(with_clashing_columns(make_documents(spark, rows)), MODEL)
    actual_df = counts_df.select("doc_id", "n_words", "n_tokens", "log_probability")
    assert collect_sorted_rows(actual_df) == sort_rows(expected)


def test_handles_very_long_texts_and_words(spark):
    counts_df = count_tokens(
        make_documents(spark, ["abba " * 1_000_000, "b" * 5_000]), MODEL
    )
    assert collect_by_doc_id(counts_df, "n_tokens") == [1_000_000, 5_001]


def test_counts_match_reference_unigram_tokenizer(spark, tiny_folder):
    model = UnigramModel.from_sentencepiece(tokenizer_file("piece_bpe_32k.model"))
    fallback_pieces = [
        (name, -1e3) for name in ["<unk>", *(f"<0x{i:02X}>" for i in range(256))]
    ]
    tokenizer = Tokenizer(
        Unigram([*fallback_pieces, *model.pieces.items()], 0, byte_fallback=True)
    )
    for row in count_tokens(read_documents(spark, tiny_folder), model).collect():
        prefixed_words = [WORD_BOUNDARY_MARKER + word for word in row.text.split()]
        assert row.n_tokens == len(
            tokenizer.encode(prefixed_words, is_pretokenized=True).ids
        )


def test_handles_empty_input(spark):
    assert count_tokens(make_documents(spark, []), MODEL).collect() == []
