"""Tests for the edit automaton against reference distances, context scoring and lexicon learning.

The insults and their misspellings are synthetic test data.
"""

import pyarrow as pa
import pytest

from cinderband.llm.edit_automaton import EditAutomaton, Term
from cinderband.llm.tables import binary_labels
from cinderband.llm.toxic_lexicon import learn_lexicon
from cinderband.llm.toxicity import (
    MIDPOINT_EVIDENCE,
    TOXICITY_THRESHOLD,
    Lexicon,
    WordTokenizer,
    drop_toxic,
    score_toxicity,
)
from tests.llm.corpus import (
    collect_by_doc_id,
    make_documents,
    random_text,
    with_clashing_columns,
    random_words,
)

LEXICON = Lexicon.of([Term("nitwit"), Term("blockhead"), Term("dunce", is_stem=True)])


def edit_distance(word, term):
    """Return the term's Levenshtein distance to the word, or to its closest prefix for a stem."""
    row = list(range(len(word) + 1))
    for i, term_char in enumerate(term.text, 1):
        prev_row, row = row, [i]
        for j, word_char in enumerate(word):
            row.append(
                min(
                    prev_row[j] + (term_char != word_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row) if term.is_stem else row[-1]


def make_labels(spark, rows):
    return binary_labels(spark.createDataFrame(rows, "doc_id long, toxic int"), "toxic")


def test_automaton_finds_nearest_term_for_each_word(rng):
    terms = [
        Term(text, i % 3 == 0)
        for i, text in enumerate(random_words(rng, 30, letters="abcé"))
    ]
    words = [
        "a",
        *random_words(rng, 2500, letters="abcéz"),
        *(x * 2 for x in random_words(rng, 300, "abcé")),
    ]
    expected = []
    for word_index, word in enumerate(words):
        candidates = [
            (d, i)
            for i, x in enumerate(terms)
            if (d := edit_distance(word, x)) <= x.max_edits
        ]
        expected += [(word_index, *min(candidates)[::-1])] if candidates else []
    actual = EditAutomaton(terms).match(WordTokenizer()(pa.array([" ".join(words)])))
    assert (
        len(expected) > 100
        and list(zip(*(x.tolist() for x in actual), strict=True)) == expected
    )


def test_distinguishes_abuse_from_quotation(spark):
    expected = {
        "what a nitwit": True,
        "you N1TW1T": True,
        "you nit*it!!": True,
        "such a blokhed": True,
        "utter duncehood": True,
        "I said you are a nitwit": True,
        '"Hello", and off went the nitwit': True,
        'He shouted "you nitwit, you blockhead" and was fined': False,
        "> you nitwit\nPlease keep it civil": False,
        "the word nitwit is old": False,
        "you are not a nitwit": False,
        "a knitwear block ahead": False,
    }
    scores = collect_by_doc_id(
        score_toxicity(make_documents(spark, list(expected)), LEXICON), "score"
    )
    assert {
        text: x >= TOXICITY_THRESHOLD for text, x in zip(expected, scores, strict=True)
    } == expected


def test_handles_edge_case_rows(spark):
    long_text = "fine " * 200_000
    rows = [
        (None, "nitwit"),
        (1, None),
        (2, ""),
        (3, "*"),
        (3, "*"),
        (4, long_text + "Nitwit"),
    ]
    docs = with_clashing_columns(make_documents(spark, rows)).coalesce(1)
    scored_df = score_toxicity(docs, LEXICON)
    assert collect_by_doc_id(scored_df, "score") == pytest.approx(
        [0.731, 0, 0, 0, 0, 0.731], abs=1e-3
    )
    assert collect_by_doc_id(scored_df, "hits")[-1] == [
        (len(long_text), len(long_text) + 6, 0, 0, 1.0, True)
    ]
    filtered_df = drop_toxic(docs, LEXICON)
    assert filtered_df.columns == docs.columns and collect_by_doc_id(
        filtered_df, "doc_id"
    ) == [1, 2, 3, 3]
    assert score_toxicity(make_documents(spark, []), LEXICON).collect() == []


def test_lexicon_learns_words_stems_and_benign_near_matches(spark, rng):
    insults = [
        "nitwit",
        "blockhead",
        *(f"tölpel{suffix}" for suffix in random_words(rng, 2)),
    ]
    texts = [
        f"{random_text(rng, 60)} {insults[i % 4] if i < 60 else 'blockheat'}"
        for i in range(400)
    ]
    labels_df = make_labels(
        spark, [(i, int(i < 60)) for i in range(400)] + [(None, 1), (7, None)]
    )
    lexicon = learn_lexicon(
        with_clashing_columns(make_documents(spark, [*texts, None])), labels_df
    )
    toxic_terms = {
        term
        for term, weights in lexicon.weights.items()
        if weights[0] > MIDPOINT_EVIDENCE
    }
    assert toxic_terms == {Term("nitwit"), Term("blockhead"), Term("tölpel", True)}
    test_docs = make_documents(
        spark, ["nitwitt", "Tölpelei", "blockheat", random_text(rng, 500)]
    )
    flagged = [
        score >= TOXICITY_THRESHOLD
        for score in collect_by_doc_id(score_toxicity(test_docs, lexicon), "score")
    ]
    assert flagged == [True, True, False, False]


@pytest.mark.parametrize("rows", [[], [(0, 1)], [(0, 0)], [(0, 1), (1, 0)]])
def test_insufficient_labels_produce_empty_lexicon(spark, rows):
    docs = make_documents(spark, ["nitwit", None])
    lexicon = learn_lexicon(docs, make_labels(spark, rows))
    assert collect_by_doc_id(score_toxicity(docs, lexicon), "score") == [0, 0]
