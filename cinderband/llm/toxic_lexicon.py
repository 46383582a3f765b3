"""Learn a toxicity lexicon from labelled documents in any language.

Words and stems are counted per class in Spark. Those far more frequent in toxic documents become
candidates, and a greedy set cover drops the ones that only co-occur with stronger terms. The sample
is then matched against the selected terms to identify benign false positives and to fit each term's
weight at each edit distance by logistic regression.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count_if,
    desc,
    endswith,
    explode,
    length,
    lit,
    xxhash64,
)

from cinderband.llm.arrays import parent_indices
from cinderband.llm.edit_automaton import Term
from cinderband.llm.memory import release_freed_memory
from cinderband.llm.text import read_text, text_slices, sanitized_text
from cinderband.llm.toxicity import (
    MIDPOINT_EVIDENCE,
    HIGH_CONFIDENCE_WEIGHT,
    Lexicon,
    Matcher,
    WordTokenizer,
    score_toxicity,
)
from cinderband.storage.scratch import materialize_with_metric

_STEM_LENGTHS = range(3, 9)
_STEM_MARKER = "-"
_COUNT_SLICE_BYTES = 1 << 20

# Each term is modelled as either neutral or a toxicity marker, which is _MARKER_RATIO times as
# frequent in toxic documents as in clean ones. Markers are rare, and terms with posterior odds
# below _MIN_POSTERIOR are discarded.
_MARKER_RATIO = 30.0
_MARKER_PRIOR = 1e-4
_MIN_POSTERIOR = 0.02

# Hits needed to cover a toxic document. Also caps each term's count per document.
_COVERAGE_HITS = 3

# Prior variance of a weight around its initial estimate, and the grid step used to fit it.
_WEIGHT_VARIANCE = 25.0
_WEIGHT_STEP = 0.05


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    known_terms: Sequence[Term] = (),
    sample_documents: int = 20_000,
    candidate_terms: int = 2_000,
) -> Lexicon:
    """Learn a lexicon from a hash-based sample of at most ``sample_documents`` labelled documents.

    ``labels`` has the format returned by ``binary_labels``. Texts are deduplicated and unlabelled
    documents are ignored. If either class is missing, the lexicon contains only ``known_terms``.
    """
    sampled_labels = labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        sample_documents
    )
    labelled = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    sample, (toxic_count, clean_count) = materialize_with_metric(
        labelled.select(sanitized_text().alias("text"), "label").distinct(),
        array(count_if(col("label") == 1), count_if(col("label") == 0)),
    )
    if not (toxic_count and clean_count):
        return Lexicon.of(known_terms)
    candidates = _candidates(sample, toxic_count / clean_count, candidate_terms)
    posteriors = {
        _parse_term(name): candidates[name]
        for name in _select_covering_terms(sample, list(candidates))
    }
    posteriors |= dict.fromkeys(known_terms, 1.0)
    base_lexicon = Lexicon.of(posteriors)
    initial_weights = {
        x: tuple(posteriors[x] * weight for weight in base_lexicon.weights[x])
        for x in posteriors
    }
    return _fit_weights(
        sample, Lexicon(initial_weights, _find_benign_words(sample, base_lexicon))
    )


def _term_names(word: str) -> list[str]:
    """Return the term names for a word: the word itself and its stems."""
    return [
        word,
        *(word[:size] + _STEM_MARKER for size in _STEM_LENGTHS if size <= len(word)),
    ]


def _parse_term(name: str) -> Term:
    return Term(name.removesuffix(_STEM_MARKER), name.endswith(_STEM_MARKER))


def _iter_word_lists(
    tokenizer: WordTokenizer, texts: pa.StringArray
) -> Iterator[list[str]]:
    words = tokenizer(texts)
    return (words.strings(start, end) for start, end in pairwise(words.offsets))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each term's total (``uses``) and ``toxic`` occurrence counts per slice of texts."""
    tokenizer = WordTokenizer()
    for batch in batches:
        for rows in text_slices(batch["text"], _COUNT_SLICE_BYTES):
            words, labels = (
                tokenizer(batch["text"][rows]),
                batch["label"][rows].to_numpy(),
            )
            encoded_words = pa.array(
                words.strings(0, len(words.starts)), pa.utf8()
            ).dictionary_encode()
            for names in _term_name_arrays(encoded_words.dictionary):
                term_ids = (
                    names.indices.fill_null(-1)
                    .to_numpy()[encoded_words.indices]
                    .astype(np.int64)
                )
                pair_keys = (term_ids * len(labels) + parent_indices(words.counts))[
                    term_ids >= 0
                ]
                pair_keys, counts = np.unique(pair_keys, return_counts=True)
                (term, row), uses = np.divmod(pair_keys, len(labels)), counts.clip(
                    max=_COVERAGE_HITS
                )
                totals = (
                    np.bincount(term, x).astype(np.int64)
                    for x in (uses, uses * labels[row])
                )
                yield pa.record_batch(
                    [names.dictionary, *totals], ["name", "uses", "toxic"]
                )
    release_freed_memory()


def _term_name_arrays(words: pa.StringArray) -> Iterator[pa.DictionaryArray]:
    """Vectorized ``_term_names``: yield the words, then an array per stem length.

    A stem is null where the word is too short.
    """
    yield words.dictionary_encode()
    for size in _STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words, 0, size), _STEM_MARKER, ""
        )
        yield pc.if_else(
            pc.utf8_length(words).to_numpy() >= size, stems, None
        ).dictionary_encode()


def _marker_log_odds(class_odds: float) -> Column:
    """Return the log odds that a term is a toxicity marker, given its per-class counts."""
    clean_log_ratio = math.log((1 + class_odds) / (1 + _MARKER_RATIO * class_odds))
    log_likelihood_ratio = F.sum("uses") * clean_log_ratio + F.sum("toxic") * math.log(
        _MARKER_RATIO
    )
    return math.log(_MARKER_PRIOR) + log_likelihood_ratio


def _candidates(sample: DataFrame, class_odds: float, limit: int) -> dict[str, float]:
    """Return the top markers and their posteriors, highest first, breaking ties by specificity."""
    top_terms = (
        sample.mapInArrow(_count_terms, "name string, uses long, toxic long")
        .groupBy("name")
        .agg(_marker_log_odds(class_odds).alias("evidence"))
        .filter(col("evidence") > math.log(_MIN_POSTERIOR))
        .orderBy(
            desc("evidence"),
            endswith("name", lit(_STEM_MARKER)),
            -length("name"),
            "name",
        )
        .limit(limit)
    )
    return {
        name: 1 / (1 + math.exp(-evidence)) for name, evidence in top_terms.collect()
    }


def _select_covering_terms(sample: DataFrame, candidates: list[str]) -> list[str]:
    """Select, in order, the candidates that match new words in at least two uncovered documents."""
    candidate_set = frozenset(candidates)

    def make_reader():
        tokenizer = WordTokenizer()

        def count_candidate_words(texts: pa.StringArray) -> pa.Array:
            counts = (
                Counter(words).items() for words in _iter_word_lists(tokenizer, texts)
            )
            matches = [
                [x for x in items if not candidate_set.isdisjoint(_term_names(x[0]))]
                for items in counts
            ]
            return pa.array(matches, pa.map_(pa.utf8(), pa.int64()))

        return count_candidate_words

    word_counts = sample.filter("label = 1").select(
        read_text(make_reader, "map<string, long>")
    )
    unmatched = [row[0] for row in word_counts.collect()]
    postings = defaultdict(list)
    for doc_index, words in enumerate(unmatched):
        for word in words:
            for name in candidate_set.intersection(_term_names(word)):
                postings[name].append((doc_index, word))
    hit_counts, selected = Counter(), []
    for name in candidates:
        new_matches = [
            (doc_index, word)
            for doc_index, word in postings[name]
            if word in unmatched[doc_index]
        ]
        if (
            len(
                {
                    doc_index
                    for doc_index, _ in new_matches
                    if hit_counts[doc_index] < _COVERAGE_HITS
                }
            )
            >= 2
        ):
            selected.append(name)
            for doc_index, word in new_matches:
                hit_counts[doc_index] += unmatched[doc_index].pop(word)
    return selected


def _find_benign_words(sample: DataFrame, lexicon: Lexicon) -> frozenset[str]:
    """Return words that match the lexicon but occur mostly in clean documents.

    Words seen only once are excluded. They act as a proxy for unseen benign words, lowering the
    weight of the matched term at that edit distance.
    """

    def make_reader():
        tokenizer = WordTokenizer()
        matcher = Matcher(lexicon)

        def find_matching_words(texts: pa.StringArray) -> pa.Array:
            words_by_row = [set() for _ in texts]
            for hit in matcher(tokenizer(texts)):
                words_by_row[hit.row].add(hit.word)
            return pa.array(map(list, words_by_row), pa.list_(pa.utf8()))

        return find_matching_words

    matched = sample.select(
        "label", explode(read_text(make_reader, "array<string>")).alias("word")
    )
    margins = matched.groupBy("word").agg(
        F.sum(1 - 2 * col("label")).alias("more_clean")
    )
    return frozenset(row.word for row in margins.filter("more_clean > 1").collect())


def _fit_weights(sample: DataFrame, initial_lexicon: Lexicon) -> Lexicon:
    """Fit weights by coordinate descent on the hits in each document's highest-scoring passage."""
    passage_hits = F.filter("hits", lambda hit: hit["worst"]).alias("hits")
    rows = (
        score_toxicity(sample, initial_lexicon).select("label", passage_hits).collect()
    )
    context_sums = defaultdict(Counter)
    for doc_index, row in enumerate(rows):
        for hit in row.hits:
            context_sums[hit.term, hit.edits][doc_index] += hit.context
    features = {
        x: (list(by_doc), np.array([*by_doc.values()]))
        for x, by_doc in sorted(context_sums.items())
    }
    priors = list(initial_lexicon.weights.values())
    signs = np.array([1 - 2 * row.label for row in rows])
    weight_grid = np.arange(0, 1.5 * HIGH_CONFIDENCE_WEIGHT, _WEIGHT_STEP)
    log_odds = np.full(len(rows), -MIDPOINT_EVIDENCE)
    weights = {}
    previous_weights = None
    for (term, edits), (doc_indices, values) in features.items():
        weights[term, edits] = priors[term][edits]
        log_odds[doc_indices] += weights[term, edits] * values
    while weights != previous_weights:
        previous_weights = dict(weights)
        for (term, edits), (doc_indices, values) in features.items():
            grid_log_odds = log_odds[doc_indices] + np.outer(
                weight_grid - weights[term, edits], values
            )
            penalty = (weight_grid - priors[term][edits]) ** 2 / (2 * _WEIGHT_VARIANCE)
            best = (
                np.logaddexp(0, signs[doc_indices] * grid_log_odds).sum(axis=1)
                + penalty
            ).argmin()
            weights[term, edits], log_odds[doc_indices] = (
                float(weight_grid[best]),
                grid_log_odds[best],
            )
    fitted = (
        tuple(weights.get((i, n), x) for n, x in enumerate(row))
        for i, row in enumerate(priors)
    )
    return Lexicon(
        dict(zip(initial_lexicon.weights, fitted, strict=True)),
        initial_lexicon.harmless,
    )
