"""Lexicon-based toxicity scoring with fuzzy matching and quotation handling.

Each word is run through an edit automaton over the lexicon's trie. A hit's evidence is the term's
weight at that edit distance multiplied by a context score, which is high for direct attacks and low
for quotations, reported speech and negations. Evidence is summed within a passage, so ambiguous
terms matter only alongside other hits. A text takes its maximum passage score, so long texts
neither dilute abuse nor accumulate weak evidence. Scoring requires no shuffle.
"""

import math
import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from cinderband.llm.edit_automaton import EditAutomaton, Term
from cinderband.llm.text import (
    CharacterMap,
    Words,
    code_points,
    lower_alphanumeric,
    read_text,
    with_struct_fields,
)

TOXICITY_THRESHOLD = 0.3

# A passage scores 0.5 at MIDPOINT_EVIDENCE. Each extra unit of evidence adds 1 to the log odds.
MIDPOINT_EVIDENCE = 9.0
HIGH_CONFIDENCE_WEIGHT = 10.0

# Digits substituted for letters, and symbols that mask a single letter inside a word.
_LEETSPEAK_TABLE = str.maketrans("013457", "oieast")
_MASK_CHARACTERS = "*@$!#"

# Quoted spans: text between quotation marks on a single line, or a block quote line.
_QUOTATION = re.compile(
    r'"[^"\n]{1,500}"|“[^”\n]{1,500}”|„[^“\n]{1,500}“|«[^»\n]{1,500}»|^>.*',
    re.MULTILINE,
)

_HIT_SCHEMA = "struct<start: int, end: int, term: int, edits: int, context: double, worst: boolean>"
_HIT_ARROW_TYPE = pa.struct(
    dict.fromkeys(["start", "end", "term", "edits"], pa.int32())
    | {"context": pa.float64(), "worst": pa.bool_()}
)


@dataclass(frozen=True)
class Lexicon:
    """Term weights per edit distance, plus an allowlist of similar but benign words."""

    weights: Mapping[Term, tuple[float, ...]]
    harmless: frozenset[str] = frozenset()

    @classmethod
    def of(cls, terms: Iterable[Term]) -> Self:
        """Build a lexicon of high-confidence terms, which must be lowercase.

        One occurrence in a neutral context marks a text as toxic, even if misspelled.
        """
        return cls(
            {
                x: tuple(HIGH_CONFIDENCE_WEIGHT - n / 2 for n in range(x.max_edits + 1))
                for x in terms
            }
        )


@dataclass(frozen=True)
class ContextConfig:
    """Evidence multipliers for context cues within ``cue_words`` words on either side of a hit.

    Cues cover English, German, French and Spanish. Evidence is summed over a sliding window of
    ``passage_words`` words.
    """

    cue_words: int = 5
    passage_words: int = 200
    quoted: float = 0.1
    addressed: float = 2.0
    reported: float = 0.5
    denied: float = 0.2
    addressing: frozenset[str] = frozenset(
        "you your yourself dich dein tu vous tú eres".split()
    )
    reporting: frozenset[str] = frozenset(
        "said says wrote called word term slur sagte nannte wort dit mot dijo palabra".split()
    )
    denying: frozenset[str] = frozenset("not never kein keine jamais nunca".split())

    def score(self, before: list[str], after: list[str], is_quoted: bool) -> float:
        """Return the evidence multiplier for a hit's context, or 1 if no cue applies."""
        if is_quoted:
            return self.quoted
        if not self.denying.isdisjoint(before[-2:]):
            return self.denied
        reported_factor = 1.0 if self.reporting.isdisjoint(before) else self.reported
        return reported_factor * (
            1.0 if self.addressing.isdisjoint(before + after) else self.addressed
        )


def score_toxicity(
    docs: DataFrame, lexicon: Lexicon, context: ContextConfig = ContextConfig()
) -> DataFrame:
    """Add a toxicity ``score`` between 0 and 1 and the ``hits`` it is based on.

    Each hit has its character offsets, lexicon index (``term``), edit distance (``edits``),
    ``context`` score, and a ``worst`` flag set if it is in the highest-scoring passage (the first,
    on ties). Scoring depends only on the text, so duplicates and rows with a null id are scored
    normally. Null texts, empty texts and texts without hits score 0.

    Texts are never truncated, and empty input produces empty output. Other columns pass through,
    but existing ``score`` and ``hits`` columns are overwritten.
    """
    results = read_text(
        lambda: _Scorer(lexicon, context), f"score double, hits array<{_HIT_SCHEMA}>"
    )
    return with_struct_fields(docs, results)


def drop_toxic(
    docs: DataFrame, lexicon: Lexicon, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    scored = score_toxicity(docs.select(struct("*").alias("row"), "text"), lexicon)
    return scored.filter(col("score") < threshold).select("row.*")


class WordTokenizer:
    """Splits texts into lowercase words, normalizing leetspeak and mask characters."""

    def __init__(self):
        self._fold = CharacterMap(self._folded)

    def __call__(self, texts: pa.StringArray) -> Words:
        codes, offsets = code_points(texts)
        codes = self._fold(codes)
        mask_indices = np.flatnonzero(codes == ord(_MASK_CHARACTERS[0]))
        codes[mask_indices] = 0
        codes[
            mask_indices[
                (codes[mask_indices - 1] != 0) & (codes[mask_indices + 1] != 0)
            ]
        ] = ord(_MASK_CHARACTERS[0])
        return Words.split(codes, offsets)

    @staticmethod
    def _folded(character: str) -> int:
        if character in _MASK_CHARACTERS:
            return ord(_MASK_CHARACTERS[0])
        return lower_alphanumeric(character.translate(_LEETSPEAK_TABLE))


class Match(NamedTuple):
    """A word within a term's maximum edit distance. ``row``, ``place`` and ``term`` are indices."""

    row: int
    place: int
    word: str
    term: int
    edits: int


class Matcher:
    """Finds words that fuzzy-match a lexicon term, skipping allowlisted words."""

    def __init__(self, lexicon: Lexicon):
        self._harmless = lexicon.harmless
        self._automaton = EditAutomaton(list(lexicon.weights))

    def __call__(self, words: Words) -> Iterator[Match]:
        positions, terms, distances = self._automaton.match(words)
        matches = np.column_stack(
            [words.text_of(positions), positions, terms, distances]
        )
        for row, position, term, edits in matches.tolist():
            [word] = words.strings(position, position + 1)
            if word not in self._harmless:
                yield Match(row, position, word, term, edits)


class _Scorer:
    def __init__(self, lexicon: Lexicon, context: ContextConfig):
        self._weights = list(lexicon.weights.values())
        self._context = context
        self._read = WordTokenizer()
        self._match = Matcher(lexicon)

    def __call__(self, texts: pa.StringArray) -> pa.StructArray:
        words = self._read(texts)
        results = [(0.0, [])] * len(texts)
        for row, matches in groupby(self._match(words), lambda match: match.row):
            results[row] = self._judge(texts[row].as_py(), words, list(matches))
        return pa.array(
            results,
            pa.struct({"score": pa.float64(), "hits": pa.list_(_HIT_ARROW_TYPE)}),
        )

    def _judge(
        self, text: str, words: Words, matches: list[Match]
    ) -> tuple[float, list[tuple]]:
        row = matches[0].row
        cue_radius = self._context.cue_words
        row_start, row_end = words.offsets[row : row + 2]
        quote_boundaries = [
            offset for quote in _QUOTATION.finditer(text) for offset in quote.span()
        ]
        hits, prefix_sums = [], [0.0]
        for _, position, word, term, edits in matches:
            start = int(words.starts[position] - words.text_offsets[row])
            context_score = self._context.score(
                words.strings(max(row_start, position - cue_radius), position),
                words.strings(position + 1, min(row_end, position + 1 + cue_radius)),
                is_quoted=bisect_right(quote_boundaries, start) % 2 == 1,
            )
            hits.append((start, start + len(word), term, edits, context_score))
            prefix_sums.append(
                prefix_sums[-1] + self._weights[term][edits] * context_score
            )
        positions = np.array([match.place for match in matches])
        passage_ends = np.searchsorted(
            positions, positions + self._context.passage_words
        )
        evidence = np.take(prefix_sums, passage_ends) - prefix_sums[:-1]
        top_passage = range(evidence.argmax(), passage_ends[evidence.argmax()])
        score = 1 / (1 + math.exp(MIDPOINT_EVIDENCE - evidence.max()))
        return score, [(*hit, index in top_passage) for index, hit in enumerate(hits)]
