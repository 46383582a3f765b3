"""Reading whole texts inside tasks, many at a time, as arrays of characters and words."""

import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from cinderband.llm.arrays import (
    mix64,
    lengths_to_offsets,
    concat_ranges,
    slice_by_weight,
)
from cinderband.llm.memory import release_freed_memory
from cinderband.operators.relational import with_fields

TextReader = Callable[[pa.StringArray], pa.Array]

# Texts are read in slices of about this size, so that working arrays stay small. Each row also
# counts as _ROW_BYTES, which bounds the rows of a slice. A text is never cut.
MAX_SLICE_BYTES = 1 << 18
_ROW_BYTES = 64

_NUM_CODE_POINTS = 0x110000


def sanitized_text() -> Column:
    """The ``text`` column as readers get it: never null, and with broken UTF-8 replaced."""
    return make_valid_utf8(coalesce("text", lit("")))


def text_slices(texts: pa.Array, limit: int = MAX_SLICE_BYTES) -> list[slice]:
    """Cut a batch of texts into slices of about ``limit`` bytes."""
    return slice_by_weight(pc.binary_length(texts).to_numpy() + _ROW_BYTES, limit)


def read_text(
    make_reader: Callable[[], TextReader],
    returns: str,
    slice_bytes: int = MAX_SLICE_BYTES,
) -> Column:
    """A column computed from ``text``, by a reader that is made once per task."""

    def read_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Freeing one large block makes glibc keep later arrays' pages instead of refaulting them.
        np.empty(30 << 20, np.uint8)
        reader = make_reader()
        for texts in batches:
            for rows in text_slices(texts, slice_bytes):
                yield reader(texts[rows])
        reader = texts = None
        release_freed_memory()

    return arrow_udf(read_texts, returns)(sanitized_text())


def with_struct_fields(docs: DataFrame, results: Column) -> DataFrame:
    """Add the fields of a costly struct as columns, in place of any columns of those names."""
    names = docs.select(results).schema[0].dataType.names
    return with_fields(docs.drop(*names), results)


def code_points(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """The characters of all texts, each text followed by a line feed, and the texts' offsets."""
    strings = texts.to_pylist()
    joined = "\n".join([*strings, ""]).encode("utf-32-le")
    return np.frombuffer(joined, np.int32), lengths_to_offsets(
        [len(text) + 1 for text in strings]
    )


class CharacterMap:
    """Applies a rule to arrays of code points, asking it only once about each character."""

    def __init__(self, rule: Callable[[str], int]):
        self._rule = rule
        self._known = np.full(_NUM_CODE_POINTS, -1, np.int32)

    def __call__(self, codes: np.ndarray) -> np.ndarray:
        mapped = self._known.take(codes)
        if mapped.min(initial=0) >= 0:
            return mapped
        for code in np.unique(codes[mapped < 0]).tolist():
            self._known[code] = self._rule(chr(code))
        return self._known.take(codes)


def lower_alphanumeric(character: str) -> int:
    """A rule for ``Words``: letters, their marks and digits in lower case; the rest divides."""
    return (
        ord(character.lower()[0]) if unicodedata.category(character)[0] in "LMN" else 0
    )


@dataclass(frozen=True)
class Words:
    """The words of several texts, as places in their ``codes``.

    Text ``i`` starts at ``text_offsets[i]`` and has the words ``offsets[i]:offsets[i + 1]``.
    """

    codes: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray
    text_offsets: np.ndarray

    @classmethod
    def split(cls, codes: np.ndarray, text_offsets: np.ndarray) -> Self:
        """Words are the runs of characters other than 0."""
        edges = np.flatnonzero(np.diff(codes != 0, prepend=False, append=False))
        starts, ends = edges[::2].copy(), edges[1::2]
        offsets = np.searchsorted(starts, text_offsets)
        return cls(codes, starts, ends - starts, offsets, text_offsets)

    @classmethod
    def of(cls, texts: pa.StringArray, fold: CharacterMap) -> Self:
        """``fold`` normalises each character, and gives 0 for those that divide words."""
        codes, text_offsets = code_points(texts)
        return cls.split(fold(codes), text_offsets)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def text_of(self, words: np.ndarray) -> np.ndarray:
        """The text that holds each of these words."""
        return np.searchsorted(self.offsets, words, side="right") - 1

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        placed = (concat_ranges(0, self.lengths) << 32) | self.codes[self.codes != 0]
        return np.add.reduceat(mix64(placed), lengths_to_offsets(self.lengths)[:-1])

    def strings(self, start: int, end: int) -> list[str]:
        """The words ``start:end``, spelled out."""
        if start >= end:
            return []
        codes = self.codes[
            self.starts[start] : self.starts[end - 1] + self.lengths[end - 1]
        ]
        return list(filter(None, codes.tobytes().decode("utf-32-le").split("\0")))


def ngram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` elements that start at each place."""
    count = max(0, len(hashes) - size + 1)
    combined = hashes[:count]
    for place in range(1, size):
        combined = mix64(combined) + hashes[place : place + count]
    return combined
