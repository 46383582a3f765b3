"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import re
import struct
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length, posexplode
from tokenizers import Tokenizer

from cinderband.errors import SettingError
from cinderband.llm.arrays import list_array
from cinderband.llm.tables import tokenizer_file
from cinderband.llm.text import read_text

DEFAULT_TOKENIZER = "word_bpe_49k.json"
ID_BYTES = 4

_SLICE_BYTES = 1 << 22
_MAX_CACHED_WORDS = 800_000

# A plain word consists of Latin, Greek or Cyrillic letters, with optional trailing punctuation.
_PLAIN_CODE_POINTS = range(0x500)
_TRAILING_PUNCTUATION = r'[!"#$%&()*+,\-./:;?]*'

_PROBE_TEXT = "It's  42 Words,\tNaïvely\r\nspaced . Straße!? Слово"


def token_pieces(
    docs: DataFrame, capacity: int, tokenizer: str | None = None, end_id: int = 1
) -> DataFrame:
    """Return ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` for each document piece.

    Each document is encoded as its token ids followed by ``end_id``, so null or empty text yields
    only that id. Documents longer than ``capacity`` are split into full pieces and a remainder.
    ``ids`` holds packed little-endian uint32 values. Every row is tokenized, including duplicates
    and rows with a null id.

    ``tokenizer`` is the path to a JSON file read on the driver. The tokenizer must discard
    whitespace and encode words and punctuation independently, because tasks cache ids per word.

    Texts are never truncated, other columns are ignored, and empty input produces empty output.
    """
    tokenizer_json = Path(tokenizer or tokenizer_file(DEFAULT_TOKENIZER)).read_text(
        encoding="utf-8"
    )
    _require_per_word_encoding(Tokenizer.from_str(tokenizer_json))
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    pieces = read_text(
        lambda: _PieceEncoder(
            Tokenizer.from_str(tokenizer_broadcast.value), capacity, end_id
        ),
        "array<binary>",
        _SLICE_BYTES,
    )
    return docs.select("doc_id", posexplode(pieces).alias("piece", "ids")).select(
        "doc_id",
        "piece",
        (col("piece").cast("long") * capacity).alias("start"),
        (octet_length("ids") / ID_BYTES).cast("long").alias("length"),
        "ids",
    )


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _encode(tokenizer: Tokenizer, text: str) -> bytes:
    return _pack_ids(tokenizer.encode(text, add_special_tokens=False).ids)


def _require_per_word_encoding(tokenizer: Tokenizer) -> None:
    has_preprocessors = (
        tokenizer.normalizer is not None and tokenizer.pre_tokenizer is not None
    )
    per_word_ids = has_preprocessors and b"".join(
        map(_WordTokenCache(tokenizer).__getitem__, _PROBE_TEXT.split())
    )
    if per_word_ids != _encode(tokenizer, _PROBE_TEXT):
        raise SettingError(
            "the tokenizer must drop white space and encode each word on its own"
        )


class _WordTokenCache(dict[str, bytes]):
    """Lazily populated cache of packed token ids, keyed by word.

    Normalization and pre-tokenization dominate tokenizer run time. Plain words skip both by using
    precomputed per-letter translation tables and calling the model directly. Variants that differ
    only in case or trailing punctuation reuse the same result.
    """

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        self._normal, self._spelling = {}, {}
        for letter in filter(str.isalpha, map(chr, _PLAIN_CODE_POINTS)):
            normalized = tokenizer.normalizer.normalize_str(letter)
            if len(normalized) == 1 and normalized.isalpha():
                self._normal[ord(letter)] = normalized
                self._spelling[ord(normalized)] = (
                    tokenizer.pre_tokenizer.pre_tokenize_str(normalized)[0][0]
                )
        self._plain = re.compile(
            f"([{''.join(map(chr, self._normal))}]++)({_TRAILING_PUNCTUATION})"
        )

    def __missing__(self, word: str) -> bytes:
        if not (plain_match := self._plain.fullmatch(word)):
            ids = _encode(self._tokenizer, word)
        elif word != (normalized := plain_match[1].translate(self._normal)):
            ids = self[normalized] + self[plain_match[2]]
        else:
            ids = _pack_ids(
                [
                    token.id
                    for token in self._model.tokenize(word.translate(self._spelling))
                ]
            )
        self[word] = ids
        return ids


class _PieceEncoder:
    """Encodes texts into pieces word by word, using a size-limited word cache."""

    def __init__(self, tokenizer: Tokenizer, capacity: int, end_id: int):
        self._known = _WordTokenCache(tokenizer)
        self._piece_bytes = capacity * ID_BYTES
        self._end = _pack_ids([end_id])

    def __call__(self, texts: pa.StringArray) -> pa.ListArray:
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        word_ids = self._look_up(words.dictionary.to_pylist()).take(words.indices)
        encoded = pc.binary_join(
            list_array(word_lists.value_lengths().to_numpy(), word_ids), b""
        )
        pieces = [self._cut(ids + self._end) for ids in encoded.to_pylist()]
        return pa.array(pieces, pa.list_(pa.binary()))

    def _cut(self, ids: bytes) -> list[bytes]:
        return [
            ids[i : i + self._piece_bytes]
            for i in range(0, len(ids), self._piece_bytes)
        ]

    def _look_up(self, words: list[str]) -> pa.BinaryArray:
        if len(self._known) > _MAX_CACHED_WORDS:
            self._known.clear()
        return pa.array(list(map(self._known.__getitem__, words)), pa.binary())
