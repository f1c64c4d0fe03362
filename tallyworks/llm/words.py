"""Vectorized tokenization and shingling for batches of texts."""

from functools import cached_property

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from tallyworks.llm.batches import (
    binary_array,
    flatten_bytes,
    lengths_to_offsets,
    expand_ranges,
)

WHITESPACE = b" \t\n\x0b\x0c\r"

_SPACE = ord(" ")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
_SHORT_WORD_BYTES = 64


def _build_translation_table(separators: bytes, fold_case: bool) -> bytes:
    """Build a byte table that maps separators to spaces and optionally lowercases A-Z."""
    table = bytes.maketrans(separators, b" " * len(separators))
    return table.lower() if fold_case else table


_NOT_ALPHANUMERIC = bytes(value for value in range(128) if not chr(value).isalnum())

WHITESPACE_TABLE = _build_translation_table(WHITESPACE, fold_case=False)
WHITESPACE_LOWER_TABLE = _build_translation_table(WHITESPACE, fold_case=True)
ALPHANUMERIC_LOWER_TABLE = _build_translation_table(_NOT_ALPHANUMERIC, fold_case=True)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit values using the SplitMix64 finalizer."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _hash_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash byte ranges in vectorized 8-byte steps. Rare long ranges are hashed individually."""
    padded = data.tobytes() + bytes(8)
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=1)

    def read_chunks(indices: np.ndarray | slice, offset: int) -> np.ndarray:
        return uint64_view[starts[indices] + offset] & _LOW_BYTE_MASKS.take(
            lengths[indices] - offset, mode="clip"
        )

    hashes = mix64(
        lengths.astype(np.uint64) * _HASH_MULTIPLIER ^ read_chunks(slice(None), 0)
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _SHORT_WORD_BYTES, 8):
        hashes[pending] = mix64(hashes[pending] ^ read_chunks(pending, offset))
        pending = pending[lengths[pending] > offset + 8]
    bounds = zip(
        starts[pending].tolist(), (starts[pending] + lengths[pending]).tolist()
    )
    hashes[pending] = np.fromiter(
        (xxh3_64_intdigest(padded[start:end]) for start, end in bounds), np.uint64
    )
    return hashes


class WordBatch:
    """The words of a batch of texts, stored as one flat sequence. A null text has no words.

    The words of text ``i`` span ``offsets[i]:offsets[i + 1]``. Separators are ASCII, so tokenizing
    the UTF-8 bytes never splits a multibyte character.
    """

    def __init__(self, texts: pa.Array, rule: bytes) -> None:
        data, text_offsets = flatten_bytes(texts)
        self._data = np.frombuffer(data.tobytes().translate(rule), np.uint8)
        self._inside = self._data != _SPACE
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = self._inside[:-1] & self._inside[1:]
        continues_word[text_offsets] = False
        self._starts = np.flatnonzero(self._inside & ~continues_word[:-1])
        self._lengths = (
            np.flatnonzero(self._inside & ~continues_word[1:]) + 1 - self._starts
        )
        self.offsets = np.searchsorted(self._starts, text_offsets)
        self.counts = np.diff(self.offsets)

    @cached_property
    def values(self) -> pa.Array:
        """The bytes of each word."""
        return binary_array(self._data[self._inside], lengths_to_offsets(self._lengths))

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        return self.values.dictionary_encode()

    @property
    def distinct(self) -> pa.Array:
        """The bytes of each distinct word."""
        return self._encoded.dictionary

    @property
    def ids(self) -> np.ndarray:
        """The index of each word in ``distinct``."""
        return self._encoded.indices.to_numpy()

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, stable across batches."""
        return _hash_ranges(self._data, self._starts, self._lengths)

    def window_starts(self, width: int | np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return start indices of each text's ``width``-word windows, and per-text offsets."""
        counts = np.where(self.counts > 0, np.maximum(self.counts - width + 1, 0), 0)
        return expand_ranges(self.offsets[:-1], counts), lengths_to_offsets(counts)

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all ``width``-word shingles in order, and per-text offsets.

        A text with at least one but fewer than ``width`` words yields one shingle of all its words.
        """
        widths = np.minimum(self.counts, width)
        starts, offsets = self.window_starts(widths)
        shingle_hashes = np.empty(len(starts), np.uint64)
        ngram_hashes = self.hashes
        for length in range(1, width):
            short_indices = offsets[:-1][widths == length]
            shingle_hashes[short_indices] = ngram_hashes[starts[short_indices]]
            ngram_hashes = ngram_hashes[:-1] * _HASH_MULTIPLIER + self.hashes[length:]
        is_full_width = np.repeat(widths == width, np.diff(offsets))
        shingle_hashes[is_full_width] = ngram_hashes[starts[is_full_width]]
        return mix64(shingle_hashes), offsets
