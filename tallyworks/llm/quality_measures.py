"""Lazily computed text metrics used by the quality rules."""

from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa

from tallyworks.llm.batches import (
    flatten_bytes,
    offsets_to_parent_indices,
    sum_segments,
)
from tallyworks.llm.words import WHITESPACE_TABLE, WHITESPACE, WordBatch

REPEAT_WINDOW = 5

_SYMBOLS = b"#*$%&|<>"
_UPPERCASE_BYTES = bytes(range(ord("A"), ord("Z") + 1))
# UTF-8 encodes a non-ASCII character as one lead byte followed by continuation bytes.
_UTF8_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_UTF8_LEAD_BYTES = bytes(range(0xC0, 0x100))
_LETTERS = _UPPERCASE_BYTES + _UPPERCASE_BYTES.lower() + _UTF8_LEAD_BYTES


def _count_bytes(values: pa.Array, byte_set: bytes) -> np.ndarray:
    data, offsets = flatten_bytes(values)
    mask = data.tobytes().translate(bytes(value in byte_set for value in range(256)))
    return sum_segments(np.frombuffer(mask, np.uint8), offsets)


class Measures:
    """Metrics for a batch of complete texts, as arrays with one count per text (0 for nulls).

    Words are runs of characters other than ASCII whitespace. Letters are A-Z, a-z and all
    non-ASCII characters.
    """

    def __init__(self, texts: pa.Array) -> None:
        self.texts = texts

    def only(self, mask: np.ndarray) -> "Measures":
        """Return the subset selected by ``mask``, reusing any cached counts."""
        subset = Measures(self.texts.filter(mask))
        for name, cached in vars(self).items():
            if isinstance(cached, np.ndarray):
                setattr(subset, name, cached[mask])
        return subset

    @cached_property
    def _words(self) -> WordBatch:
        return WordBatch(self.texts, WHITESPACE_TABLE)

    @cached_property
    def n_words(self) -> np.ndarray:
        """Number of words."""
        return self._words.counts

    @cached_property
    def word_chars(self) -> np.ndarray:
        """Number of code points in words."""
        byte_lengths = np.diff(flatten_bytes(self.texts)[1])
        return byte_lengths - _count_bytes(
            self.texts, WHITESPACE + _UTF8_CONTINUATION_BYTES
        )

    @cached_property
    def n_symbols(self) -> np.ndarray:
        """Number of symbol characters (``#*$%&|<>``)."""
        return _count_bytes(self.texts, _SYMBOLS)

    @cached_property
    def n_letters(self) -> np.ndarray:
        """Number of letters."""
        return _count_bytes(self.texts, _LETTERS)

    @cached_property
    def n_capitals(self) -> np.ndarray:
        """Number of uppercase ASCII letters."""
        return _count_bytes(self.texts, _UPPERCASE_BYTES)

    @cached_property
    def n_lettered_words(self) -> np.ndarray:
        """Number of words with at least one letter."""
        return sum_segments(
            _count_bytes(self._words.values, _LETTERS) > 0, self._words.offsets
        )

    @cached_property
    def n_lines(self) -> np.ndarray:
        """Number of non-blank lines, splitting on line feeds."""
        return np.array([len(lines) for lines in self._lines], np.int64)

    @cached_property
    def n_dup_lines(self) -> np.ndarray:
        """Number of non-blank lines that duplicate an earlier line."""
        return self.n_lines - np.array(
            [len(set(lines)) for lines in self._lines], np.int64
        )

    @cached_property
    def _lines(self) -> list[list[bytes]]:
        texts = self.texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        return [list(filter(bytes.strip, text.split(b"\n"))) for text in texts]

    @cached_property
    def n_repeat_words(self) -> np.ndarray:
        """Number of words covered by 5-grams repeated within a text, including first occurrences.

        N-grams are grouped by prefix, one word at a time, and pruned once their prefix is unique.
        """
        words = self._words
        starts, offsets = words.window_starts(REPEAT_WINDOW)
        group_ids = offsets_to_parent_indices(offsets)
        for step in range(REPEAT_WINDOW):
            group_ids, _ = pd.factorize(
                group_ids * len(words.distinct) + words.ids[starts + step]
            )
            is_repeated = np.bincount(group_ids)[group_ids] > 1
            starts = starts[is_repeated]
            group_ids = group_ids[is_repeated]
        covered = np.zeros(words.offsets[-1], bool)
        for step in range(REPEAT_WINDOW):
            covered[starts + step] = True
        return sum_segments(covered, words.offsets)
