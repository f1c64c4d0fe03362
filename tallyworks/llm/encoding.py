"""Encode batches of texts as token ids with the ``tokenizers`` library.

Byte-level BPE never merges across pre-token boundaries. Texts are therefore split at guaranteed
pre-token boundaries, and the library encodes each distinct segment only once.
"""

import json
import os
from collections.abc import Callable, Sequence
from functools import lru_cache
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tallyworks.llm.batches import binary_array, flatten_bytes, lengths_to_offsets
from tallyworks.llm.segment_memo import SegmentCache

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Characters of context needed on each side of a character to decide whether to split before it.
SPLIT_CONTEXT = 1

_BOUNDARY_PUNCTUATION = b"\n!,.:;?"
# UTF-8 lead bytes of all non-ASCII whitespace characters.
_WHITESPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
_SEGMENTS_PER_CALL = 256
# A single pre-token in every Unicode version: an optional space, then Latin or Cyrillic letters.
_PLAIN_WORD_PATTERN = (
    "^ ?[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u017f\u0410-\u044f]+$"
)
# Byte-level models map printable bytes to themselves and the rest to code points starting at 256.
_BYTE_CHARACTERS = np.arange(256, dtype="<u2")
_BYTE_CHARACTERS[[*range(0x21), *range(0x7F, 0xA1), 0xAD]] = range(256, 324)


def _build_byte_lookup(predicate: Callable[[int], bool]) -> bytes:
    return bytes(predicate(value) for value in range(256))


_IS_LETTER = _build_byte_lookup(lambda value: bytes([value]).isalpha())
_IS_BOUNDARY_PUNCTUATION = _build_byte_lookup(
    lambda value: value in _BOUNDARY_PUNCTUATION
)
_IS_VISIBLE = _build_byte_lookup(
    lambda value: value > ord(" ") and value not in _WHITESPACE_LEAD_BYTES
)


class Segments(NamedTuple):
    """Texts split at pre-token boundaries; ``offsets`` delimits the segments of each text."""

    texts: pa.Array
    ids: pa.Array
    offsets: np.ndarray


def _supports_segmentation(definition: dict) -> bool:
    """Return whether this is plain byte-level BPE with no added token that could span a split."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    return (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(map(definition["model"].get, ("dropout", "end_of_word_suffix")))
        and not definition["model"].get("continuing_subword_prefix")
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or set(token["content"].encode()) & set(b" " + _BOUNDARY_PUNCTUATION)
            for token in definition["added_tokens"]
        )
    )


def _scatter_arrays(
    indices: Sequence[np.ndarray], arrays: Sequence[pa.Array]
) -> pa.Array:
    """Merge arrays into one, placing each value at its given output index."""
    return pa.concat_arrays(arrays).take(
        np.argsort(np.concatenate(indices), kind="stable")
    )


class Encoder:
    """Batch encoder that produces the ids of ``Tokenizer.encode(text, add_special_tokens=False)``.

    A null text has no ids. Unless the tokenizer is plain byte-level BPE, each text is one segment.
    """

    def __init__(self, definition: str) -> None:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cuts_texts = _supports_segmentation(json.loads(definition))
        self._model_only = Tokenizer(self._tokenizer.model)
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        # A purely alphabetic added token could match inside a word.
        has_alphabetic_token = any(
            token.content.isalpha() for token in added_tokens.values()
        )
        self._knows_words = self._cuts_texts and not has_alphabetic_token
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        for token_id, token in added_tokens.items():
            self._token_bytes[token_id] = len(token.content.encode())
        self.id_type = np.dtype("<u2" if len(self._token_bytes) <= 2**16 else "<u4")
        self._memo = SegmentCache(self.id_type)

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Find splits before a word's leading space and between a letter and boundary punctuation."""
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._cuts_texts and len(data):
            raw_bytes = data.tobytes()
            is_letter, is_punctuation, is_visible = (
                np.frombuffer(raw_bytes.translate(lookup_table), bool)
                for lookup_table in (_IS_LETTER, _IS_BOUNDARY_PUNCTUATION, _IS_VISIBLE)
            )
            is_boundary[:-2] = (data[:-1] == ord(" ")) & is_visible[1:]
            is_boundary[1:-1] |= is_letter[:-1] & is_punctuation[1:]
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _encode_each(
        self, tokenizer: Tokenizer, texts: list[str], offsets: np.ndarray
    ) -> pa.Array:
        ids: list[int] = []
        encode = tokenizer.encode_batch_fast
        for start in range(0, len(texts), _SEGMENTS_PER_CALL):
            batch = texts[start : start + _SEGMENTS_PER_CALL]
            ids += encode([batch], is_pretokenized=True, add_special_tokens=False)[
                0
            ].ids
        flat_ids = np.array(ids, self.id_type)
        # Tokens cover the input byte for byte, so their lengths show where each segment's ids end.
        return binary_array(
            flat_ids,
            np.searchsorted(lengths_to_offsets(self._token_bytes[flat_ids]), offsets),
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode single pre-tokens directly with the model, since they need no pre-tokenization."""
        data, offsets = flatten_bytes(words)
        byte_level_text = _BYTE_CHARACTERS[data].tobytes().decode("utf-16-le")
        texts = [
            byte_level_text[start:end] for start, end in pairwise(offsets.tolist())
        ]
        return self._encode_each(self._model_only, texts, offsets)

    def _encode_any(self, segments: pa.Array) -> pa.Array:
        texts = segments.to_numpy(zero_copy_only=False).tolist()
        if self._cuts_texts:
            return self._encode_each(self._tokenizer, texts, flatten_bytes(segments)[1])
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        packed_ids = [
            np.array(encoding.ids, self.id_type).tobytes() for encoding in encodings
        ]
        return pa.array(packed_ids, pa.large_binary())

    def _encode_new(self, segments: pa.Array) -> pa.Array:
        segments = segments.cast(pa.large_string())
        if not self._knows_words:
            return self._encode_any(segments)
        word_indices = np.flatnonzero(
            pc.match_substring_regex(segments, _PLAIN_WORD_PATTERN)
        )
        other_indices = np.delete(np.arange(len(segments)), word_indices)
        ids = self._encode_words(segments.take(word_indices)), self._encode_any(
            segments.take(other_indices)
        )
        return _scatter_arrays((word_indices, other_indices), ids)

    def _encode_distinct(self, segments: pa.Array) -> pa.Array:
        hit_indices, cached_ids = self._memo.find(segments)
        miss_indices = np.delete(np.arange(len(segments)), hit_indices)
        new_segments = segments.take(miss_indices)
        new_ids = self._encode_new(new_segments)
        self._memo.offer(new_segments, new_ids)
        return _scatter_arrays((hit_indices, miss_indices), (cached_ids, new_ids))

    def segments(self, texts: pa.Array) -> Segments:
        """Split texts into independently encodable segments, each with its packed token ids."""
        data, text_offsets = flatten_bytes(texts)
        boundaries = self._cuts(data, text_offsets)
        segment_texts = binary_array(data, boundaries)
        dict_encoded = segment_texts.dictionary_encode()
        ids = self._encode_distinct(dict_encoded.dictionary).take(dict_encoded.indices)
        return Segments(segment_texts, ids, np.searchsorted(boundaries, text_offsets))

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated ids, with ``end_id`` after each text, and the text offsets."""
        segments = self.segments(texts)
        data, byte_offsets = flatten_bytes(segments.ids)
        offsets = byte_offsets[segments.offsets] // self.id_type.itemsize
        ids = np.insert(data.view(self.id_type), offsets[1:], end_id)
        return ids, offsets + np.arange(len(offsets))


@lru_cache(maxsize=1)
def _get_worker_encoder(definition: str) -> Encoder:
    return Encoder(definition)


def broadcast_encoder(
    spark: SparkSession, tokenizer_path: str | None = None
) -> Callable[[], Encoder]:
    """Broadcast a tokenizer file and return a function that tasks call to get their encoder.

    The path defaults to ``byte_bpe_50k.json`` in the directory given by ``TOKENIZER_DIR``.
    """
    if tokenizer_path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ValueError("give the path of a tokenizer file, or set TOKENIZER_DIR")
        tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    definition = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    return lambda: _get_worker_encoder(definition.value)
