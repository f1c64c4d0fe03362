"""Test the vectorized word-splitting and encoding helpers against reference implementations."""

import os
import re
from itertools import islice, pairwise, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyworks.llm.batches import slice_bounds
from tallyworks.llm.encoding import Encoder
from tallyworks.llm.segment_memo import SegmentCache
from tallyworks.llm.words import (
    ALPHANUMERIC_LOWER_TABLE,
    WHITESPACE_LOWER_TABLE,
    WordBatch,
)
from tests.llm.samples import EDGE_CASE_TEXTS, lower_ascii, split_on_whitespace

TEXT_FRAGMENTS = [
    *"  \n\t.,!?'sAtl1é東🙂 \u0085 　 \x1c\x7f\x00-",
    "'re",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.none() | st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join),
    min_size=1,
)
HYPOTHESIS_SETTINGS = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)


@pytest.fixture(scope="module")
def encoder(tokenizer_path):
    return Encoder(Path(tokenizer_path).read_text())


def split(values, offsets):
    return [list(values[start:end]) for start, end in pairwise(offsets)]


@HYPOTHESIS_SETTINGS
@given(texts=TEXTS)
def test_segment_encoding_matches_whole_text_encoding(encoder, encode, texts):
    actual = split(*encoder.encode(pa.array(texts, pa.string()), end_id=2))
    assert actual == [encode(text) + [2] for text in texts]


def test_other_tokenizer_types_fall_back_to_whole_text_encoding(tokenizer_path):
    path = os.path.join(os.path.dirname(tokenizer_path), "word_bpe_49k.json")
    encodings = Tokenizer.from_file(path).encode_batch(
        [text or "" for text in EDGE_CASE_TEXTS]
    )
    actual = split(
        *Encoder(Path(path).read_text()).encode(pa.array(EDGE_CASE_TEXTS), end_id=0)
    )
    assert actual == [enc.ids + [0] for enc in encodings]


def test_words_first_seen_late_in_corpus_are_cached(tokenizer_path):
    words = [
        " " + "".join(letters)
        for letters in islice(product("abcdefghi", repeat=6), 320_000)
    ]
    early_words = pa.array(words[:160_000])
    late_words = pa.array(words[160_000:])
    encoder = Encoder(Path(tokenizer_path).read_text())
    encoder.encode(early_words, end_id=0)
    first_ids, _ = encoder.encode(late_words, end_id=0)
    encode_new, miss_counts = encoder._encode_new, []
    encoder._encode_new = lambda segments: miss_counts.append(
        len(segments)
    ) or encode_new(segments)
    second_ids, _ = encoder.encode(late_words, end_id=0)
    assert np.array_equal(second_ids, first_ids)
    assert sum(miss_counts) < len(late_words) / 10


def test_cache_slot_matches_only_exact_key_and_evicts_unused_entry():
    cache = SegmentCache(np.dtype("<u4"), slots=1)
    ids = (70_000).to_bytes(4, "little")
    lookup_keys = pa.array([b"a", b"a\x00", b"b", b"a" * 24])
    cache.offer(pa.array([b"a"]), pa.array([ids]))
    for insert_attempts, expected_index in [(0, 0), (1, 0), (2, 2)]:
        for _ in range(insert_attempts):
            cache.offer(pa.array([b"b"]), pa.array([ids]))
        hit_indices, cached_ids = cache.find(lookup_keys)
        assert (hit_indices.tolist(), cached_ids.to_pylist()) == (
            [expected_index],
            [ids],
        )


@pytest.mark.parametrize("added", [[], ["bé"]])
def test_ids_match_reference_tokenizer_across_characters_and_lengths(
    tokenizer_path, added
):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.add_tokens(added)
    texts = [
        f"{chr(code_point)}s ab{chr(code_point)}ing" for code_point in range(0x500)
    ]
    texts += [f" {letter * length}" for letter in "aqя" for length in range(1, 40)]
    expected = [
        enc.ids + [0] for enc in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    encoder = Encoder(tokenizer.to_str())
    for _ in range(2):
        assert split(*encoder.encode(pa.array(texts), end_id=0)) == expected


def test_word_hash_depends_on_every_byte_and_ignores_surrounding_text():
    words = ["\x00" * length for length in range(1, 80)]
    words += [f"{word[:n]}x{word[n + 1 :]}" for word in words for n in range(len(word))]
    hashes = WordBatch(pa.array(words), WHITESPACE_LOWER_TABLE).hashes.tolist()
    assert len(set(hashes)) == len(words)
    assert (
        WordBatch(
            pa.array([" ".join(words[::-1])]), WHITESPACE_LOWER_TABLE
        ).hashes.tolist()
        == hashes[::-1]
    )


@HYPOTHESIS_SETTINGS
@given(texts=TEXTS)
def test_word_splitting_matches_reference_regex(texts):
    patterns = {
        WHITESPACE_LOWER_TABLE: r"[^\x20\x09-\x0D]+",
        ALPHANUMERIC_LOWER_TABLE: r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
    }
    for translation_table, pattern in patterns.items():
        words = WordBatch(
            pa.array(["skipped", *texts], pa.string())[1:], translation_table
        )
        actual = split(
            [word.decode() for word in words.values.to_pylist()], words.offsets
        )
        assert actual == [re.findall(pattern, lower_ascii(text)) for text in texts]


@HYPOTHESIS_SETTINGS
@given(texts=st.lists(st.text("ab ", max_size=24), min_size=1))
def test_shingle_hashes_map_one_to_one_to_ngrams(texts):
    hashes = split(*WordBatch(pa.array(texts), WHITESPACE_LOWER_TABLE).shingles(4))
    pairs = set()
    for text, text_hashes in zip(texts, hashes):
        words = split_on_whitespace(text)
        ngrams = [
            tuple(words[n : n + 4]) for n in range(max(len(words) - 3, 1)) if words
        ]
        pairs |= set(zip(ngrams, text_hashes, strict=True))
    assert (
        len(pairs)
        == len({ngram for ngram, _ in pairs})
        == len({value for _, value in pairs})
    )


def test_slices_cover_all_rows_with_bounded_size():
    values = pa.array(["x" * 40] * 10 + [None, "y" * 1000, ""])
    bounds = list(slice_bounds(values, limit=100))
    assert [row for start, end in bounds for row in range(start, end)] == list(
        range(13)
    )
    assert max(end - start for start, end in bounds) <= 3
