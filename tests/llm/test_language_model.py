"""Test forward-backward against brute force, exact token counts, and word order sensitivity."""

import math
import random
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest

from tallyworks.llm.batches import lengths_to_offsets
from tallyworks.llm.hidden_markov import HiddenMarkovModel
from tallyworks.llm.language_model import (
    TrainingConfig,
    score_documents,
    train_language_model,
)
from tests.comparing import assert_rows
from tests.llm.samples import (
    EDGE_CASE_DOCS,
    lower_ascii,
    generate_text,
    split_on_whitespace,
)

SEQUENCES = [[0, 3, 1], [2], [1, 1, 0, 2, 3], [3, 0, 0]]


def tokens(text):
    return [*split_on_whitespace(lower_ascii(text)), None]


def test_likelihoods_and_counts_equal_sums_over_all_paths():
    model = HiddenMarkovModel.from_counts(
        np.random.default_rng(0).random((1 + 3 + 4, 3))
    )
    likelihoods, counts = [], np.zeros((8, 3))
    for symbols in SEQUENCES:
        path_probs = {
            path: model.start[path[0]]
            * math.prod(model.transition[step] for step in pairwise(path))
            * math.prod(model.emission[pair] for pair in zip(symbols, path))
            for path in product(range(3), repeat=len(symbols))
        }
        likelihoods.append(sum(path_probs.values()))
        for path, prob in path_probs.items():
            rows = [
                0,
                *(1 + state for state in path[:-1]),
                *(4 + symbol for symbol in symbols),
            ]
            np.add.at(counts, (rows, [*path, *path]), prob / likelihoods[-1])
    packed = np.concatenate(SEQUENCES), lengths_to_offsets(list(map(len, SEQUENCES)))
    assert model.log10_likelihoods(*packed) == pytest.approx(np.log10(likelihoods))
    assert model.expected_counts(*packed) == pytest.approx(counts)


def test_counts_are_exact_whether_words_are_broadcast_or_joined(
    cluttered, many_partitions
):
    common_prefix = "of the of the of the a a a"
    training = [
        *EDGE_CASE_DOCS,
        *(
            (n, f"{common_prefix} {generate_text(n, 60, vocabulary=900)}")
            for n in range(30)
        ),
    ]
    rows = [*training, (100, "never seen before"), (101, generate_text(7, 60_000))]
    counts = Counter(token for _, text in training for token in tokens(text))
    smoothed_total = counts.total() + len(counts) + 1
    expected = [
        (
            doc_id,
            len(doc_tokens := tokens(text)),
            sum(token in counts for token in doc_tokens),
            sum(
                math.log10((counts[token] + 1) / smoothed_total) for token in doc_tokens
            ),
        )
        for doc_id, text in rows
    ]
    scores = []
    for common_words in (10, 10_000):
        config = TrainingConfig(
            iterations=1, symbol_words=3, common_words=common_words, span_tokens=16
        )
        model = train_language_model(cluttered(training), config)
        scored_df = score_documents(cluttered(rows), model)
        assert model.train_tokens == counts.total()
        assert_rows(scored_df.drop("score"), expected)
        scores.append(sorted(row.score for row in scored_df.collect()))
    assert (
        scores[0] == pytest.approx(scores[1])
        and -1e6 < scores[0][0]
        and scores[0][-1] < 0
    )


def test_held_out_text_scores_above_unigram_baseline_and_shuffled_text(cluttered):
    rng = random.Random(0)
    grammar = [
        ["the", "a"],
        ["red", "old", "big"],
        ["cat", "dog", "hen"],
        ["ran.", "sat."],
    ]
    texts = [[rng.choice(words) for words in grammar * 10] for _ in range(220)]
    train_df = cluttered([(n, " ".join(words)) for n, words in enumerate(texts[20:])])
    model = train_language_model(train_df, TrainingConfig(iterations=12))
    held_out = [(1, " ".join(words)) for words in texts[:20]]
    shuffled = [(0, " ".join(rng.sample(words, 40))) for words in texts[:20]]
    scored = score_documents(cluttered(held_out + shuffled), model).collect()
    held_out_rows, shuffled_rows = (
        [row for row in scored if row.doc_id == label] for label in (1, 0)
    )
    assert all(row.score > row.base_score + 5 for row in held_out_rows)
    assert min(row.score for row in held_out_rows) > max(
        row.score for row in shuffled_rows
    )


def test_empty_tables(cluttered):
    model = train_language_model(cluttered([]), TrainingConfig(iterations=1))
    (row,) = score_documents(cluttered([(1, "some words")]), model).collect()
    assert (model.train_tokens, row.n_tokens, row.n_known, row.base_score) == (
        0,
        3,
        0,
        0,
    )
    assert -10 < row.score < 0
    assert score_documents(cluttered([]), model).collect() == []
