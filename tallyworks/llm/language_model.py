"""A word-level hidden Markov language model, trained with Baum-Welch on the full corpus.

Each text is tokenized into words, with A-Z lowercased, followed by one end token. Hidden states
emit symbols: the end token, one of the most frequent words, or the shape of any other word. Within
a shape, word probabilities use add-one smoothing, with all unseen words treated as a single word.

Counts for the full vocabulary stay in a DataFrame. Only a bounded number of common words is
broadcast; the rest are looked up with a join, and are too rare to be hot keys.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.batches import (
    Batches,
    Columns,
    binary_array,
    split_segments,
    flatten_bytes,
    slice_batches,
    map_batches,
    lengths_to_offsets,
    sum_segments,
)
from tallyworks.llm.hidden_markov import HiddenMarkovModel
from tallyworks.llm.rows import select_id_and_text
from tallyworks.llm.words import WHITESPACE_LOWER_TABLE, WordBatch
from tallyworks.sources.workspace import materialize

# A word's shape combines its capped byte length with the class of its last character.
_SHAPE_LENGTHS = 12
_ENDING_CHAR_CLASSES = (b".!?", b",:;", b"0123456789")
_END_SYMBOL = 0
_FIRST_WORD_SYMBOL = 1 + _SHAPE_LENGTHS * (len(_ENDING_CHAR_CLASSES) + 1)
_SYMBOL_DTYPE = np.dtype("<u2")
_MAX_COMMON_WORD_BYTES = 64
_TRAINING_SLICE_BYTES = 1024 * 1024


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and training hyperparameters.

    ``symbol_words`` words get a dedicated symbol, and at most ``common_words`` are broadcast.
    Training reads all tokens, in spans of at most ``span_tokens``; scoring never splits a text.
    """

    states: int = 8
    iterations: int = 5
    symbol_words: int = 8192
    common_words: int = 400_000
    span_tokens: int = 256

    def __post_init__(self) -> None:
        if _FIRST_WORD_SYMBOL + self.symbol_words > np.iinfo(_SYMBOL_DTYPE).max:
            raise ValueError("symbol_words is too large for symbols of 16 bits")


def _compute_word_shapes(words: pa.Array) -> np.ndarray:
    data, offsets = flatten_bytes(words)
    class_by_byte = np.zeros(256, np.int64)
    for class_id, chars in enumerate(_ENDING_CHAR_CLASSES, start=1):
        class_by_byte[list(chars)] = class_id
    lengths = np.minimum(np.diff(offsets), _SHAPE_LENGTHS)
    return class_by_byte[data[offsets[1:] - 1]] * _SHAPE_LENGTHS + lengths


@dataclass(frozen=True)
class Lexicon:
    """The vocabulary broadcast to tasks: common words by frequency rank, and per-symbol totals.

    ``counts`` ends with a sentinel 0, so words outside the lexicon (rank -1) get a count of 0.
    """

    ranks: dict[bytes, int]
    counts: np.ndarray
    symbol_tokens: np.ndarray
    symbol_types: np.ndarray

    def look_up(self, words: WordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the rank and symbol of each distinct word."""
        distinct_words = words.distinct.to_numpy(zero_copy_only=False)
        get_rank = self.ranks.get
        ranks = np.array([get_rank(word, -1) for word in distinct_words], np.int64)
        word_symbols = _FIRST_WORD_SYMBOL + ranks
        has_symbol = (ranks >= 0) & (word_symbols < len(self.symbol_tokens))
        return ranks, np.where(
            has_symbol, word_symbols, _compute_word_shapes(words.distinct)
        ).astype(_SYMBOL_DTYPE)


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``word_counts`` holds every training ``word`` with its ``count``."""

    word_counts: DataFrame
    lexicon: Broadcast
    states: HiddenMarkovModel

    @property
    def train_tokens(self) -> int:
        """Total number of training tokens, including end tokens."""
        return int(self.lexicon.value.symbol_tokens.sum())

    @property
    def train_types(self) -> int:
        """Number of distinct training tokens."""
        return int(self.lexicon.value.symbol_types.sum())


def _append_end_symbols(
    words: WordBatch, symbols: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    terminated_symbols = np.insert(symbols[words.ids], words.offsets[1:], _END_SYMBOL)
    return terminated_symbols, words.offsets + np.arange(len(words.offsets))


def _count_words(texts_df: DataFrame) -> DataFrame:
    def count_batch_words(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches, "text"):
            words = WordBatch(batch["text"], WHITESPACE_LOWER_TABLE)
            yield words.distinct, _compute_word_shapes(words.distinct), np.bincount(
                words.ids
            )
            yield [""], [_END_SYMBOL], [batch.num_rows]

    counts_df = map_batches(
        texts_df, count_batch_words, "word string, shape int, count long"
    )
    return materialize(
        counts_df.groupBy("word", "shape").agg(F.sum("count").alias("count"))
    )


def _build_lexicon(word_counts_df: DataFrame, config: TrainingConfig) -> Lexicon:
    """Build the lexicon, selecting common words from a count histogram to avoid a global sort."""
    is_short = f"octet_length(word) BETWEEN 1 AND {_MAX_COMMON_WORD_BYTES}"
    tiered_df = word_counts_df.withColumn(
        "tier", F.expr(f"if({is_short}, int(8 * log2(count)), -1)")
    )
    histogram = (
        tiered_df.groupBy("tier", "shape").agg(F.sum("count"), F.count("*")).collect()
    )
    tiers, shapes, token_counts, type_counts = (
        np.array(histogram, np.int64).reshape(-1, 4).T
    )
    min_tier = 0
    while type_counts[tiers >= min_tier].sum() > config.common_words:
        min_tier += 1
    common_words = tiered_df.filter(F.col("tier") >= min_tier).toArrow()
    common_words = common_words.sort_by(
        [("count", "descending"), ("word", "ascending")]
    )
    counts = common_words["count"].to_numpy()

    # Words seen only once keep their shape symbol, so the model generalizes to unseen words.
    n_word_symbols = min(config.symbol_words, np.count_nonzero(counts > 1))
    word_totals = np.column_stack(
        [counts[:n_word_symbols], np.ones(n_word_symbols, np.int64)]
    )
    shape_totals = np.zeros((_FIRST_WORD_SYMBOL, 2), np.int64)
    np.add.at(shape_totals, shapes, np.column_stack([token_counts, type_counts]))
    np.subtract.at(
        shape_totals, common_words["shape"].to_numpy()[:n_word_symbols], word_totals
    )
    ranks = {
        word.encode(): rank
        for rank, word in enumerate(common_words["word"].to_pylist())
    }
    return Lexicon(
        ranks, np.append(counts, 0), *np.vstack([shape_totals, word_totals]).T
    )


def _run_baum_welch_step(
    hmm: HiddenMarkovModel, encoded_df: DataFrame, span_tokens: int
) -> HiddenMarkovModel:
    """Run one Baum-Welch iteration, summing expected counts per partition and then globally."""
    n_states = len(hmm.start)
    shape = (1 + n_states + len(hmm.emission), n_states)

    def sum_expected_counts(batches: Batches) -> Iterator[Columns]:
        counts = np.zeros(shape)
        for batch in slice_batches(batches, "symbols", _TRAINING_SLICE_BYTES):
            data, byte_offsets = flatten_bytes(batch["symbols"])
            span_offsets, _ = split_segments(
                byte_offsets // _SYMBOL_DTYPE.itemsize, span_tokens
            )
            counts += hmm.expected_counts(data.view(_SYMBOL_DTYPE), span_offsets)
        nonzero_rows = np.flatnonzero(counts.any(axis=1))
        yield nonzero_rows, *counts[nonzero_rows].T

    state_cols = [f"state_{i}" for i in range(n_states)]
    partial_df = map_batches(
        encoded_df,
        sum_expected_counts,
        ", ".join(["row long", *(f"{s} double" for s in state_cols)]),
    )
    totals = partial_df.groupBy("row").sum(*state_cols).toArrow()
    counts = np.zeros(shape)
    counts[totals["row"].to_numpy()] = np.transpose(
        [c.to_numpy() for c in totals.columns[1:]]
    )
    return HiddenMarkovModel.from_counts(counts)


def train_language_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Count all words in the ``text`` column and fit the hidden Markov model to them.

    A null or empty text contributes only the end token, and duplicate rows are each counted. Empty
    input yields a model with uniform symbol probabilities. Other columns are ignored.
    """
    texts_df = select_id_and_text(docs).select("text")
    word_counts_df = _count_words(texts_df)
    broadcast_lexicon = docs.sparkSession.sparkContext.broadcast(
        _build_lexicon(word_counts_df, config)
    )

    def encode_batches(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches, "text"):
            words = WordBatch(batch["text"], WHITESPACE_LOWER_TABLE)
            yield [
                binary_array(
                    *_append_end_symbols(
                        words, broadcast_lexicon.value.look_up(words)[1]
                    )
                )
            ]

    encoded_df = materialize(map_batches(texts_df, encode_batches, "symbols binary"))
    # Randomize emissions to break symmetry, and start self-transition probabilities near 0.5.
    token_counts = broadcast_lexicon.value.symbol_tokens
    state_weights = np.random.default_rng(0).dirichlet(
        np.full(config.states, 0.5), len(token_counts)
    )
    transitions = 1 + config.states * np.eye(config.states)
    initial_counts = np.vstack(
        [np.ones(config.states), transitions, token_counts[:, None] * state_weights]
    )
    hmm = HiddenMarkovModel.from_counts(initial_counts)
    for _ in range(config.iterations):
        hmm = _run_baum_welch_step(hmm, encoded_df, config.span_tokens)
    return LanguageModel(word_counts_df.select("word", "count"), broadcast_lexicon, hmm)


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

    ``score`` is the model's log10 probability of the whole text. ``base_score`` is the same for an
    add-one smoothed unigram baseline, and ``n_known`` counts the tokens seen in training.

    A null or empty text consists of only the end token. Rows with a null or duplicate ``doc_id``
    are scored independently. Empty input returns no rows. Other columns are ignored.
    """
    broadcast_lexicon = model.lexicon
    hmm = model.states

    def score_batches(batches: Batches) -> Iterator[Columns]:
        lexicon = broadcast_lexicon.value
        log_totals = np.log10(lexicon.symbol_tokens + lexicon.symbol_types + 1)
        n_end_tokens = lexicon.symbol_tokens[_END_SYMBOL]
        for batch in slice_batches(batches, "text"):
            words = WordBatch(batch["text"], WHITESPACE_LOWER_TABLE)
            ranks, symbols = lexicon.look_up(words)
            log_counts = np.log10(lexicon.counts[ranks] + 1)
            log_prob_given_shape = np.where(
                symbols < _FIRST_WORD_SYMBOL, log_counts - log_totals[symbols], 0
            )
            is_rare = (ranks < 0)[words.ids]
            n_rare = sum_segments(is_rare, words.offsets)
            rare_words = pa.LargeListArray.from_arrays(
                lengths_to_offsets(n_rare), words.values.filter(is_rare)
            )
            yield (
                batch["doc_id"],
                words.counts + 1,
                words.counts - n_rare + (n_end_tokens > 0),
                sum_segments(log_counts[words.ids], words.offsets)
                + np.log10(n_end_tokens + 1),
                sum_segments(log_prob_given_shape[words.ids], words.offsets)
                + hmm.log10_likelihoods(*_append_end_symbols(words, symbols)),
                pc.binary_join(rare_words, pa.scalar(b" ", pa.large_binary())),
            )

    # Score rare words as unseen, then add log10(count + 1) to both scores if seen in training.
    schema = "doc_id long, n_tokens long, known long, weight double, score double, rare string"
    scored_df = map_batches(select_id_and_text(docs), score_batches, schema)
    scored_df = materialize(
        scored_df.withColumn("row", F.monotonically_increasing_id())
    )
    adjustments_df = (
        scored_df.filter("rare <> ''")
        .selectExpr("row", "explode(split(rare, ' ')) AS word")
        .join(model.word_counts, "word")
        .groupBy("row")
        .agg(F.count("*").alias("found"), F.expr("sum(log10(count + 1)) AS gain"))
    )
    log_denominator = f"log10({model.train_tokens + model.train_types + 1})"
    return scored_df.join(adjustments_df, "row", "left").selectExpr(
        "doc_id",
        "n_tokens",
        "known + nvl(found, 0) AS n_known",
        f"weight + nvl(gain, 0) - n_tokens * {log_denominator} AS base_score",
        "score + nvl(gain, 0) AS score",
    )
