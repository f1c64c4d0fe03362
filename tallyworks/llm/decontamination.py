"""Detect benchmark contamination in documents with a prefix-filtered set containment join.

Each window of benchmark words is a set of shingles, ordered by ascending corpus frequency. To
contain ``t`` of a set's ``n`` shingles, a document must have one of the first ``n - t + 1``. Here
it must contain all, so that prefix is the single rarest shingle. Only its occurrences are joined
with the windows; length and position filters prune most candidates before words are compared.

Size-capped Bloom filters keep other shingles out of the shuffle. The benchmark is never collected
to the driver. If it saturates the filters, the join grows but the result is still correct.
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
    slice_batches,
    map_batches,
    lengths_to_offsets,
    offsets_to_parent_indices,
    expand_ranges,
)
from tallyworks.llm.bloom import build_bloom_filter
from tallyworks.llm.rows import (
    with_join_hint,
    select_id_and_text,
    filter_by_keys,
    text_key,
)
from tallyworks.llm.words import ALPHANUMERIC_LOWER_TABLE, WordBatch
from tallyworks.sources.workspace import materialize

_FILTER_BYTES_PER_KEY = 16
_FILTER_PROBES = 4
_MAX_FILTER_BYTES = 64 * 1024 * 1024
_OCCURRENCES_PER_BATCH = 20_000
_DOCUMENT_COLUMNS = ["doc_id", "text_key", "n_words"]


@dataclass(frozen=True)
class ContaminationRule:
    """Window size and the percentage of matched words at which a document is contaminated.

    ``shingle_words`` changes the size of the join, not its result.
    """

    window_words: int = 13
    min_hit_percent: int = 5
    shingle_words: int = 3

    def __post_init__(self) -> None:
        if not 0 < self.shingle_words <= self.window_words:
            raise ValueError("shingle_words must be between 1 and window_words")


def _take_ranges(values: pa.Array, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    return pa.LargeListArray.from_arrays(
        lengths_to_offsets(lengths), values.take(expand_ranges(starts, lengths))
    )


def _join_word_ranges(
    words: WordBatch, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    separator = pa.scalar(b" ", pa.large_binary())
    return pc.binary_join(_take_ranges(words.values, starts, lengths), separator)


def _build_benchmark_windows(
    benchmark: DataFrame, rule: ContaminationRule
) -> DataFrame:
    def extract_windows(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches, "text"):
            words = WordBatch(batch["text"], ALPHANUMERIC_LOWER_TABLE)
            lengths = np.minimum(words.counts, rule.window_words)
            starts, offsets = words.window_starts(lengths)
            item_indices = offsets_to_parent_indices(offsets)
            hashes, shingle_offsets = words.shingles(rule.shingle_words)
            shingles = _take_ranges(
                pa.array(hashes.view(np.int64)),
                shingle_offsets[item_indices] + starts - words.offsets[item_indices],
                np.maximum(lengths[item_indices] - rule.shingle_words + 1, 1),
            )
            phrases = _join_word_ranges(words, starts, lengths[item_indices])
            yield batch["item_id"].take(item_indices), phrases, lengths[
                item_indices
            ], shingles

    items = benchmark.selectExpr("string(item_id) AS item_id", "string(text) AS text")
    schema = "item_id string, phrase string, length int, shingles array<long>"
    return materialize(map_batches(items, extract_windows, schema))


def _broadcast_bloom_filter(shingles: DataFrame) -> Broadcast:
    n_bytes = min(shingles.count() * _FILTER_BYTES_PER_KEY, _MAX_FILTER_BYTES)
    bloom_filter = build_bloom_filter(shingles, n_bytes, _FILTER_PROBES)
    return shingles.sparkSession.sparkContext.broadcast(bloom_filter)


def _select_prefix_shingles(
    windows: DataFrame, docs: DataFrame, widths: list[int]
) -> DataFrame:
    """Return each distinct window's rarest ``shingle`` in the corpus and its window position."""
    benchmark_shingles = materialize(
        windows.select(F.explode("shingles").alias("shingle")).distinct()
    )
    bloom_filter = _broadcast_bloom_filter(benchmark_shingles)

    def count_shingles(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches, "text"):
            words = WordBatch(batch["text"], ALPHANUMERIC_LOWER_TABLE)
            for width in widths:
                hashes = words.shingles(width)[0].view(np.int64)
                yield np.unique(
                    hashes[bloom_filter.value.find([hashes])], return_counts=True
                )

    counts = map_batches(
        select_id_and_text(docs), count_shingles, "shingle long, count long"
    )
    counts = materialize(counts.groupBy("shingle").agg(F.sum("count").alias("count")))
    return materialize(
        windows.selectExpr(
            "phrase", "length", "posexplode(shingles) AS (place, shingle)"
        )
        .join(counts, "shingle", "left")
        .groupBy("phrase", "length")
        .agg(F.expr("min(struct(nvl(count, 0), shingle, place)) AS rarest"))
        .select("phrase", "length", "rarest.shingle", "rarest.place")
    )


def _scan_for_prefixes(
    docs: DataFrame, prefixes: DataFrame, widths: list[int], rule: ContaminationRule
) -> DataFrame:
    """Return one row per document, plus one per prefix shingle occurrence with its context."""
    bloom_filter = _broadcast_bloom_filter(prefixes.select("shingle"))

    def scan_batches(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches, "text"):
            words = WordBatch(batch["text"], ALPHANUMERIC_LOWER_TABLE)
            doc_columns = [batch["doc_id"], batch["text_key"], pa.array(words.counts)]
            yield *doc_columns, *[pa.nulls(batch.num_rows)] * 4
            for width in widths:
                # A narrower shingle covers an entire short benchmark item, so it needs no context.
                context_size = (
                    rule.window_words - width if width == rule.shingle_words else 0
                )
                hashes, offsets = words.shingles(width)
                hits = bloom_filter.value.find([hashes])
                for batch_start in range(0, len(hits), _OCCURRENCES_PER_BATCH):
                    hit_indices = hits[
                        batch_start : batch_start + _OCCURRENCES_PER_BATCH
                    ]
                    row_indices = np.searchsorted(offsets, hit_indices, "right") - 1
                    positions = hit_indices - offsets[row_indices]
                    starts = np.maximum(positions - context_size, 0)
                    ends = np.minimum(
                        positions + width + context_size, words.counts[row_indices]
                    )
                    contexts = _join_word_ranges(
                        words, words.offsets[row_indices] + starts, ends - starts
                    )
                    hit_doc_columns = [
                        column.take(row_indices) for column in doc_columns
                    ]
                    yield *hit_doc_columns, hashes[hit_indices].view(
                        np.int64
                    ), positions, starts, contexts

    schema = """doc_id long, text_key long, n_words long,
                shingle long, position int, around_start int, around string"""
    return materialize(
        map_batches(select_id_and_text(docs, text_key()), scan_batches, schema)
    )


def _find_benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule
) -> tuple[DataFrame, DataFrame]:
    """Return word counts for all documents and overlap statistics for those with a match."""
    windows = _build_benchmark_windows(benchmark, rule)
    widths = windows.select(F.least("length", F.lit(rule.shingle_words))).distinct()
    widths = [width for (width,) in widths.collect()]
    prefixes = _select_prefix_shingles(windows, docs, widths)
    scanned = _scan_for_prefixes(docs, prefixes, widths, rule)
    candidate_words_expr = "slice(split(around, ' '), start - around_start + 1, length)"
    matches = materialize(
        scanned.join(prefixes, "shingle")
        .withColumn("start", F.expr("position - place"))
        .filter("length <= n_words AND start >= 0 AND start + length <= n_words")
        .filter(f"array_join({candidate_words_expr}, ' ') = phrase")
        .select(*_DOCUMENT_COLUMNS, "phrase", "start", "length")
        .distinct()
    )
    hit_counts = (
        matches.selectExpr(
            *_DOCUMENT_COLUMNS, "explode(sequence(start, start + length - 1)) AS word"
        )
        .groupBy(_DOCUMENT_COLUMNS)
        .agg(F.count_distinct("word").alias("n_hit"))
    )
    matched_items = (
        matches.join(windows.select("phrase", "item_id"), "phrase")
        .groupBy(_DOCUMENT_COLUMNS)
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )
    overlap_stats = (
        hit_counts.unionByName(matched_items, allowMissingColumns=True)
        .groupBy(_DOCUMENT_COLUMNS)
        .agg(F.max("n_hit").alias("n_hit"), F.max("item_ids").alias("item_ids"))
        .withColumn(
            "contaminated", F.expr(f"100 * n_hit >= {rule.min_hit_percent} * n_words")
        )
    )
    return scanned.filter("shingle IS NULL").select(_DOCUMENT_COLUMNS), materialize(
        overlap_stats
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, ``n_hit``, ``item_ids`` and ``contaminated``.

    Words are runs of ASCII alphanumeric and non-ASCII characters, with A-Z lowercased. A window is
    a word n-gram of a ``benchmark`` text; a shorter text is a single window. ``n_hit`` counts the
    words covered by a matching window. ``item_ids`` lists the distinct items with a matching
    window, as sorted strings. The contamination threshold is inclusive.

    A null or empty text has no words, in either table. An item with a null ``item_id`` causes hits
    but isn't listed. Rows with a null or duplicate ``doc_id`` are each evaluated on their own text.
    An empty benchmark matches nothing, and empty ``docs`` yields no rows. Other columns are ignored.
    """
    word_counts, overlap_stats = _find_benchmark_overlap(docs, benchmark, rule)
    join_condition = [
        word_counts[name].eqNullSafe(overlap_stats[name]) for name in _DOCUMENT_COLUMNS
    ]
    return word_counts.join(overlap_stats, join_condition, "left").select(
        word_counts["doc_id"],
        word_counts["n_words"],
        F.expr("nvl(n_hit, 0) AS n_hit"),
        F.expr("nvl(item_ids, array()) AS item_ids"),
        F.expr("nvl(contaminated, false) AS contaminated"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags as contaminated, preserving all columns."""
    _, overlap_stats = _find_benchmark_overlap(docs, benchmark, rule)
    contaminated_keys = overlap_stats.filter("contaminated").select(
        "doc_id", "text_key"
    )
    return filter_by_keys(docs, with_join_hint(contaminated_keys), "anti")
