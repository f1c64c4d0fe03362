"""Bloom filters and exact filter cascades, built with Spark and probed in executor tasks.

A key is one or more 64-bit integers, stored as the columns of a DataFrame or the rows of a matrix.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.batches import Batches, Columns, map_batches
from tallyworks.llm.words import mix64
from tallyworks.sources.workspace import materialize

MAX_CASCADE_BYTES = 256 * 1024 * 1024

_WORD_BITS = np.uint64(64)
_INNER_LEVEL_ERROR_RATE = 1 / 64
_MAX_SHARDS = 2**16


class CascadeTooLargeError(ValueError):
    """Raised when a cascade would exceed the broadcast size limit."""


@dataclass(frozen=True)
class BloomFilter:
    """Approximate set membership, with occasional false positives but no false negatives."""

    n_words: int
    n_probes: int
    seed: int
    words: np.ndarray | None = None

    def _mix(self, keys: Sequence[np.ndarray]) -> np.ndarray:
        hashes = np.uint64(self.seed + 1)
        for column in keys:
            hashes = mix64(hashes + column.view(np.uint64))
        return hashes

    def _locate(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        word_indices = (
            (hashes >> np.uint64(32)) * np.uint64(self.n_words)
        ) >> np.uint64(32)
        return word_indices.view(np.int64), np.uint64(1) << (
            hashes & (_WORD_BITS - np.uint64(1))
        )

    def bits_of(
        self, keys: Sequence[np.ndarray]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the keys' word indices and bit masks for each probe."""
        hashes = self._mix(keys)
        for _ in range(self.n_probes):
            yield self._locate(hashes)
            hashes = mix64(~hashes)

    def find(self, keys: Sequence[np.ndarray]) -> np.ndarray:
        """Return the indices of the keys that match the filter."""
        hashes = self._mix(keys)
        indices = np.arange(len(hashes))
        for _ in range(self.n_probes):
            word_indices, masks = self._locate(hashes)
            hits = np.flatnonzero(self.words[word_indices] & masks)
            indices = indices[hits]
            hashes = mix64(~hashes[hits])
        return indices


def _batch_to_numpy(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [column.to_numpy() for column in batch.columns]


def build_bloom_filter(
    keys_df: DataFrame, n_bytes: int, n_probes: int, seed: int = 0
) -> BloomFilter:
    """Build a Bloom filter on the executors, collecting only its bit array to the driver."""
    empty_filter = BloomFilter(max(math.ceil(n_bytes / 8), 1), n_probes, seed)

    def compute_bits(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            yield from (
                (word_indices, masks.view(np.int64))
                for word_indices, masks in empty_filter.bits_of(_batch_to_numpy(batch))
            )

    bits_df = map_batches(keys_df, compute_bits, "word long, bit long")
    nonzero_words = bits_df.groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    words = np.zeros(empty_filter.n_words, np.int64)
    words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return replace(empty_filter, words=words.view(np.uint64))


@dataclass(frozen=True)
class BloomFilterCascade:
    """Exact set membership within the key universe that the cascade was built for.

    The first level holds the member keys, the second the non-members that pass the first, the third
    the members that pass the second, and so on until no false positives remain. A cascade only
    covers keys whose first component modulo ``shards`` equals ``shard``.
    """

    levels: tuple[BloomFilter, ...]
    shard: int = 0
    shards: int = 1

    def contains(self, keys: Sequence[np.ndarray]) -> np.ndarray:
        """Return a boolean mask of member keys, which are those passing an odd number of levels."""
        indices = np.flatnonzero(keys[0] % self.shards == self.shard)
        is_member = np.zeros(len(keys[0]), bool)
        for level in self.levels:
            indices = indices[level.find([column[indices] for column in keys])]
            is_member[indices] ^= True
        return is_member


def _apply_bloom_filter(keys_df: DataFrame, bloom_filter: BloomFilter) -> DataFrame:
    broadcast_filter = keys_df.sparkSession.sparkContext.broadcast(bloom_filter)

    def probe(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            yield batch.take(
                broadcast_filter.value.find(_batch_to_numpy(batch))
            ).columns

    return map_batches(keys_df, probe, keys_df.schema.toDDL())


def build_cascade(
    members_df: DataFrame,
    universe_df: DataFrame,
    first_error_rate: float,
    max_bytes: int = MAX_CASCADE_BYTES,
) -> BloomFilterCascade:
    """Build a cascade for ``members_df`` that is exact for its keys and those in ``universe_df``.

    The universe is scanned once, and only keys that pass the first level are shuffled. The size
    scales with the number of members. Each level is sized before it is built, and
    ``CascadeTooLargeError`` is raised if the total would exceed ``max_bytes``.
    """
    include_df = materialize(members_df.distinct())
    exclude_df = universe_df
    levels = []
    error_rate = first_error_rate
    total_bytes = 0
    while n_keys := include_df.count():
        n_probes = max(round(-math.log2(error_rate)), 1)
        n_bytes = math.ceil(n_keys * n_probes / math.log(2) / 8)
        if (total_bytes := total_bytes + n_bytes) > max_bytes:
            raise CascadeTooLargeError(
                f"the cascade needs more than max_bytes, which is {max_bytes}"
            )
        levels.append(
            build_bloom_filter(include_df, n_bytes, n_probes, seed=len(levels))
        )
        false_positives_df = _apply_bloom_filter(exclude_df, levels[-1])
        if exclude_df is universe_df:
            false_positives_df = false_positives_df.distinct().join(
                include_df, include_df.columns, "anti"
            )
        include_df, exclude_df, error_rate = (
            materialize(false_positives_df),
            include_df,
            _INNER_LEVEL_ERROR_RATE,
        )
    return BloomFilterCascade(tuple(levels))


def build_cascades(
    members_df: DataFrame,
    universe_df: DataFrame,
    first_error_rate: float,
    max_bytes: int = MAX_CASCADE_BYTES,
) -> Iterator[BloomFilterCascade]:
    """Lazily build cascades of at most ``max_bytes`` each; every member key is in exactly one.

    Shards are split in two by the first key component until each shard's cascade fits.
    ``CascadeTooLargeError`` is raised only if a cascade is still too large with 65,536 shards.
    """
    pending_shards = [(0, 1)]
    while pending_shards:
        shard, n_shards = pending_shards.pop()
        shard_dfs = (
            df.filter(F.pmod(df[0], F.lit(n_shards)) == shard)
            for df in (members_df, universe_df)
        )
        try:
            cascade = build_cascade(*shard_dfs, first_error_rate, max_bytes)
        except CascadeTooLargeError:
            if n_shards == _MAX_SHARDS:
                raise
            pending_shards += [(shard, 2 * n_shards), (shard + n_shards, 2 * n_shards)]
        else:
            yield replace(cascade, shard=shard, shards=n_shards)
