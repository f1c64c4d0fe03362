"""A multi-index join of b-bit MinHash signatures by their Hamming distance.

A signature is a vector of 16-bit symbols, each the low bits of one MinHash value, and the distance
between two is the number of symbols that differ. Split into ``m`` chunks, two signatures at a
distance below ``m * (e + 1)`` have a chunk with at most ``e`` errors, by the pigeonhole principle.
Each chunk is indexed once per combination of ``e`` masked symbols, so such a pair shares a key.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.batches import (
    Batches,
    Columns,
    flatten_bytes,
    slice_batches,
    map_batches,
)
from tallyworks.llm.group_links import Test, link_groups, with_block_counts
from tallyworks.llm.rows import with_join_hint, materialize_and_coalesce
from tallyworks.llm.words import mix64

SYMBOL_DTYPE = np.dtype("<u2")

_SIGNATURE_SLICE_BYTES = 256 * 1024
_MAX_COMMON_PER_POSITION = 256


@dataclass(frozen=True)
class HammingIndex:
    """Signature layout and index parameters.

    The default has 80 symbols and a radius of 31. Sets with a Jaccard similarity of 0.8 differ in
    16 symbols on average, and in more than 31 with a probability of 3 in 100,000.
    """

    chunks: int = 16
    chunk_symbols: int = 5
    chunk_errors: int = 1
    block_signatures: int = 2048

    def __post_init__(self) -> None:
        if not 0 <= self.chunk_errors < self.chunk_symbols:
            raise ValueError(
                "chunk_errors must be below chunk_symbols, and not negative"
            )

    @property
    def symbols(self) -> int:
        """The number of symbols in a signature."""
        return self.chunks * self.chunk_symbols

    @property
    def radius(self) -> int:
        """The maximum Hamming distance at which a pair is guaranteed to share a key."""
        return self.chunks * (self.chunk_errors + 1) - 1

    def sign(self, hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute a MinHash signature for each set of 64-bit hashes; all zeros for an empty set."""
        signatures = np.zeros((len(offsets) - 1, self.symbols), SYMBOL_DTYPE)
        non_empty_rows = np.flatnonzero(np.diff(offsets))
        values = hashes.astype(np.uint32)
        permuted = np.empty(len(hashes), np.uint32)
        hash_params = mix64(np.arange(1, 2 * self.symbols + 1, dtype=np.uint64)).astype(
            np.uint32
        )
        for position, (mask, multiplier) in enumerate(hash_params.reshape(-1, 2)):
            np.bitwise_xor(values, mask, out=permuted)
            permuted *= multiplier | np.uint32(1)
            signatures[non_empty_rows, position] = np.minimum.reduceat(
                permuted, offsets[non_empty_rows]
            )
        return signatures

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return each signature's index keys, one per chunk and combination of masked symbols."""
        chunks = np.arange(self.symbols).reshape(self.chunks, -1)
        n_unmasked = self.chunk_symbols - self.chunk_errors
        key_positions = np.array(
            [subset for chunk in chunks for subset in combinations(chunk, n_unmasked)]
        )
        keys = np.arange(1, len(key_positions) + 1, dtype=np.uint64) << np.uint64(32)
        for positions in key_positions.T:
            keys = mix64(keys + signatures[:, positions])
        return keys.view(np.int64)

    def decode(self, payloads: pa.Array) -> np.ndarray:
        """Decode stored signatures into a matrix with one row per signature."""
        return flatten_bytes(payloads)[0].view(SYMBOL_DTYPE).reshape(-1, self.symbols)

    def test_among(self, items: Sequence[np.ndarray]) -> Test:
        """Return a function that flags the candidates within the radius of a query signature.

        Transposing to one row per symbol allows a vectorized comparison over a contiguous range
        of signatures, which is faster than gathering only the candidates.
        """
        transposed = np.array(items).T.copy()
        radius = self.radius
        distance_dtype = np.min_scalar_type(self.symbols)

        def is_within_radius(query: int, candidates: np.ndarray) -> np.ndarray:
            mismatches = (
                transposed[:, candidates[0] : candidates[-1] + 1]
                != transposed[:, query, None]
            )
            distances = np.add.reduce(
                mismatches.view(np.uint8), axis=0, dtype=distance_dtype
            )
            return distances[candidates - candidates[0]] <= radius

        return is_within_radius


def _runs_of_equal_keys(batches: Batches) -> Iterator[Columns]:
    """Yield runs of sorted rows that share a key. Runs at a batch boundary may be incomplete."""
    for batch in batches:
        keys = batch["key"].to_numpy()
        offsets = np.concatenate(
            [[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]]
        )
        is_complete = np.ones(len(offsets) - 1, bool)
        is_complete[[0, -1]] = False
        run_indices = np.flatnonzero((np.diff(offsets) > 1) | ~is_complete)
        nodes = pa.ListArray.from_arrays(offsets.astype(np.int32), batch["node"])
        yield keys[offsets[run_indices]], nodes.take(run_indices), is_complete[
            run_indices
        ]


def _buckets(signatures: DataFrame, index: HammingIndex) -> DataFrame:
    """Assign nodes that share a key to a ``group``, deduplicating groups with identical nodes."""

    def explode_keys(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches, "payload", _SIGNATURE_SLICE_BYTES):
            keys = index.keys(index.decode(batch["payload"]))
            yield keys.ravel(), np.repeat(batch["node"].to_numpy(), keys.shape[1])

    # Range partitioning spreads a hot key across tasks and finds shared keys in a single shuffle.
    sorted_keys = (
        map_batches(signatures, explode_keys, "key long, node long")
        .repartitionByRange("key", "node")
        .sortWithinPartitions("key")
    )
    runs = map_batches(
        sorted_keys, _runs_of_equal_keys, "key long, nodes array<long>, whole boolean"
    )
    groups = runs.selectExpr(
        "if(whole, xxhash64(sort_array(nodes)), key) AS group", "nodes"
    )
    return groups.selectExpr("group", "explode(nodes) AS node").distinct()


def _split_skewed_buckets(
    skewed_members: DataFrame, payloads: DataFrame, index: HammingIndex
) -> DataFrame:
    """Split skewed buckets of otherwise unrelated signatures that share a common passage.

    A signature with more uncommon symbols than the radius shares at least one of them with each
    match. It can therefore be removed from its bucket, provided that the signatures containing
    each uncommon symbol form a group.
    """
    symbol_bytes = SYMBOL_DTYPE.itemsize
    block_size = index.block_signatures
    symbols = (
        skewed_members.join(payloads, "node")
        .selectExpr(
            "*", f"explode(sequence(1, length(payload), {symbol_bytes})) AS place"
        )
        .withColumn(
            "symbol",
            F.expr(f"xxhash64(group, place, substr(payload, place, {symbol_bytes}))"),
        )
    )
    is_common = (
        f"count > {block_size} * greatest(1, blocks / {_MAX_COMMON_PER_POSITION})"
    )
    common_symbols = materialize_and_coalesce(
        symbols.groupBy("symbol", "blocks").count().filter(is_common)
    )
    uncommon_symbols = symbols.join(
        with_join_hint(common_symbols.select("symbol")), "symbol", "anti"
    )
    uncommon_counts = uncommon_symbols.groupBy(
        "group", "blocks", "node", "payload"
    ).count()
    removable_members = materialize_and_coalesce(
        uncommon_counts.filter(f"count > {index.radius}")
    )
    # A near-duplicate cluster has few removable members and is better handled by the anchor pass.
    groups_to_split = (
        removable_members.groupBy("group", "blocks")
        .count()
        .filter(f"2 * count > blocks * {block_size}")
    )
    groups_to_split = with_join_hint(
        materialize_and_coalesce(groups_to_split.select("group"))
    )
    removed_members = removable_members.join(groups_to_split, "group", "semi")
    remaining_members = skewed_members.join(payloads, "node").join(
        removed_members, ["group", "node", "payload"], "anti"
    )
    regrouped_members = uncommon_symbols.join(groups_to_split, "group", "semi").select(
        "symbol", "node", "weight"
    )
    return with_block_counts(
        remaining_members.select("group", "node", "weight")
        .union(regrouped_members)
        .distinct()
    )


def find_hamming_links(signatures: DataFrame, index: HammingIndex) -> DataFrame:
    """Return links between ``node`` and ``root`` that connect every pair within the index's radius.

    ``signatures`` is a materialized table of ``node`` and ``signature``. Nodes are connected only
    through such pairs, but a cluster of ``n`` similar signatures yields about ``n`` links rather
    than one per pair.
    """
    payloads = signatures.select("node", F.col("signature").alias("payload"))
    buckets = _buckets(payloads, index).withColumn(
        "weight", F.lit(1 / index.block_signatures)
    )
    members = with_block_counts(buckets)
    # Above this size, exploding a signature by symbol is cheaper than replicating it per block.
    is_skewed = F.col("blocks") > index.symbols
    if not (skewed_members := members.filter(is_skewed)).isEmpty():
        members = members.filter(~is_skewed).unionByName(
            _split_skewed_buckets(skewed_members, payloads, index)
        )
    return link_groups(members.withColumn("rank", F.lit(0)), payloads, index)
