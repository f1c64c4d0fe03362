"""Pack documents into training sequences using best-fit decreasing bin packing.

Only documents longer than a sequence are split, into full-length pieces and a remainder. Pieces
are hash-partitioned into pools and sorted by descending length within each pool. Each task then
streams through its pieces and assigns each one to the open bin (sequence) that fits it best.
"""

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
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
    offsets_to_parent_indices,
)
from tallyworks.llm.encoding import broadcast_encoder
from tallyworks.llm.rows import select_id_and_text, text_key

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long"
_ID_BYTES = 4
_SEQUENCES_PER_POOL = 2**32


class FreeSpaceIndex:
    """A segment tree that indexes one pool's bins by their free space.

    Leaf ``r`` holds ``r`` if some bin has exactly that much free space, otherwise 0. Each internal
    node holds the maximum of its subtree, so a search takes log2(capacity) steps.
    """

    def __init__(self, capacity: int) -> None:
        self._capacity = capacity
        self._first_leaf = 1 << capacity.bit_length()
        self._tree = [0] * (2 * self._first_leaf)
        self._with_room: dict[int, list[int]] = {}
        self._opened = 0

    def _set_leaf(self, free_space: int, value: int) -> None:
        tree = self._tree
        node = self._first_leaf + free_space
        while node and tree[node] != value:
            tree[node] = value
            value = max(value, tree[node ^ 1])
            node //= 2

    def _tightest_room(self, length: int) -> int:
        tree, node = self._tree, 1
        while node < self._first_leaf:
            node = 2 * node + (tree[2 * node] < length)
        return node - self._first_leaf

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to the best-fitting bin, or a new one; return the bin id and offset."""
        if self._tree[1] < length:
            bin_id, free_space = self._opened, self._capacity
            self._opened += 1
        else:
            free_space = self._tightest_room(length)
            bin_id = self._with_room[free_space].pop()
            if not self._with_room[free_space]:
                self._set_leaf(free_space, 0)
        if remaining := free_space - length:
            self._with_room.setdefault(remaining, []).append(bin_id)
            self._set_leaf(remaining, remaining)
        return bin_id, self._capacity - free_space


def _split_into_pieces(
    docs: DataFrame, capacity: int, end_id: int, tokenizer_path: str | None
) -> DataFrame:
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)

    def tokenize_and_split(batches: Batches) -> Iterator[Columns]:
        key_counts: Counter[tuple] = Counter()
        for batch in slice_batches(batches, "text"):
            ids, doc_offsets = get_encoder().encode(batch["text"], end_id)
            piece_offsets, first_piece = split_segments(doc_offsets, capacity)
            doc_indices = offsets_to_parent_indices(first_piece)
            start = piece_offsets[:-1] - doc_offsets[doc_indices]
            doc_tokens = np.diff(doc_offsets)
            # Salt duplicate rows to spread them across pools; the numbering is stable on retry.
            salts = []
            for key in zip(batch["doc_id"].to_pylist(), batch["text_key"].to_pylist()):
                key_counts[key] += 1
                salts.append(key_counts[key])
            piece_cols = (
                batch["doc_id"].take(doc_indices),
                start,
                np.diff(piece_offsets),
                doc_tokens[doc_indices],
            )
            yield *piece_cols, binary_array(ids, piece_offsets), np.take(
                salts, doc_indices
            )

    return map_batches(
        select_id_and_text(docs, text_key()),
        tokenize_and_split,
        f"{_PIECE_SCHEMA}, ids binary, repeat long",
    )


def pack_documents(
    docs: DataFrame,
    capacity: int,
    end_id: int,
    tokenizer_path: str | None = None,
    pool_documents: int = 4096,
) -> DataFrame:
    """Tokenize ``text``, append ``end_id``, and pack all ids into sequences of ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` (token offset in the document), ``length``,
    ``doc_tokens``, ``ids`` (little-endian unsigned 32-bit integers), ``sequence_id`` and ``offset``
    (contiguous from 0). Sequence ids are unique but not consecutive. Pools hold about
    ``pool_documents`` documents regardless of corpus size, which bounds memory per task.

    A null or empty text yields one piece containing only the end id. Rows with a null or duplicate
    ``doc_id`` are packed normally. Ties in piece length are broken by ``doc_id`` and ``start``.
    Empty input returns no rows. Other columns are ignored.
    """
    if capacity < 1 or pool_documents < 1:
        raise ValueError("capacity and pool_documents must be positive")
    n_pools = max(math.ceil(docs.count() / pool_documents), 1)

    def pack_partition(batches: Batches) -> Iterator[Columns]:
        current_pool, bins = None, None
        for batch in slice_batches(batches, "ids"):
            pool_ids = batch["pool"].to_numpy()
            lengths = batch["length"].to_numpy()
            assignments = []
            for pool, length in zip(pool_ids.tolist(), lengths.tolist()):
                if pool != current_pool:
                    current_pool = pool
                    bins = FreeSpaceIndex(capacity)
                assignments.append(bins.place(length))
            bin_ids, bin_offsets = np.array(assignments).T
            # Ids were shuffled in the narrowest dtype that fits the vocabulary; widen to uint32.
            data = flatten_bytes(batch["ids"])[0]
            piece_offsets = lengths_to_offsets(lengths)
            ids = binary_array(
                data.view(f"<u{len(data) // piece_offsets[-1]}").astype("<u4"),
                piece_offsets,
            )
            yield *batch.columns[
                :4
            ], ids, pool_ids * _SEQUENCES_PER_POOL + bin_ids, bin_offsets

    pieces_df = (
        _split_into_pieces(docs, capacity, end_id, tokenizer_path)
        .withColumn(
            "pool",
            F.pmod(F.xxhash64("doc_id", "start", "repeat", "ids"), F.lit(n_pools)),
        )
        .repartition("pool")
        .sortWithinPartitions(
            "pool", F.desc("length"), "doc_id", "start", "doc_tokens", "ids"
        )
    )
    return map_batches(
        pieces_df,
        pack_partition,
        f"{_PIECE_SCHEMA}, ids binary, sequence_id long, offset long",
    )


def assemble_sequences(pieces_df: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Concatenate the pieces from ``pack_documents`` into training sequences.

    Returns ``sequence_id``, ``n_tokens`` (excluding padding), ``offsets`` (where each piece starts,
    for attention masks) and ``ids``. A sequence is padded to ``capacity``, unless its length is
    already a power of two.
    """
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    sequences_df = pieces_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    padded_length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        capacity
    )
    padding = F.lit(pad_id.to_bytes(_ID_BYTES, "little"))
    return sequences_df.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.offset").alias("offsets"),
        F.rpad(ids, (padded_length * _ID_BYTES).cast("int"), padding).alias("ids"),
    )
