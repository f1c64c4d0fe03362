"""Test that best-fit sequence packing places every token exactly once."""

import random
from collections import Counter, defaultdict

from tallyworks.llm.packing import FreeSpaceIndex, assemble_sequences, pack_documents
from tests.llm.samples import EDGE_CASE_DOCS, generate_text, unpack_ids

ROWS = [
    *EDGE_CASE_DOCS,
    *((n, generate_text(n, n % 70)) for n in range(400)),
    (777, generate_text(7, 30_000)),
]


def test_free_space_index_matches_brute_force_best_fit():
    rng = random.Random(0)
    for capacity in (1, 7, 64, 100):
        index, free_space = FreeSpaceIndex(capacity), []
        for _ in range(500):
            length = rng.randint(1, capacity)
            best_fit = min(
                (space for space in free_space if space >= length), default=None
            )
            window, offset = index.place(length)
            if best_fit is None:
                assert window == len(free_space)
                free_space.append(capacity)
            assert free_space[window] == capacity - offset == (best_fit or capacity)
            free_space[window] -= length


def test_packs_every_token_once_without_gaps(cluttered, encode, many_partitions):
    chunks = pack_documents(
        cluttered(ROWS), 128, end_id=0, pool_documents=150
    ).collect()
    expected = Counter(
        (doc_id, start, len(ids), tuple(ids[start : start + 128]))
        for doc_id, ids in ((doc_id, encode(text) + [0]) for doc_id, text in ROWS)
        for start in range(0, len(ids), 128)
    )
    actual = Counter(
        (c.doc_id, c.start, c.doc_tokens, tuple(unpack_ids(c.ids))) for c in chunks
    )
    assert actual == expected

    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        assert chunk.length == len(chunk.ids) // 4
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert max(sequence_lengths.values()) == 128
    assert sum(sequence_lengths.values()) > 0.99 * 128 * len(sequence_lengths)


def test_duplicate_rows_are_distributed_across_pools(cluttered):
    chunks_df = pack_documents(
        cluttered([(1, "same")] * 600), 2, end_id=0, pool_documents=100
    )
    pool_sizes = Counter(chunk.sequence_id >> 32 for chunk in chunks_df.collect())
    assert pool_sizes.total() == 600 and max(pool_sizes.values()) < 200


def test_sequences_are_padded_unless_their_length_is_a_power_of_two(table):
    def pack_ids(*values):
        return b"".join(value.to_bytes(4, "little") for value in values)

    chunks_df = table(
        "sequence_id long, offset long, length long, ids binary",
        [
            (0, 2, 1, pack_ids(70_000)),
            (0, 0, 2, pack_ids(1, 2)),
            (1, 0, 4, pack_ids(4, 5, 6, 7)),
        ],
    )
    rows = sorted(assemble_sequences(chunks_df, capacity=6, pad_id=9).collect())
    assert [(r.n_tokens, r.offsets, unpack_ids(r.ids)) for r in rows] == [
        (3, [0, 2], [1, 2, 70_000, 9, 9, 9]),
        (4, [0], [4, 5, 6, 7]),
    ]


def test_empty_table(cluttered):
    assert pack_documents(cluttered([]), 128, end_id=0).collect() == []
