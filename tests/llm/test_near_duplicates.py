"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tallyworks.llm import hamming_join
from tallyworks.llm.components import connected_components
from tallyworks.llm.group_links import link_groups
from tallyworks.llm.hamming_join import SYMBOL_DTYPE, HammingIndex, find_hamming_links
from tallyworks.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from tests.comparing import assert_rows
from tests.llm.samples import (
    EDGE_CASE_DOCS,
    lower_ascii,
    generate_text,
    split_on_whitespace,
)

FOUR_WORD_SIMILARITY = SimilarityConfig(shingle_words=4)
TINY_INDEX = HammingIndex(chunks=2, chunk_symbols=5, block_signatures=4)


def mutate_text(text, seed, changes):
    rng, words = random.Random(seed), text.split()
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"changed{rng.randrange(10**6)}"
    return " ".join(words)


def generate_documents():
    long_text = generate_text(10, 150_000)
    sliding_window_words = generate_text(11, 400).split()
    numbered_words = [f"w{n}" for n in range(53)]
    texts = [
        *(
            mutate_text(generate_text(12, 150), seed, changes=1 + seed % 6)
            for seed in range(120)
        ),
        generate_text(12, 150),
        *(
            " ".join(sliding_window_words[start : start + 100])
            for start in range(0, 300, 8)
        ),
        *[generate_text(13, 30)] * 50,
        generate_text(13, 30).upper().replace(" ", "\t "),
        *(
            generate_text(seed, 20) + " " + generate_text(14, 40)
            for seed in range(100, 130)
        ),
        # A Jaccard similarity of 40/50 shingles is exactly at the threshold; 31/40 is just below.
        *(" ".join(numbered_words[:n]) for n in (53, 43, 34)),
        *("a b", "A  b", "a b c", "É", "é", "", None),
        *(long_text, mutate_text(long_text, 0, changes=100)),
    ]
    ids = random.Random(0).sample(range(1000), len(texts))
    return [
        *EDGE_CASE_DOCS,
        *zip(ids, texts),
        (None, generate_text(13, 30)),
        (9200, generate_text(5, 20)),
    ]


ROWS = generate_documents()


def shingle_set(text):
    words = split_on_whitespace(lower_ascii(text))
    return {tuple(words[n : n + 4]) for n in range(max(len(words) - 3, 1)) if words}


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def deduplicate_brute_force(rows):
    doc_shingles = [(doc_id, shingle_set(text)) for doc_id, text in rows]
    candidates = [
        (doc_id, shingles)
        for doc_id, shingles in doc_shingles
        if doc_id is not None and shingles
    ]
    edges = [
        (left_id, right_id)
        for (left_id, a), (right_id, b) in combinations(candidates, 2)
        if 100 * (overlap := len(a & b)) >= 80 * (len(a) + len(b) - overlap)
    ]
    roots = find_connected_components({doc_id for doc_id, _ in rows}, edges)
    return [
        (doc_id, len(shingles), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id, shingles in doc_shingles
    ]


def test_groups_spanning_multiple_blocks_match_brute_force(cluttered, many_partitions):
    small_block_config = SimilarityConfig(
        shingle_words=4, block_documents=10, block_shingles=100_000
    )
    result_df = group_near_duplicates(
        cluttered(ROWS), small_block_config, HammingIndex(block_signatures=16)
    )
    assert_rows(result_df, deduplicate_brute_force(ROWS))


def test_deduplication_keeps_one_row_per_group(cluttered):
    docs_df = cluttered(ROWS)
    deduplicated_df = drop_near_duplicates(docs_df, FOUR_WORD_SIMILARITY)
    assert deduplicated_df.columns == docs_df.columns
    expected = {
        row for row, result in zip(ROWS, deduplicate_brute_force(ROWS)) if result[-1]
    }
    assert_rows(deduplicated_df.select("doc_id", "text"), expected)


def test_empty_table(cluttered):
    assert group_near_duplicates(cluttered([])).collect() == []


def test_pairs_within_radius_share_a_join_key():
    rng = np.random.default_rng(0)
    for index in (HammingIndex(), HammingIndex(6, 7, 2), HammingIndex(9, 3, 0)):
        signature = rng.integers(0, 2**16, (1, index.symbols)).astype(SYMBOL_DTYPE)
        # In the worst case, mismatches are spread evenly across the chunks.
        chunks = np.arange(index.symbols).reshape(index.chunks, -1)
        for _ in range(50):
            positions = rng.permuted(rng.permutation(chunks), axis=1).T.ravel()
            for distance, should_match in (
                (index.radius, True),
                (index.radius + 1, False),
            ):
                mutated = signature.copy()
                mutated[0, positions[:distance]] ^= 1
                assert (
                    index.keys(signature) == index.keys(mutated)
                ).any() == should_match


def test_signature_distance_estimates_similarity():
    word_lists = [[f"t{seed}w{n}" for n in range(93)] for seed in range(500)]
    paired_texts = [
        " ".join(part) for words in word_lists for part in (words, words[:75])
    ]
    signatures = HammingIndex().sign(
        *FOUR_WORD_SIMILARITY.shingle_sets(pa.array(paired_texts))
    )
    distances = (signatures[::2] != signatures[1::2]).sum(axis=1)
    assert 15.3 < distances.mean() < 16.7 and 3.1 < distances.std() < 4.1


def assert_close_pairs_connected(table, signatures, index):
    nodes = range(len(signatures))
    distances = (signatures[:, None] != signatures).sum(axis=2)
    expected_edges = np.argwhere(np.triu(distances <= index.radius, k=1)).tolist()
    signatures_df = table(
        "node long, signature binary", list(enumerate(map(bytes, signatures)))
    )
    edges = find_hamming_links(signatures_df, index).collect()
    assert expected_edges and find_connected_components(
        nodes, edges
    ) == find_connected_components(nodes, expected_edges)


def test_hamming_join_components_match_brute_force(table):
    signatures = np.random.default_rng(1).integers(0, 4, (200, TINY_INDEX.symbols))
    assert_close_pairs_connected(table, signatures.astype(SYMBOL_DTYPE), TINY_INDEX)


def test_splitting_skewed_bucket_preserves_components(table, monkeypatch):
    rng = np.random.default_rng(2)
    max_block_counts = []
    signatures = rng.integers(1, 1000, (400, TINY_INDEX.symbols)).astype(SYMBOL_DTYPE)
    signatures[:, :4] = signatures[:20, 4:6] = signatures[:10, 6] = 0
    signatures[10:20, 7:] = signatures[:10, 7:]
    for row_index in range(300, 400):
        shared_positions = 4 + rng.permutation(6)[: 2 + row_index % 2]
        signatures[row_index, shared_positions] = signatures[
            row_index - 100, shared_positions
        ]

    def spy_link_groups(members_df, *args):
        max_block_counts.append(members_df.groupBy().max("blocks").first()[0])
        return link_groups(members_df, *args)

    monkeypatch.setattr(hamming_join, "link_groups", spy_link_groups)
    assert_close_pairs_connected(table, signatures, TINY_INDEX)
    assert max_block_counts[0] <= 10


def test_connected_components_of_path_and_star_graphs(table):
    shuffled_nodes = random.Random(0).sample(range(100), 100)
    edges = [
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *((n, n + 1) for n in range(200, 300)),
        *((999, n) for n in range(400, 500)),
        (700, 700),
    ]
    roots = find_connected_components({node for edge in edges for node in edge}, edges)
    result_df = connected_components(table("node long, root long", edges))
    assert_rows(
        result_df, [(node, root) for node, root in roots.items() if node != root]
    )


@pytest.mark.parametrize("index", [HammingIndex(), HammingIndex(chunks=60)])
def test_signatures_match_only_within_radius(index):
    distances = np.arange(index.symbols + 1)
    signatures = (distances[:-1] < distances[:, None]).astype(np.uint16) << 8
    is_match = index.test_among(list(signatures))
    for query, candidates in [
        (0, distances[1:]),
        (0, distances[-1:]),
        (40, distances[3::7]),
    ]:
        assert (
            is_match(query, candidates).tolist()
            == (abs(candidates - query) <= index.radius).tolist()
        )
