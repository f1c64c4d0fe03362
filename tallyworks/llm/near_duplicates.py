"""Group near-duplicate documents by the Jaccard similarity of their word shingles.

1. Compute each document's shingle set fingerprint and b-bit MinHash signature in a single pass.
2. Link documents with identical sets directly, keeping one representative for the later steps.
3. Cluster similar signatures into candidate groups with a Hamming join.
4. Fetch text only for the candidates, and verify every link against the full shingle sets.

Shingles are compared by 64-bit hashes and whole sets by 128-bit hashes.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tallyworks.llm.batches import (
    Batches,
    Columns,
    binary_array,
    slice_batches,
    map_batches,
    lengths_to_offsets,
    expand_ranges,
    sum_segments,
)
from tallyworks.llm.components import connected_components
from tallyworks.llm.group_links import Test, link_groups, with_block_counts
from tallyworks.llm.hamming_join import HammingIndex, find_hamming_links
from tallyworks.llm.rows import (
    TEXTS_PER_TASK,
    with_join_hint,
    select_id_and_text,
    materialize_and_coalesce,
)
from tallyworks.llm.words import WHITESPACE_LOWER_TABLE, WordBatch, mix64


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size, Jaccard threshold and block size limits for candidate groups."""

    shingle_words: int = 5
    min_percent: int = 80
    block_documents: int = 256
    block_shingles: int = 1_000_000

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct shingle hashes as a flat array with offsets."""
        hashes, offsets = WordBatch(texts, WHITESPACE_LOWER_TABLE).shingles(
            self.shingle_words
        )
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        is_first = np.concatenate([[True], hashes[1:] != hashes[:-1], [True]])
        is_first[offsets] = True
        is_first = is_first[: len(hashes)]
        return hashes[is_first], lengths_to_offsets(sum_segments(is_first, offsets))

    def decode(self, payloads: pa.Array) -> list[np.ndarray]:
        """Return the shingle set of each text."""
        hashes, offsets = self.shingle_sets(payloads)
        return np.split(hashes, offsets[1:-1])

    def test_among(self, items: Sequence[np.ndarray]) -> Test:
        """Build a predicate flagging sets that meet the exact Jaccard threshold with an anchor."""
        sizes = np.array([len(item) for item in items])
        ids, distinct_hashes = pd.factorize(np.concatenate(items))
        is_shared = np.bincount(ids)[ids] > 1
        n_shared = sum_segments(is_shared, lengths_to_offsets(sizes))
        ids, offsets = ids[is_shared], lengths_to_offsets(n_shared)
        anchor_by_shingle = np.full(len(distinct_hashes), -1)

        def meets_threshold(
            overlap: np.ndarray, anchor: int, others: np.ndarray
        ) -> np.ndarray:
            return 100 * overlap >= self.min_percent * (
                sizes[anchor] + sizes[others] - overlap
            )

        def check_similarity(anchor: int, others: np.ndarray) -> np.ndarray:
            is_similar = meets_threshold(
                np.minimum(n_shared[anchor], n_shared[others]), anchor, others
            )
            if len(candidates := others[is_similar]):
                anchor_by_shingle[ids[offsets[anchor] : offsets[anchor + 1]]] = anchor
                in_anchor = (
                    anchor_by_shingle[
                        ids[expand_ranges(offsets[candidates], n_shared[candidates])]
                    ]
                    == anchor
                )
                overlap = sum_segments(
                    in_anchor, lengths_to_offsets(n_shared[candidates])
                )
                is_similar[is_similar] = meets_threshold(overlap, anchor, candidates)
            return is_similar

        return check_similarity


def _compute_signatures(
    docs: DataFrame, config: SimilarityConfig, index: HammingIndex
) -> DataFrame:
    def hash_batches(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches, "text"):
            hashes, offsets = config.shingle_sets(batch["text"])
            fingerprints = [
                xxh3_128_digest(hashes[start:end])
                for start, end in pairwise(offsets.tolist())
            ]
            signature_offsets = np.arange(len(offsets)) * index.symbols
            signatures = binary_array(
                index.sign(hashes, offsets).ravel(), signature_offsets
            )
            yield batch["doc_id"], np.diff(offsets), fingerprints, signatures

    schema = "node long, n_shingles long, fingerprint binary, signature binary"
    return materialize_and_coalesce(
        map_batches(select_id_and_text(docs), hash_batches, schema)
    )


def _rank_by_unique_shingles(
    members_df: DataFrame, texts_df: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Rank members of large candidate groups by the fraction of shingles unique to each member.

    Members with the lowest fraction are closest to the common original and make the best anchors.
    Those with too many unique shingles to meet the threshold are pruned without any comparison.
    """

    def count_shingles(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches, "payload"):
            hashes, offsets = config.shingle_sets(batch["payload"])
            groups, versions = (
                np.repeat(batch[name].to_numpy(), np.diff(offsets))
                for name in ("group", "version")
            )
            keys = (hashes ^ mix64(groups.view(np.uint64))).view(np.int64)
            keys, first_indices, doc_counts = np.unique(
                keys, return_index=True, return_counts=True
            )
            yield keys, versions[first_indices], doc_counts

    versions_df = members_df.join(texts_df, "node").withColumn(
        "version", F.xxhash64("node", "payload")
    )
    versions_df = materialize_and_coalesce(versions_df, TEXTS_PER_TASK)
    shingles_df = map_batches(
        versions_df, count_shingles, "shingle long, version long, holders long"
    )
    unique_counts_df = (
        shingles_df.groupBy("shingle")
        .agg(F.min("version").alias("version"), F.sum("holders").alias("holders"))
        .where("holders = 1")
        .groupBy("version")
        .count()
    )
    return (
        versions_df.drop("payload")
        .join(unique_counts_df, "version", "left")
        .groupBy(members_df.columns)
        .agg(F.expr("min(nvl(count, 0)) AS own"))
        .where(f"100 * own <= {100 - config.min_percent} * n_shingles")
        .selectExpr(*members_df.columns, "own / n_shingles AS rank")
    )


def _verify_candidates(
    docs: DataFrame,
    distinct_sets_df: DataFrame,
    config: SimilarityConfig,
    index: HammingIndex,
) -> DataFrame:
    candidates_df = connected_components(find_hamming_links(distinct_sets_df, index))
    weight = F.greatest(
        F.lit(1 / config.block_documents), F.col("n_shingles") / config.block_shingles
    )
    members_df = with_block_counts(
        candidates_df.selectExpr("root AS group", "explode(array(node, root)) AS node")
        .distinct()
        .join(
            distinct_sets_df.groupBy("node").agg(
                F.max("n_shingles").alias("n_shingles")
            ),
            "node",
        )
        .withColumn("weight", weight)
    )
    texts_df = docs.selectExpr("bigint(doc_id) AS node", "string(text) AS payload")
    texts_df = texts_df.join(with_join_hint(members_df.select("node")), "node", "semi")
    texts_df = materialize_and_coalesce(texts_df.distinct(), TEXTS_PER_TASK)
    ranked_df = members_df.where("blocks = 1").withColumn("rank", F.lit(0.0))
    if not (large_groups_df := members_df.where("blocks > 1")).isEmpty():
        eligible_df = materialize_and_coalesce(
            _rank_by_unique_shingles(large_groups_df, texts_df, config)
        )
        ranked_df = ranked_df.unionByName(eligible_df)
    return link_groups(ranked_df, texts_df, config)


def _find_roots(
    docs: DataFrame,
    signatures_df: DataFrame,
    config: SimilarityConfig,
    index: HammingIndex,
) -> DataFrame:
    """Return ``node`` and ``root`` for every document except the lowest id in each group."""
    valid_df = signatures_df.where("node IS NOT NULL AND n_shingles > 0")
    distinct_sets_df = materialize_and_coalesce(
        valid_df.groupBy("fingerprint", "n_shingles", "signature").agg(
            F.min("node").alias("node"), F.count("*").alias("copies")
        )
    )
    representatives_df = distinct_sets_df.where("copies > 1").selectExpr(
        "fingerprint", "node AS root"
    )
    exact_links_df = valid_df.join(representatives_df, "fingerprint").select(
        "node", "root"
    )
    return connected_components(
        exact_links_df.union(_verify_candidates(docs, distinct_sets_df, config, index))
    )


def group_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    index: HammingIndex = HammingIndex(),
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle size
    forms a single shingle. ``component_id`` is the lowest ``doc_id`` in the connected component,
    and that document is the one kept. The similarity threshold is inclusive.
    For a threshold well below 80 percent, use an ``index`` with shorter chunks.

    Texts that are null or have no words have no shingles and are never linked. Rows with a null
    ``doc_id`` are never linked either; they are kept, with a null ``component_id``. Rows sharing a
    ``doc_id`` are versions of one document, and a link to any version applies to all of them.
    Empty input returns no rows. Other columns are ignored.
    """
    signatures_df = _compute_signatures(docs, config, index)
    return signatures_df.join(
        _find_roots(docs, signatures_df, config, index), "node", "left"
    ).selectExpr(
        "node AS doc_id",
        "n_shingles",
        "nvl(root, node) AS component_id",
        "root IS NULL AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    index: HammingIndex = HammingIndex(),
) -> DataFrame:
    """Return the rows that ``group_near_duplicates`` keeps, with all their columns.

    The result is also deduplicated on ``doc_id`` and ``text``.
    """

    def filter_by_id(df: DataFrame, nodes_df: DataFrame, how: str) -> DataFrame:
        ids_df = with_join_hint(nodes_df.select("node"))
        return df.join(
            ids_df, F.col("doc_id").cast("long").eqNullSafe(ids_df["node"]), how
        )

    signatures_df = _compute_signatures(docs, config, index)
    retained_df = filter_by_id(
        docs, _find_roots(docs, signatures_df, config, index), "anti"
    )
    duplicate_ids_df = materialize_and_coalesce(
        signatures_df.groupBy("node").count().where("count > 1")
    )
    if duplicate_ids_df.isEmpty():
        return retained_df
    deduplicated_df = filter_by_id(
        retained_df, duplicate_ids_df, "semi"
    ).dropDuplicates(["doc_id", "text"])
    return filter_by_id(retained_df, duplicate_ids_df, "anti").union(deduplicated_df)
