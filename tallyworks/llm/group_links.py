"""Link similar members within groups of any size, without materializing all pairs.

The links form the same connected components as an all-pairs comparison within each group, but a
task emits at most one link per member and skips pairs that are already connected.

A group that fits in one block is handled by a single task. Larger groups take two passes. First,
each block is compared with the group's anchors. Members connected to the anchor with the largest
component form the core, which needs no further internal comparisons. Then each non-core block is
compared with every other block.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.batches import Batches, slice_batches, map_batches, rows_to_columns
from tallyworks.llm.rows import materialize_and_coalesce

Test = Callable[[int, np.ndarray], np.ndarray]

_NUM_ANCHORS = 8
_TILE_KEYS = ["group", "left", "right"]


class Matcher(Protocol):
    """Interface for deciding whether two members are similar."""

    def decode(self, payloads: pa.Array) -> Sequence[np.ndarray]:
        """Decode stored payloads into the items to compare."""

    def test_among(self, items: Sequence[np.ndarray]) -> Test:
        """Return a function that maps a query index and candidate indices to a similarity mask.

        The candidate indices must be non-empty and in ascending order.
        """


def _find_local_components(
    seeds: Sequence[int], n_left: int, is_diagonal: bool, is_similar: Test
) -> np.ndarray:
    """Label each member with the lowest index in its component. Equal seeds start connected."""
    first_index_by_seed: dict[int, int] = {}
    labels = np.array(
        [
            first_index_by_seed.setdefault(seed, index)
            for index, seed in enumerate(seeds)
        ]
    )
    for member in range(n_left):
        start = member + 1 if is_diagonal else n_left
        candidates = start + np.flatnonzero(labels[start:] != labels[member])
        if len(candidates) and len(
            matches := candidates[is_similar(member, candidates)]
        ):
            merge_mask = np.zeros(len(labels), bool)
            merge_mask[labels[matches]] = merge_mask[labels[member]] = True
            labels[merge_mask[labels]] = merge_mask.argmax()
            if not labels.any():
                break
    return labels


def _link_tiles(
    assignments: DataFrame, payloads: DataFrame, matcher: Matcher
) -> DataFrame:
    """Compare each tile's left and right blocks and return each assigned node's local ``root``."""

    def iter_members(batches: Batches) -> Iterator[tuple]:
        for batch in slice_batches(batches, "payload"):
            tile_keys = zip(*(batch[name].to_numpy().tolist() for name in _TILE_KEYS))
            columns = (
                batch[name].to_numpy().tolist() for name in ("block", "node", "seed")
            )
            yield from zip(tile_keys, *columns, matcher.decode(batch["payload"]))

    def iter_links(batches: Batches) -> Iterator[tuple]:
        for (group, left, right), tile_rows in groupby(
            iter_members(batches), itemgetter(0)
        ):
            _, blocks, nodes, seeds, items = zip(*tile_rows)
            labels = _find_local_components(
                seeds, blocks.count(left), left == right, matcher.test_among(items)
            )
            yield from (
                (group, node, nodes[label])
                for node, label in zip(nodes, labels.tolist())
            )

    sorted_members = (
        assignments.join(payloads, "node")
        .repartition(*_TILE_KEYS)
        .sortWithinPartitions(*_TILE_KEYS, "block", "turn", "node")
    )
    schema = "group long, node long, root long"
    return map_batches(
        sorted_members, lambda batches: rows_to_columns(iter_links(batches)), schema
    )


def with_block_counts(members: DataFrame) -> DataFrame:
    """Add the number of ``blocks`` in each member's group, and drop singleton groups.

    ``members`` has ``group``, ``node`` and ``weight``, the fraction of a block the member occupies.
    """
    members = materialize_and_coalesce(members)
    group_sizes = members.groupBy("group").agg(
        F.expr("ceil(sum(least(weight, 1))) AS blocks"), F.count("*").alias("size")
    )
    return materialize_and_coalesce(
        members.join(
            materialize_and_coalesce(group_sizes.filter("size > 1").drop("size")),
            "group",
        )
    )


def _assign_anchor_tiles(members: DataFrame) -> DataFrame:
    """Hash members into blocks, and replicate anchors to the start of each block in their group."""
    anchors = (
        members.filter("blocks > 1")
        .groupBy("group", "blocks", F.pmod(F.hash("node"), F.lit(_NUM_ANCHORS)))
        .agg(F.expr("min(struct(rank, node)).node AS node"))
    )
    assignments = members.selectExpr(
        "group", "node", "1 AS turn", "pmod(xxhash64(node), blocks) AS block"
    )
    anchor_replicas = anchors.selectExpr(
        "group", "node", "0", "explode(sequence(0, blocks - 1))"
    )
    return assignments.union(anchor_replicas).selectExpr(
        "*", "block AS left", "block AS right", "node AS seed"
    )


def _assign_non_core_tiles(members: DataFrame, anchor_links: DataFrame) -> DataFrame:
    """Number non-core blocks before core blocks, and pair each non-core block with all later ones."""
    seeds = anchor_links.groupBy("group", "node").agg(F.min("root").alias("seed"))
    seeded = materialize_and_coalesce(
        members.select("group", "node", "weight").join(seeds, ["group", "node"])
    )
    # If two anchors are connected in any block, merge their components across all blocks.
    seed_parents = seeded.selectExpr("group", "node AS seed", "seed AS leader")
    with_parents = seeded.join(seed_parents, ["group", "seed"])
    seeded = materialize_and_coalesce(
        with_parents.selectExpr("group", "node", "weight", "leader AS seed")
    )
    component_weights = seeded.groupBy("group", "seed").agg(
        F.expr("sum(least(weight, 1)) AS weight")
    )
    block_layout = component_weights.groupBy("group").agg(
        F.expr("max_by(seed, struct(weight, seed)) AS core"),
        F.expr("if(count(*) > 1, ceil(sum(weight) - max(weight)), 0) AS outer_blocks"),
        F.expr("ceil(max(weight)) AS core_blocks"),
    )
    block_expr = """if(seed = core, outer_blocks + pmod(xxhash64(node), core_blocks),
                  pmod(xxhash64(node), outer_blocks)) AS block"""
    paired_blocks_expr = (
        "sequence(0, outer_blocks + if(seed = core, 0, core_blocks) - 1)"
    )
    return (
        seeded.join(
            materialize_and_coalesce(block_layout.filter("outer_blocks > 0")), "group"
        )
        .selectExpr(
            "group",
            "node",
            "0 AS turn",
            "seed",
            block_expr,
            f"explode({paired_blocks_expr}) AS partner",
        )
        .selectExpr(
            "*", "least(block, partner) AS left", "greatest(block, partner) AS right"
        )
        .drop("partner")
    )


def link_groups(members: DataFrame, payloads: DataFrame, matcher: Matcher) -> DataFrame:
    """Return links between ``node`` and ``root`` that connect all similar members of each group.

    ``members`` comes from ``with_block_counts`` and also has ``rank``; anchors are chosen among the
    lowest ranks. ``payloads`` has ``node`` and ``payload``. No task holds more than two blocks.
    """
    links = _link_tiles(_assign_anchor_tiles(members), payloads, matcher)
    if not (large_group_members := members.filter("blocks > 1")).isEmpty():
        links = materialize_and_coalesce(links)
        assignments = _assign_non_core_tiles(large_group_members, links)
        links = links.union(_link_tiles(assignments, payloads, matcher))
    return links.filter("node <> root").select("node", "root")
