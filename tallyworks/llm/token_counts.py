"""Exact token counts, updated incrementally after edits without re-encoding the whole document.

Each document has a segment tree. Its leaves are runs of pre-tokens, and every node stores the
character and token counts of its subtree. An edit locates the affected leaves by character offset,
re-encodes only those, and updates their ancestors. The tree is serialized to a binary column, so it
can be stored with the text and reused by a later job.
"""

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tallyworks.llm.batches import (
    make_arrow_udf,
    split_segments,
    slice_bounds,
    sum_segments,
)
from tallyworks.llm.encoding import SPLIT_CONTEXT, Encoder, broadcast_encoder

EDITS_SCHEMA = "array<struct<start: long, length: long, replacement: string>>"

_SEGMENTS_PER_LEAF = 16
_MAX_MERGED_LEAF_CHARS = 512
_CHARS, _TOKENS = 0, 1
_SUM_DTYPE = np.dtype("<u4")
_COUNT_RESULT_TYPE = pa.struct({"tree": pa.binary(), "n_tokens": pa.int64()})
_EDIT_STATS_TYPE = pa.struct(
    {"tokens_added": pa.int64(), "reencoded_chars": pa.int64()}
)
_EDIT_RESULT_TYPE = pa.struct(
    [("text", pa.string()), *_COUNT_RESULT_TYPE, *_EDIT_STATS_TYPE]
)


class SegmentTree:
    """Tree of character and token counts. Node 1 is the root; node n has children 2n and 2n + 1."""

    def __init__(self, nodes: np.ndarray) -> None:
        self._nodes = nodes

    @classmethod
    def from_leaves(cls, leaves: np.ndarray) -> "SegmentTree":
        """Build a tree from rows of (character count, token count)."""
        width = 1 << max(len(leaves) - 1, 0).bit_length()
        nodes = np.zeros((2 * width, 2), _SUM_DTYPE)
        nodes[width : width + len(leaves)] = leaves
        while width := width // 2:
            children = nodes[2 * width : 4 * width]
            np.add(children[::2], children[1::2], out=nodes[width : 2 * width])
        return cls(nodes)

    @classmethod
    def from_bytes(cls, data: bytes) -> "SegmentTree":
        """Deserialize a tree produced by ``to_bytes``."""
        return cls(np.frombuffer(data, _SUM_DTYPE).reshape(-1, 2).copy())

    def to_bytes(self) -> bytes:
        """Serialize the tree for storage in a binary column."""
        return self._nodes.tobytes()

    @property
    def n_chars(self) -> int:
        """Total number of code points in the text."""
        return self._nodes.item(1, _CHARS)

    @property
    def n_tokens(self) -> int:
        """Total number of tokens in the text."""
        return self._nodes.item(1, _TOKENS)

    def leaf_at(self, position: int) -> tuple[int, int, int]:
        """Return (node, start, end) of the leaf at a character position, clamped to the text."""
        position = min(max(position, 0), self.n_chars - 1)
        node = 1
        start = 0
        first_leaf = len(self._nodes) // 2
        while node < first_leaf:
            node *= 2
            if position >= (middle := start + self._nodes.item(node, _CHARS)):
                node, start = node + 1, middle
        return node, start, start + self._nodes.item(node, _CHARS)

    def replace(self, first: int, last: int, leaves: np.ndarray) -> None:
        """Replace leaves ``first`` through ``last`` (inclusive) and update their ancestors.

        Overflow leaves are merged into the last slot. If the merged leaf would be too large, the
        tree is rebuilt from its leaves instead, which needs no re-encoding.
        """
        nodes, n_slots = self._nodes, last + 1 - first
        if len(leaves) > n_slots:
            merged = leaves[n_slots - 1 :].sum(axis=0)
            if merged[_CHARS] > _MAX_MERGED_LEAF_CHARS:
                leaves = np.vstack(
                    [nodes[len(nodes) // 2 : first], leaves, nodes[last + 1 :]]
                )
                self._nodes = self.from_leaves(leaves[leaves[:, _CHARS] > 0])._nodes
                return
            leaves = np.vstack([leaves[: n_slots - 1], merged])
        nodes[first : last + 1] = 0
        nodes[first : first + len(leaves)] = leaves
        while first > 1:
            first, last = first // 2, last // 2
            children = nodes[2 * first : 2 * last + 2]
            np.add(children[::2], children[1::2], out=nodes[first : last + 1])


def _build_leaves(encoder: Encoder, texts: pa.Array) -> list[np.ndarray]:
    """Return each text's character and token counts per run of pre-token segments."""
    segments = encoder.segments(texts)
    char_counts = pc.utf8_length(segments.texts.view(pa.large_string())).to_numpy()
    token_counts = pc.binary_length(segments.ids).to_numpy() // encoder.id_type.itemsize
    bounds, leaf_offsets = split_segments(segments.offsets, _SEGMENTS_PER_LEAF)
    leaves = np.column_stack(
        [sum_segments(char_counts, bounds), sum_segments(token_counts, bounds)]
    )
    return [leaves[start:end] for start, end in pairwise(leaf_offsets.tolist())]


class CountedText:
    """A text, its segment tree and a running count of the characters re-encoded by edits."""

    def __init__(self, text: str, tree: SegmentTree) -> None:
        if tree.n_chars != len(text):
            raise ValueError("a text was changed after its tree was built")
        self.text = text
        self.tree = tree
        self.reencoded_chars = 0

    def splice(self, start: int, length: int, replacement: str) -> tuple[int, int, str]:
        """Edit the text and return the first and last leaf to replace, plus their new text.

        The region is padded so that neither of its split boundaries depends on a changed character.
        """
        start = min(max(start, 0), len(self.text))
        end = min(start + max(length, 0), len(self.text))
        first, region_start, _ = self.tree.leaf_at(start - SPLIT_CONTEXT - 1)
        last, _, region_end = self.tree.leaf_at(end + SPLIT_CONTEXT - 1)
        region = self.text[region_start:start] + replacement + self.text[end:region_end]
        self.text = self.text[:start] + replacement + self.text[end:]
        self.reencoded_chars += len(region)
        return first, last, region


def apply_batch_edits(
    encoder: Encoder, texts: list[CountedText], edits: list[list[tuple]]
) -> None:
    """Apply each text's edits in order, encoding the n-th edits of all texts in one batch."""
    pending, edit_idx = list(zip(texts, edits)), 0
    while pending := [
        (text, text_edits) for text, text_edits in pending if edit_idx < len(text_edits)
    ]:
        first_nodes, last_nodes, regions = zip(
            *(text.splice(*text_edits[edit_idx]) for text, text_edits in pending)
        )
        new_leaves = _build_leaves(encoder, pa.array(regions, pa.large_string()))
        for (text, _), first, last, leaves in zip(
            pending, first_nodes, last_nodes, new_leaves
        ):
            text.tree.replace(first, last, leaves)
        edit_idx += 1


def _with_computed_fields(
    docs: DataFrame,
    input_col: Column,
    func: Callable[[pa.Array], list[tuple]],
    result_type: pa.DataType,
) -> DataFrame:
    """Apply ``func`` to slices of a struct with a ``text`` field and add its results as columns."""

    def process_batch(batch: pa.Array) -> pa.Array:
        chunks = (
            func(batch[start:end]) for start, end in slice_bounds(batch.field("text"))
        )
        return pa.concat_arrays([pa.array(chunk, result_type) for chunk in chunks])

    result = make_arrow_udf(
        docs.sparkSession, process_batch, from_arrow_type(result_type).simpleString()
    )(input_col)
    return docs.withColumns({field.name: result[field.name] for field in result_type})


def count_tokens(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Encode each ``text`` once in full and add the ``tree`` and ``n_tokens`` columns.

    A null or empty text has 0 tokens. Rows are counted independently, regardless of ids or
    duplicates, and empty input returns no rows. Existing ``tree`` and ``n_tokens`` columns are
    overwritten; all others pass through.
    """
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)

    def count_batch(rows: pa.Array) -> list[tuple]:
        trees = map(
            SegmentTree.from_leaves, _build_leaves(get_encoder(), rows.field("text"))
        )
        return [(tree.to_bytes(), tree.n_tokens) for tree in trees]

    return _with_computed_fields(
        docs, F.expr("struct(string(text) AS text)"), count_batch, _COUNT_RESULT_TYPE
    )


def apply_edits(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Apply ``edits`` to the output of ``count_tokens``. Both must use the same tokenizer.

    ``edits`` is an array of (start, length, replacement), applied in order. Positions are 0-based
    code point offsets into the result of the previous edit. Updates ``text``, ``tree`` and
    ``n_tokens``, and sets ``tokens_added`` and ``reencoded_chars``; other columns pass through.

    Ranges are clamped to the text. A null text or replacement is treated as empty, a null length as
    0, and a null array, edit or start as a no-op. A null tree is first built from the text. The job
    fails if a tree's character count does not match its text. Empty input returns no rows.
    """
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)

    def edit_batch(rows: pa.Array) -> list[tuple]:
        texts_without_tree = rows.field("text").filter(rows.field("tree").is_null())
        new_trees = map(
            SegmentTree.from_leaves, _build_leaves(get_encoder(), texts_without_tree)
        )
        texts, edits = [], []
        for row in rows.to_pylist():
            tree = (
                next(new_trees)
                if row["tree"] is None
                else SegmentTree.from_bytes(row["tree"])
            )
            texts.append(CountedText(row["text"] or "", tree))
            valid_edits = (
                e for e in row["edits"] or () if e and e["start"] is not None
            )
            edits.append(
                [
                    (e["start"], e["length"] or 0, e["replacement"] or "")
                    for e in valid_edits
                ]
            )
        old_counts = [text.tree.n_tokens for text in texts]
        apply_batch_edits(get_encoder(), texts, edits)
        return [
            (
                t.text,
                t.tree.to_bytes(),
                t.tree.n_tokens,
                t.tree.n_tokens - old,
                t.reencoded_chars,
            )
            for t, old in zip(texts, old_counts)
        ]

    input_col = F.expr(
        f"struct(string(text) AS text, tree, cast(edits AS {EDITS_SCHEMA}) AS edits)"
    )
    return _with_computed_fields(docs, input_col, edit_batch, _EDIT_RESULT_TYPE)
