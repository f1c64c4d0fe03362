"""Test that incremental token counts match a full re-encoding of the edited text."""

import random
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tallyworks.llm.encoding import Encoder
from tallyworks.llm.token_counts import (
    EDITS_SCHEMA,
    CountedText,
    SegmentTree,
    apply_edits,
    count_tokens,
    apply_batch_edits,
)
from tests.comparing import assert_rows
from tests.llm.samples import DOCS, EDGE_CASE_DOCS, generate_text

DOCS_WITH_EDITS_SCHEMA = f"{DOCS}, edits {EDITS_SCHEMA}"
TEXT_FRAGMENTS = [*"   \n.,'sab1é🙂 ", " the", "'ll", "<|endof", "text|>"]


def apply_reference_edits(text, edits):
    text = text or ""
    for start, length, replacement in filter(None, edits or []):
        if start is not None:
            start = max(start, 0)
            text = (
                text[:start] + (replacement or "") + text[start + max(length or 0, 0) :]
            )
    return text


def test_counts_match_full_encoding_after_random_edits(tokenizer_path, encode):
    encoder = Encoder(Path(tokenizer_path).read_text())
    rng = random.Random(0)
    docs = [
        CountedText("", SegmentTree.from_leaves(np.zeros((0, 2)))) for _ in range(40)
    ]

    def generate_edit(text):
        replacement = "".join(
            rng.choices(TEXT_FRAGMENTS, k=rng.choice([0, 1, 1, 1, 2, 5, 500]))
        )
        return (
            rng.randint(0, len(text)),
            rng.choice([0, 0, 1, 1, 3, 40, 5000]),
            replacement,
        )

    for _ in range(100):
        edits = [[generate_edit(doc.text)] for doc in docs]
        expected = [
            apply_reference_edits(doc.text, doc_edits)
            for doc, doc_edits in zip(docs, edits)
        ]
        apply_batch_edits(encoder, docs, edits)
        assert [doc.text for doc in docs] == expected
        assert [doc.tree.n_tokens for doc in docs] == [len(encode(t)) for t in expected]


def test_persisted_trees_support_incremental_updates(
    spark, cluttered, encode, tmp_path
):
    clamped_edits = [(-4, None, "a"), (10**9, 5, " z"), (2, 3, None)]
    edge_case_edits = [None, [], [None, (None, 1, "x")], clamped_edits]
    rows = [(*row, edits) for row in EDGE_CASE_DOCS for edits in edge_case_edits]
    rows.append(
        (1, generate_text(0, 200_000), [(500_000, 2, " new words "), (0, 1, "")])
    )
    count_tokens(cluttered(rows, DOCS_WITH_EDITS_SCHEMA)).write.parquet(
        str(tmp_path / "counted")
    )
    counts_df = spark.read.parquet(str(tmp_path / "counted"))
    assert_rows(
        counts_df.select("doc_id", "n_tokens"),
        [(n, len(encode(t))) for n, t, _ in rows],
    )

    edited_df = apply_edits(counts_df)
    expected = [
        (doc_id, apply_reference_edits(text, edits)) for doc_id, text, edits in rows
    ]
    assert_rows(
        edited_df.select("doc_id", "text", "n_tokens", "kept"),
        [(doc_id, text, len(encode(text)), "extra") for doc_id, text in expected],
    )
    assert edited_df.filter("doc_id = 1").first().reencoded_chars < 400


def test_rebuilds_missing_tree_and_rejects_stale_tree(table, encode):
    counts_df = count_tokens(
        table(DOCS_WITH_EDITS_SCHEMA, [(1, "some text", [(0, 4, "some other")])])
    )
    rebuilt_df = apply_edits(counts_df.withColumn("tree", F.lit(None).cast("binary")))
    assert_rows(
        rebuilt_df.select("n_tokens", "tokens_added"),
        [(len(encode("some other text")), 1)],
    )
    with pytest.raises(PythonException, match="changed after"):
        apply_edits(counts_df.withColumn("text", F.lit("shorter"))).collect()


def test_empty_table(cluttered):
    assert (
        apply_edits(count_tokens(cluttered([], DOCS_WITH_EDITS_SCHEMA))).collect() == []
    )
