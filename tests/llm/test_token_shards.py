"""Test token shard round trips and corruption detection."""

import io
from collections import Counter
from itertools import accumulate

import pytest
import zstandard

from tallyworks.errors import CheckFailed
from tallyworks.llm.seekable import ShardReader, ShardWriter
from tallyworks.llm.token_shards import read_token_shards, write_token_shards
from tests.llm.samples import EDGE_CASE_DOCS, generate_text, unpack_ids

ROWS = [
    *EDGE_CASE_DOCS,
    *((n, generate_text(n, 5 * n)) for n in range(60)),
    (77, generate_text(77, 200_000)),
]


def collect_sorted_rows(df):
    rows = [(r.doc_id, r.start, r.n_tokens, unpack_ids(r.ids)) for r in df.collect()]
    return sorted(rows, key=lambda row: row[1])


def build_small_shard():
    stream = io.BytesIO()
    writer = ShardWriter(stream, id_bytes=2, level=1)
    for doc_id in (None, 1, 2):
        writer.add(doc_id, bytes(range(40)))
    writer.finish()
    return stream.getvalue()


def test_round_trip_with_full_scan_and_id_lookup(
    spark, cluttered, table, encode, tmp_path, many_partitions
):
    output_dir = tmp_path / "odd name 100%"
    manifest = write_token_shards(cluttered(ROWS), str(output_dir), end_id=2)
    expected, start = [], 0
    for doc_id, text in sorted(
        ROWS, key=lambda r: (r[0] is not None, r[0], r[1] or "")
    ):
        token_ids = encode(text) + [2]
        expected.append((doc_id, start, len(token_ids), token_ids))
        start += len(token_ids)
    assert len(manifest) > 1
    assert collect_sorted_rows(read_token_shards(spark, str(output_dir))) == expected

    requested_ids_df = table("doc_id long", [-5, 3, 3, 41, 9100, 555, 2**62 + 1, None])
    selected_rows = collect_sorted_rows(
        read_token_shards(spark, str(output_dir), requested_ids_df)
    )
    assert selected_rows == [row for row in expected if row[0] in (-5, 3, 41, 9100)]


def test_shard_count_scales_with_corpus_size(
    spark, cluttered, tmp_path, many_partitions
):
    docs_df = cluttered([(n, generate_text(n, 3)) for n in range(120)])
    manifest = write_token_shards(docs_df, str(tmp_path), end_id=2, shard_documents=10)
    assert len(manifest) == 12 and max(shard["n_documents"] for shard in manifest) <= 12
    assert [
        row[0] for row in collect_sorted_rows(read_token_shards(spark, str(tmp_path)))
    ] == [*range(120)]


@pytest.mark.parametrize("hot_id", [None, 7])
@pytest.mark.parametrize("n_texts", [1, 120])
def test_hot_key_is_split_across_shards(
    spark, cluttered, table, encode, tmp_path, many_partitions, hot_id, n_texts
):
    rows = [(hot_id, f"{generate_text(0, 30)} {n % n_texts}") for n in range(120)] + [
        (3, "a"),
        (9, "b"),
    ]
    docs_df = cluttered(rows).repartition(12)
    manifest = write_token_shards(docs_df, str(tmp_path), end_id=2, shard_documents=20)
    assert max(shard["n_documents"] for shard in manifest) <= 30

    stored_rows = collect_sorted_rows(read_token_shards(spark, str(tmp_path)))
    doc_ids, starts, token_counts, token_ids = zip(*stored_rows)
    assert list(doc_ids) == sorted(doc_ids, key=lambda doc_id: doc_id or 0)
    assert list(starts) == list(accumulate(token_counts[:-1], initial=0))
    expected = Counter((doc_id, (*encode(text), 2)) for doc_id, text in rows)
    assert Counter(zip(doc_ids, map(tuple, token_ids))) == expected
    selected_df = read_token_shards(spark, str(tmp_path), table("doc_id long", [7, 9]))
    assert collect_sorted_rows(selected_df) == [
        row for row in stored_rows if row[0] in (7, 9)
    ]


def test_empty_table(spark, cluttered, tmp_path):
    assert write_token_shards(cluttered([]), str(tmp_path), end_id=2) == []
    assert read_token_shards(spark, str(tmp_path)).collect() == []


def test_rejects_non_empty_output_directory(cluttered, tmp_path):
    (tmp_path / "earlier").touch()
    with pytest.raises(FileExistsError):
        write_token_shards(cluttered([]), str(tmp_path), end_id=2)


def test_shard_is_readable_by_standard_zstd_reader():
    reader = zstandard.ZstdDecompressor().stream_reader(
        build_small_shard(), read_across_frames=True
    )
    assert reader.read() == 3 * bytes(range(40))


def test_corruption_is_isolated_to_affected_frame():
    # Flip one bit to simulate corruption.
    corrupted = bytearray(build_small_shard())
    corrupted[30] ^= 1
    reader = ShardReader(io.BytesIO(corrupted), "shard")
    (frame,) = reader.frames_of(2)
    assert reader.document(frame)[:2] == (2, 40)
    with pytest.raises(CheckFailed, match="frame 0"):
        reader.document(0)


def test_rejects_truncated_shard_and_corrupt_index():
    shard = build_small_shard()
    for corrupted in (b"", shard[:-1], shard[5:], shard[:-70] + b"\xff" + shard[-69:]):
        with pytest.raises(CheckFailed):
            ShardReader(io.BytesIO(corrupted), "shard")
