"""Test the jobs on the sample tables against reference SQL or row-by-row Python results."""

import html
import re
import struct
import zlib
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest

from tallyworks.llm import jobs
from tallyworks.plans.catalog import get_reference_sql
from tallyworks.sources.tables import table_path
from tests.comparing import SPARK_TYPES, assert_rows


def read_sorted_rows(data_dir, table_name, *columns):
    arrow_table = pq.read_table(table_path(data_dir, table_name), columns=list(columns))
    return sorted(zip(*arrow_table.to_pydict().values()))


def crc32(ids):
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))


@pytest.fixture(scope="module")
def token_ids(sample_dir, encode):
    return {
        doc_id: encode(text)
        for doc_id, text in read_sorted_rows(sample_dir, "documents", "doc_id", "text")
    }


@pytest.mark.parametrize(
    "job", [jobs.url_verdicts, jobs.duplicate_groups, jobs.benchmark_overlap]
)
def test_job_matches_reference_sql(spark, sample_dir, job):
    with duckdb.connect() as connection:
        for name in ("documents", "pages", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{table_path(sample_dir, name)}'"
            )
        reference = connection.sql(get_reference_sql(job))
        dtypes = [
            (name, SPARK_TYPES[str(dtype)]) for name, dtype, *_ in reference.description
        ]
        expected = reference.fetchall()
    result_df = job(spark, sample_dir)
    assert result_df.dtypes == dtypes
    assert_rows(result_df, expected)


def test_shards_contain_all_documents_in_order(spark, sample_dir, token_ids):
    expected, offset = [], 0
    for doc_id, ids in token_ids.items():
        expected.append((doc_id, offset, len(ids) + 1, crc32([*ids, 2])))
        offset += len(ids) + 1
    assert_rows(jobs.shard_tokens(spark, sample_dir), expected)


def test_packing_preserves_all_tokens_with_little_padding(spark, sample_dir, token_ids):
    token_counts, sequence_ids = Counter(), set()
    for chunk in jobs.pack_corpus(spark, sample_dir).collect():
        ids = [*token_ids[chunk.doc_id], 0]
        assert chunk.ids_crc32 == crc32(ids[chunk.start : chunk.start + chunk.length])
        token_counts[chunk.doc_id] += chunk.length
        sequence_ids.add(chunk.sequence_id)
    assert token_counts == {doc_id: len(ids) + 1 for doc_id, ids in token_ids.items()}
    assert token_counts.total() > 0.99 * 1024 * len(sequence_ids)


def test_extracts_article_text_from_pages(spark, sample_dir):
    expected = []
    for page_id, url, page_html in read_sorted_rows(
        sample_dir, "pages", "page_id", "url", "html"
    ):
        article = (page_html or "").partition("<article>")[2].partition("</article>")[0]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    assert_rows(jobs.extract_page_texts(spark, sample_dir), expected)


def test_model_is_fit_only_on_training_folds(spark, sample_dir):
    scored = jobs.train_and_score_documents(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 7 == 2) for row in scored
    )
    training, held_out = (
        [row for row in scored if row.held_out == flag] for flag in (False, True)
    )
    assert {row.train_tokens for row in scored} == {
        sum(row.n_tokens for row in training)
    }
    assert all(row.n_known == row.n_tokens for row in training)
    assert any(row.n_known < row.n_tokens for row in held_out)
    assert sum(row.score for row in held_out) > sum(row.base_score for row in held_out)


def test_all_pages_round_trip_through_archives(spark, sample_dir):
    pages = read_sorted_rows(sample_dir, "pages", "page_id", "html")
    records_df = jobs.archive_pages(spark, sample_dir).select(
        "page_id", "payload_bytes"
    )
    assert_rows(
        records_df,
        [(page_id, len((page_html or "").encode())) for page_id, page_html in pages],
    )
