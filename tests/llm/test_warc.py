"""Test WARC archive round trips and corruption detection."""

import base64
import gzip
import hashlib
import io

import pytest
from pyspark.errors import PythonException

from tallyworks.errors import CheckFailed
from tallyworks.llm.warc import read_warc, write_warc
from tallyworks.llm.warc_records import gzip_record, read_records
from tests.comparing import assert_rows
from tests.llm.samples import PAGES, generate_text

# The pages, the nested WARC record and all corrupted inputs are synthetic test data.
NESTED_RECORD = "WARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
ROWS = [
    (1, "http://example.org/a", "<p>é🙂</p>"),
    (7, "http://example.org/b", "<p>é🙂</p>"),
    (7, "http://example.org/b", "<p>é🙂</p>"),
    (None, None, "<p>é🙂</p>"),
    (2, "", None),
    (3, "http://example.org/\r\nWARC-Type: revisit", ""),
    (4, "http://example.org/ü", NESTED_RECORD),
    (5, "http://example.org/long", generate_text(0, 600_000)),
    (None, None, "no id"),
    (None, None, "no id"),
    *((n, "http://example.org/hot", "not found") for n in range(100, 400)),
]


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def record(block, **headers):
    return gzip_record({"WARC-Type": "resource", **headers}, block, level=1)


@pytest.mark.parametrize("min_revisit_bytes", [0, 10])
def test_round_trip(spark, cluttered, tmp_path, many_partitions, min_revisit_bytes):
    output_dir = str(tmp_path / "odd name")
    assert write_warc(cluttered(ROWS, PAGES), output_dir, min_revisit_bytes) == len(
        ROWS
    )
    expected = []
    for page_id, _, html in ROWS:
        payload = (html or "").encode()
        matching_ids = [
            n
            for n, _, other_html in ROWS
            if (other_html or "") == (html or "") and n is not None
        ]
        if (
            len(payload) >= min_revisit_bytes
            and matching_ids
            and page_id != max(matching_ids)
        ):
            expected.append(
                (
                    page_id,
                    len(payload),
                    digest(html),
                    "revisit",
                    max(matching_ids),
                    None,
                )
            )
        else:
            expected.append(
                (page_id, len(payload), digest(html), "response", None, payload)
            )
    records_df = read_warc(spark, output_dir)
    columns = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    ]
    assert_rows(records_df.select(columns), expected)
    assert_rows(
        records_df.filter("page_id IN (3, 4)").select("url"),
        [("http://example.org/%0D%0AWARC-Type:%20revisit",), ("http://example.org/ü",)],
    )


def test_empty_table(spark, cluttered, tmp_path):
    assert write_warc(cluttered([], PAGES), str(tmp_path)) == 0
    assert read_warc(spark, str(tmp_path)).collect() == []


def test_each_record_can_be_read_from_its_own_offset():
    blocks = [
        b"",
        NESTED_RECORD.encode(),
        b"z" * 5_000_000,
        generate_text(1, 30_000).encode(),
        b"last",
    ]
    archive = b"".join(map(record, blocks))
    records = list(read_records(io.BytesIO(archive), "archive"))
    assert [warc_record.block for warc_record in records] == blocks
    for warc_record in records:
        assert (
            next(read_records(io.BytesIO(archive[warc_record.offset :]), "rest")).block
            == warc_record.block
        )


def test_rejects_corrupt_archives():
    archive = record(b"payload")
    wrong_length = gzip.compress(
        gzip.decompress(archive).replace(b"Length: 7", b"Length: 5")
    )
    wrong_crc = archive[:-8] + b"0000" + archive[-4:]
    for corrupted in (
        archive[:-1],
        archive[:30],
        wrong_length,
        wrong_crc,
        archive + b"junk",
    ):
        with pytest.raises(CheckFailed):
            list(read_records(io.BytesIO(corrupted), "archive"))


def test_digest_mismatch_raises_if_strict_and_is_flagged_otherwise(spark, tmp_path):
    tampered_record = gzip.compress(
        gzip.decompress(record(b"payload")).replace(b"payload", b"PAYLOAD")
    )
    wrong_digest_record = record(
        b"other", **{"WARC-Payload-Digest": f"sha1:{digest('else')}"}
    )
    sha256 = hashlib.sha256(b"fine").hexdigest()
    hex_digest_record = record(b"fine", **{"WARC-Payload-Digest": f"sha256:{sha256}"})
    (tmp_path / "crawl.warc.gz").write_bytes(
        tampered_record + wrong_digest_record + hex_digest_record
    )
    flagged_df = read_warc(spark, str(tmp_path), strict=False).select(
        "payload", "digests_match"
    )
    assert_rows(flagged_df, [(b"PAYLOAD", False), (b"other", False), (b"fine", True)])
    with pytest.raises(PythonException, match="wrong digest"):
        read_warc(spark, str(tmp_path)).collect()


def test_parses_raw_http_responses(spark, tmp_path):
    chunked_header = "HTTP/1.1 200 OK\r\nTransfer-Encoding:\r\n Chunked\r\n\r\n"
    chunked_body = (
        "4;note=x\r\nsome\r\nA\r\n\r\n0\r\n text\r\n0\r\nExpires: never\r\n\r\n"
    )
    decoded_body = "some\r\n0\r\n text"
    truncated_body = "F" * 40 + "\r\ncut off"
    # Each case is (HTTP message, content hashed by the crawler, expected payload).
    cases = [
        (chunked_header + chunked_body, decoded_body, decoded_body),
        (chunked_header + chunked_body, chunked_body, decoded_body),
        (chunked_header + "already joined", "already joined", "already joined"),
        (chunked_header + truncated_body, truncated_body, truncated_body),
        (
            "HTTP/1.0 200 OK\nServer: old\n\nbare\r\n\r\nlines",
            *["bare\r\n\r\nlines"] * 2,
        ),
        ("HTTP/1.1 204 No Content", "", ""),
    ]
    archive = b""
    for page_id, (message, digest_input, _) in enumerate(cases):
        headers = {
            "Page-ID": page_id,
            "Refers-To-Page-ID": 2**63,
            "Content-Type": "application/http; msgtype=response",
            "WARC-Payload-Digest": f"sha1:{digest(digest_input)}",
        }
        archive += record(message.encode(), **headers)
    (tmp_path / "crawl.warc.gz").write_bytes(archive)
    assert_rows(
        read_warc(spark, str(tmp_path)).select(
            "page_id", "payload", "payload_digest", "refers_to"
        ),
        [
            (n, payload.encode(), digest(payload), None)
            for n, (*_, payload) in enumerate(cases)
        ],
    )
