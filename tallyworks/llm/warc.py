"""Read WARC archives, and write pages to them with payload deduplication."""

import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.errors import CheckFailed
from tallyworks.llm import task_files
from tallyworks.llm.batches import (
    Batches,
    Columns,
    slice_batches,
    map_batches,
    rows_to_columns,
)
from tallyworks.llm.rows import select_page_columns
from tallyworks.llm.warc_records import (
    WarcRecord,
    digest_matches,
    gzip_record,
    decode_chunked_body,
    read_records,
    sha1_base32,
)
from tallyworks.operators.skew import salted_join
from tallyworks.sources import storage
from tallyworks.sources.files import write_parquet
from tallyworks.sources.workspace import get_shared_folder

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_UNSAFE_HEADER_CHAR_PATTERN = re.compile(r"[\x00-\x20\x7f]")
_RECORD_SCHEMA = (
    "file string, offset long, record_type string, record_id string, url string, date string, "
    "page_id long, refers_to long, payload_bytes long, payload_digest string, payload binary, "
    "digests_match boolean"
)


def _make_record_id(page_id: int | None, digest: str, date: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id} {digest} {date}').urn}>"


def _serialize_page(page: dict, date: str, level: int) -> bytes:
    payload = page["payload"]
    original_id = page["original"]
    url = page["url"]
    digest = sha1_base32(payload)
    is_revisit = original_id is not None and original_id != page["page_id"]
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _make_record_id(page["page_id"], digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": url
        and _UNSAFE_HEADER_CHAR_PATTERN.sub(lambda match: quote(match[0]), url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        headers["WARC-Profile"] = _REVISIT_PROFILE
        headers["WARC-Refers-To"] = _make_record_id(original_id, digest, date)
        headers["Refers-To-Page-ID"] = original_id
    http_header = _HTTP_HEADER_TEMPLATE.format(len(payload)).encode()
    return gzip_record(
        headers, http_header if is_revisit else http_header + payload, level
    )


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    level: int = 4,
) -> int:
    """Write one record per page, with UTF-8 ``html`` as its payload, and return the record count.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the
    largest ``page_id`` becomes the response record, and the others become revisit records with no
    payload. Each task streams one archive into ``folder``, which must be new or empty. A
    ``_SUCCESS`` marker is written on completion.

    Null ``html`` is written as an empty payload. The header for a null ``url`` or ``page_id`` is
    omitted, and spaces and control characters in URLs are percent-encoded. Rows tied for the
    largest ID are all written as responses, as are groups of duplicates in which every ID is null.
    Empty input produces no archive. Other columns are ignored.
    """
    spark = pages.sparkSession
    output_path = task_files.create_output_folder(spark, folder)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Batches) -> Iterator[Columns]:
        rows = (
            page
            for batch in slice_batches(batches, "payload")
            for page in batch.to_pylist()
        )
        if (first_page := next(rows, None)) is None:
            return
        record_count = 0
        with task_files.create_file(
            f"{output_path}/{task_files.task_file_name('.warc.gz')}"
        ) as stream:
            for page in chain([first_page], rows):
                stream.write(_serialize_page(page, date, level))
                record_count += 1
        yield [[record_count]]

    payload = F.coalesce("html", F.lit("")).cast("binary")
    # Deduplicate on SHA-256, because SHA-1 collisions can be crafted.
    content_hash = F.sha2(payload, 256)
    hashed_df = select_page_columns(pages).select(
        "page_id", "url", payload.alias("payload"), content_hash.alias("content")
    )
    duplicates_df = (
        hashed_df.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("copies"))
        .filter("copies > 1")
        .drop("copies")
    )
    temp_folder = storage.TempFolder(spark, get_shared_folder(spark))
    try:
        records_df = salted_join(
            hashed_df, write_parquet(duplicates_df, temp_folder.path), "content", "left"
        )
        counts_df = map_batches(
            records_df.drop("content"), write_partition, "records long"
        )
        (total,) = counts_df.agg(F.sum("records")).first()
    finally:
        temp_folder.discard()
    storage.write_text(spark, f"{folder}/_SUCCESS", "")
    return total or 0


def _parse_long(text: str | None) -> int | None:
    is_long = (
        text and re.fullmatch(r"-?[0-9]{1,19}", text) and -(2**63) <= int(text) < 2**63
    )
    return int(text) if is_long else None


def _record_to_row(file: str, record: WarcRecord) -> tuple:
    headers = record.headers
    http_headers, body = record.http_parts()
    block_digest, payload_digest = map(
        headers.get, ("warc-block-digest", "warc-payload-digest")
    )
    is_valid = block_digest is None or digest_matches(block_digest, record.block)
    if headers.get("warc-type") == "revisit":
        size, payload = _parse_long(http_headers.get("content-length")), None
        digest = payload_digest and payload_digest.partition(":")[2].upper()
    else:
        payload = decode_chunked_body(http_headers, body)
        size, digest = len(payload), sha1_base32(payload)
        if (
            payload_digest not in (None, f"sha1:{digest}")
            and "warc-truncated" not in headers
        ):
            # Crawlers may hash a chunked body before or after decoding it, so accept either.
            is_valid &= any(
                digest_matches(payload_digest, content) for content in (payload, body)
            )
    header_values = map(
        headers.get, ("warc-type", "warc-record-id", "warc-target-uri", "warc-date")
    )
    page_ids = (
        _parse_long(headers.get(name)) for name in ("page-id", "refers-to-page-id")
    )
    return (
        file,
        record.offset,
        *header_values,
        *page_ids,
        size,
        digest,
        payload,
        is_valid,
    )


def read_warc(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """Read the ``*.warc.gz`` files under ``path`` in parallel, streaming each file sequentially.

    Returns one row per record: ``file``, ``offset`` (of its gzip member), ``record_type``,
    ``record_id``, ``url``, ``date``, ``page_id``, ``refers_to`` (a revisit's original page ID),
    ``payload_bytes``, ``payload_digest`` (Base32 SHA-1), ``payload`` and ``digests_match``. Revisit
    records have a null payload, with the size and digest of the original. Missing headers are null.
    Chunked transfer encoding is decoded, but ``Content-Encoding`` is not.

    Block and payload digests are verified. A mismatch fails the job, or with ``strict=False`` is
    only reported in ``digests_match``. A truncated or malformed archive always fails the job.
    """

    def read_rows(batches: Batches) -> Iterator[tuple]:
        for file in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
            with task_files.open_file(file) as stream:
                for record in read_records(stream, file):
                    row = _record_to_row(file, record)
                    if strict and not row[-1]:
                        raise CheckFailed(
                            f"{file}, at byte {record.offset}: wrong digest"
                        )
                    yield row

    # Spark lists the files and assigns them to partitions by size without loading their content.
    reader = spark.read.options(pathGlobFilter="*.warc.gz", recursiveFileLookup=True)
    files_df = reader.load(path, "binaryFile").select(
        F.col("_metadata.file_path").alias("path")
    )
    return map_batches(
        files_df, lambda batches: rows_to_columns(read_rows(batches)), _RECORD_SCHEMA
    )
