"""Read a landing folder as a table with one row per file, and decode the file contents.

Uploads are many small files, each with its own encoding and layout, so each file is loaded as a
single row and processing is parallelized across files.
"""

import json
from collections.abc import Iterator
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.sources import storage
from tallyworks.sources.workspace import resolve_output_folder

_LISTING_PAGE_SIZE = 10_000

# Byte-order marks (BOMs) in hex, longest first because the UTF-32LE BOM starts with UTF-16LE's.
BYTE_ORDER_MARKS = {
    "FFFE0000": "utf-32",
    "0000FEFF": "utf-32",
    "EFBBBF": "utf-8-sig",
    "FFFE": "utf-16",
    "FEFF": "utf-16",
}

# Regexes over file content decoded as Latin-1, where each code point equals the byte value.
_BYTE_PATTERNS = {
    "non_ascii_bytes": r"[\x80-\xff]",
    "utf8_sequences": r"[\xc2-\xf4]",
    "windows_bytes": r"[\x80-\x9f]",
    "unassigned_in_windows": r"[\x81\x8d\x8f\x90\x9d]",
    "control_bytes": r"[\x00-\x08\x0e-\x1a\x1c-\x1f]",
    "wide_characters": r"\x00[\t\n\r\x20-\xff]",
    "bytes_amid_ascii": r"(?<![\x80-\xff])[\x80-\xff]|[\x80-\xff](?![\x80-\xff])",
}


def _stage_skipped_files(
    spark: SparkSession, path: str, staging_dir: str
) -> Iterator[str]:
    """Yield JSON metadata for files Spark skips, staging non-empty ones under readable names."""
    for file_path, size, mtime_ms in storage.iterate_files(spark, path):
        name = file_path.rpartition("/")[2]
        if not size or name.startswith(("_", ".")) or name.endswith("._COPYING_"):
            if size:
                storage.copy_file(spark, file_path, f"{staging_dir}/copies/({name})")
            yield json.dumps({"file_name": name, "millis": mtime_ms})


def read_landing_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, or the files directly inside a folder, as ``file_name, uploaded_at, content``.

    Spark's scan skips empty files and files whose name starts with ``_`` or ``.``. These are
    found by paging through the directory listing and loaded via the shared workspace.
    """

    def read_binary_files(source_path: str) -> DataFrame:
        return spark.read.load(source_path, "binaryFile").selectExpr(
            "substring_index(path, '/', -1) AS file_name",
            "unix_millis(modificationTime) AS millis",
            "content",
        )

    staging_dir = resolve_output_folder(spark, "skipped_files")
    skipped_files = _stage_skipped_files(spark, path, staging_dir)
    for page_no, page in enumerate(
        iter(lambda: list(islice(skipped_files, _LISTING_PAGE_SIZE)), [])
    ):
        storage.write_text(
            spark, f"{staging_dir}/names/{page_no}.json", "\n".join(page)
        )
    files = read_binary_files(path).filter(
        ~F.col("file_name").rlike(r"\A[_.]|\._COPYING_\z")
    )
    if storage.exists(spark, staging_dir):
        storage.make_folder(spark, f"{staging_dir}/copies")
        metadata_df = spark.read.json(
            f"{staging_dir}/names", "file_name string, millis bigint"
        )
        original_name = F.expr("substr(file_name, 2, length(file_name) - 2)")
        staged_df = read_binary_files(f"{staging_dir}/copies").select(
            original_name.alias("file_name"), "content"
        )
        files = files.unionByName(metadata_df.join(staged_df, "file_name", "left"))
    return files.selectExpr(
        "file_name",
        "timestampadd(MILLISECOND, millis, TIMESTAMP_NTZ '1970-01-01') AS uploaded_at",
        "nvl(content, X'') AS content",
    )


def file_extension() -> Column:
    """Return the last extension of ``file_name`` in lowercase, or an empty string if absent."""
    return F.lower(F.regexp_extract("file_name", r"\.([^.]*)\z", 1))


def with_decoded_text(files: DataFrame) -> DataFrame:
    """Add ``encoding`` and ``text``, decoding as UTF-8 (BOM stripped) if valid, else Latin-1."""
    return files.selectExpr(
        "*", "if(is_valid_utf8(string(content)), 'utf-8', 'latin-1') AS encoding"
    ).selectExpr(
        "*",
        """CASE WHEN encoding = 'latin-1' THEN decode(content, 'iso-8859-1')
                WHEN startswith(content, X'EFBBBF') THEN string(substr(content, 4))
                ELSE string(content) END AS text""",
    )


def detect_encoding(files: DataFrame) -> DataFrame:
    """Detect each file's encoding from its full content, with a confidence score from 0 to 1.

    A BOM or pure ASCII scores 1. Other encodings are rarely valid UTF-8 by chance, so each
    multi-byte character divides the uncertainty by four. NUL bytes between characters indicate
    UTF-16. Other text is treated as Windows-1252 or Latin-1, with confidence rising with the share
    of non-ASCII bytes adjacent to ASCII, as is typical of accented letters. Empty and binary files
    get a null encoding and a confidence of 0.
    """
    bom_encoding = F.coalesce(
        *(
            F.when(F.expr(f"startswith(content, X'{bom}')"), encoding)
            for bom, encoding in BYTE_ORDER_MARKS.items()
        )
    )
    pattern_counts = {
        name: F.regexp_count("bytes", F.lit(pattern))
        for name, pattern in _BYTE_PATTERNS.items()
    }
    encoding_expr = """
        CASE WHEN size_bytes = 0 THEN NULL
             WHEN mark IS NOT NULL THEN mark
             WHEN wide_characters > size_bytes / 3
                  THEN if(startswith(content, X'00'), 'utf-16-be', 'utf-16-le')
             WHEN control_bytes > size_bytes / 20 THEN NULL
             WHEN non_ascii_bytes = 0 THEN 'ascii'
             WHEN is_valid_utf8(string(content)) THEN 'utf-8'
             WHEN windows_bytes > 0 AND unassigned_in_windows = 0 THEN 'windows-1252'
             ELSE 'latin-1' END
    """
    confidence_expr = """
        CASE WHEN encoding IS NULL THEN 0
             WHEN mark IS NOT NULL OR encoding = 'ascii' THEN 1
             WHEN encoding = 'utf-8' THEN least(0.99, 1 - pow(0.25, utf8_sequences))
             WHEN startswith(encoding, 'utf-16') THEN least(0.95, 2 * wide_characters / size_bytes)
             ELSE 0.1 + 0.7 * greatest(bytes_amid_ascii - unassigned_in_windows, 0)
                        / non_ascii_bytes END
    """
    return (
        files.selectExpr(
            "*",
            "bigint(length(content)) AS size_bytes",
            "decode(content, 'iso-8859-1') AS bytes",
        )
        .withColumns({"mark": bom_encoding, **pattern_counts})
        .withColumn("encoding", F.expr(encoding_expr))
        .withColumn("confidence", F.expr(confidence_expr))
        .select("file_name", "size_bytes", "encoding", "confidence", "non_ascii_bytes")
    )
