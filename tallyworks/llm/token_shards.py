"""Read and write token ids as compressed binary shards with random access to documents.

A folder contains the shards (see ``seekable``) and a manifest that lists them in order. The
manifest is written last, so a missing manifest indicates an incomplete write.
"""

import json
import math
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from itertools import accumulate, chain, groupby, pairwise
from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.llm import task_files
from tallyworks.llm.batches import (
    Batches,
    Columns,
    slice_batches,
    map_batches,
    rows_to_columns,
)
from tallyworks.llm.encoding import broadcast_encoder
from tallyworks.llm.rows import text_key
from tallyworks.llm.seekable import ShardReader, ShardWriter
from tallyworks.session import get_shuffle_partitions
from tallyworks.sources import storage

MANIFEST_FILE = "manifest.json"

_SHARD_SCHEMA = "file string, last_doc_id long, n_documents long, n_tokens long"
_REQUEST_SCHEMA = "shard long, doc_id long"
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"
_SORT_CHARS = 64


def _range_partition_and_sort(docs: DataFrame, shard_documents: int) -> DataFrame:
    """Range partition and sort documents by ``doc_id``.

    Spark chooses the partition count and coalesces small partitions, unless ``shard_documents``
    requires more than the configured number of shuffle partitions.

    The secondary keys allow a partition boundary between rows with the same id, or even the same
    text. They are kept short because Spark collects a sample of them to choose the boundaries.
    """
    keyed_df = docs.select(
        F.col("doc_id").cast("long"),
        F.col("text").cast("string"),
        text_key(),
        F.spark_partition_id().alias("split"),
    )
    sort_keys = ["doc_id", F.left("text", F.lit(_SORT_CHARS)), "text_key", "split"]
    min_partitions = math.ceil(docs.count() / shard_documents)
    partition_args = (
        [min_partitions]
        if min_partitions > get_shuffle_partitions(docs.sparkSession)
        else []
    )
    partitioned_df = keyed_df.repartitionByRange(*partition_args, *sort_keys)
    return partitioned_df.sortWithinPartitions(*sort_keys, "text").select(
        "doc_id", "text"
    )


def write_token_shards(
    docs: DataFrame,
    folder: str,
    end_id: int,
    tokenizer_path: str | None = None,
    compression_level: int = 1,
    shard_documents: int = 500_000,
) -> list[dict]:
    """Encode ``text``, append ``end_id`` and write the token ids in ascending ``doc_id`` order.

    Each range partition becomes one shard, streamed by one task. Returns the manifest, which has
    one entry per shard. ``folder`` must be new or empty; ``compression_level`` is the Zstandard
    level. A corpus with more than ``shard_documents`` per shuffle partition gets more shards, which
    bounds both the seek table's memory per task and the work lost when a task fails.

    A null or empty text is written as just ``end_id``. Rows with a null ``doc_id`` come first. Rows
    with a duplicate ``doc_id`` are all written, ordered by text prefix and then text hash, and may
    span several shards. Empty input produces an empty manifest. Other columns are ignored.
    """
    if shard_documents < 1:
        raise ValueError("shard_documents must be positive")
    spark = docs.sparkSession
    get_encoder = broadcast_encoder(spark, tokenizer_path)
    folder_uri = task_files.create_output_folder(spark, folder)

    def write_partition(batches: Batches) -> Iterator[Columns]:
        slices = slice_batches(batches, "text")
        if (first_batch := next(slices, None)) is None:
            return
        encoder = get_encoder()
        file_name = task_files.task_file_name(".ids.zst")
        n_documents = n_tokens = 0
        with task_files.create_file(f"{folder_uri}/{file_name}") as stream:
            writer = ShardWriter(stream, encoder.id_type.itemsize, compression_level)
            for batch in chain([first_batch], slices):
                token_ids, offsets = encoder.encode(batch["text"], end_id)
                doc_ids = batch["doc_id"].to_pylist()
                for doc_id, (start, end) in zip(doc_ids, pairwise(offsets.tolist())):
                    writer.add(doc_id, token_ids[start:end].tobytes())
                n_documents, n_tokens = n_documents + len(doc_ids), n_tokens + len(
                    token_ids
                )
            writer.finish()
        yield [file_name], doc_ids[-1:], [n_documents], [n_tokens]

    sorted_df = _range_partition_and_sort(docs, shard_documents)
    shards = sorted(
        map_batches(sorted_df, write_partition, _SHARD_SCHEMA).collect(),
        key=lambda shard: shard.file,
    )
    starts = accumulate((shard.n_tokens for shard in shards), initial=0)
    manifest = [
        shard.asDict() | {"start": start} for shard, start in zip(shards, starts)
    ]
    storage.write_text_atomically(
        spark, f"{folder}/{MANIFEST_FILE}", json.dumps(manifest, indent=1)
    )
    return manifest


def _read_shard(
    folder_uri: str, shard: dict, doc_ids: Iterable[int] | None = None
) -> Iterator[tuple]:
    with task_files.open_file(
        f"{folder_uri}/{shard['file']}", read_ahead=doc_ids is None
    ) as file:
        reader = ShardReader(file, shard["file"])
        frames = range(len(reader))
        if doc_ids is not None:
            frames = chain.from_iterable(map(reader.frames_of, doc_ids))
        for doc_id, start, token_ids in map(reader.document, frames):
            yield doc_id, shard["start"] + start, len(token_ids), token_ids.astype(
                "<u4"
            ).tobytes()


def read_token_shards(
    spark: SparkSession, folder: str, requested_ids: DataFrame | None = None
) -> DataFrame:
    """Read all documents in a shard folder, or only those whose ``doc_id`` is in ``requested_ids``.

    Returns ``doc_id``, ``start`` (the global token offset), ``n_tokens`` and ``ids``
    (little-endian unsigned 32-bit integers). Only the returned documents are decompressed, and a
    checksum mismatch fails the job. Requested ids are deduplicated, and null or unknown ones are
    ignored.
    """
    folder_uri = task_files.resolve_folder_uri(spark, folder)
    shards = json.loads(storage.read_text(spark, f"{folder}/{MANIFEST_FILE}"))
    # Safe to broadcast: the manifest has one small entry per write task.
    manifest = spark.sparkContext.broadcast(shards)

    def read_full_shards(batches: Batches) -> Iterator[tuple]:
        for batch in batches:
            for shard_idx in batch["id"].to_pylist():
                yield from _read_shard(folder_uri, manifest.value[shard_idx])

    def find_candidate_shards(batches: Batches) -> Iterator[tuple]:
        last_ids = [shard["last_doc_id"] for shard in manifest.value]
        n_null_shards = last_ids.count(None)
        for doc_id in chain.from_iterable(
            batch["doc_id"].to_pylist() for batch in batches
        ):
            start = bisect_left(last_ids, doc_id, n_null_shards)
            # Rows with a shard's last doc_id may continue in the next shard.
            end = min(bisect_right(last_ids, doc_id, start) + 1, len(last_ids))
            yield from ((shard_idx, doc_id) for shard_idx in range(start, end))

    def read_requested_docs(batches: Batches) -> Iterator[tuple]:
        requests = chain.from_iterable(
            zip(*batch.to_pydict().values()) for batch in batches
        )
        for shard_idx, group in groupby(requests, itemgetter(0)):
            yield from _read_shard(
                folder_uri, manifest.value[shard_idx], map(itemgetter(1), group)
            )

    if requested_ids is None:
        input_df, read_func = (
            spark.range(len(shards), numPartitions=max(len(shards), 1)),
            read_full_shards,
        )
    else:
        doc_ids = requested_ids.select(F.col("doc_id").cast("long")).dropna().distinct()
        requests = map_batches(
            doc_ids,
            lambda batches: rows_to_columns(find_candidate_shards(batches)),
            _REQUEST_SCHEMA,
        )
        input_df = requests.repartitionByRange(*requests.columns).sortWithinPartitions(
            requests.columns
        )
        read_func = read_requested_docs
    return map_batches(
        input_df, lambda batches: rows_to_columns(read_func(batches)), _DOCUMENT_SCHEMA
    )
