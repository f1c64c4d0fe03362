"""Exactly-once micro-batch upserts into partitioned Parquet tables.

A batch re-aggregates only the keys it contains. New rows are appended as new files, and a partition
is rewritten only if one of its rows changes or it needs small-file compaction. All output is first
written to a staging folder and recorded in a commit log, then moved into place. The move is
idempotent, so it can be retried after a failure.

A rewritten partition's old files are archived under ``_replaced`` and are never read again.
"""

import json
import math
from collections import Counter
from collections.abc import Callable, Collection, Sequence
from contextlib import suppress
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyworks.functions.columns import ColumnOrName
from tallyworks.session import get_shuffle_partitions
from tallyworks.sources import storage
from tallyworks.sources.files import observe_metrics, write_parquet
from tallyworks.sources.tables import create_literal_table
from tallyworks.streaming.arrivals import (
    Batching,
    build_checkpointed_writer,
    split_into_time_spans,
)

_TASKS_PER_BUCKET = 256
_TASKS_FOR_SINGLE_DAYS = 64
_MAX_DAYS = 7

_SMALL_FILE_BYTES = 1024 * 1024
_CROWDING_FILES = 32
_MAX_REWRITE_FACTOR = 8


def partition_column(date_col: ColumnOrName, bucket: Column | None = None) -> Column:
    """Build the ``part`` partition column from a date and a bucket."""
    date_label = F.coalesce(F.to_date(date_col).cast("string"), F.lit("undated"))
    return F.concat_ws("_", date_label, F.lit(0) if bucket is None else bucket).alias(
        "part"
    )


@dataclass(frozen=True)
class PartitionedTable:
    """A plain Parquet table with a unique ``key``, partitioned by a trailing ``part`` column."""

    name: str
    columns: str
    key: tuple[str, ...]

    def read(
        self,
        spark: SparkSession,
        folder: str,
        partitions: Collection[str] | None = None,
    ) -> DataFrame:
        """Read the given partitions without listing the others, or the whole table by default."""
        path = f"{folder}/{self.name}"
        schema = f"{self.columns}, part string"
        paths = (
            [path]
            if partitions is None
            else [f"{path}/part={part}" for part in partitions]
        )
        if existing_paths := storage.filter_existing_paths(spark, paths):
            return (
                spark.read.schema(schema)
                .option("basePath", path)
                .parquet(*existing_paths)
            )
        return create_literal_table(spark, [], schema)


def _join_null_safe(
    left_df: DataFrame, right_df: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    keys_df = right_df.select(*join_keys).toDF(
        *(f"wanted_{name}" for name in join_keys)
    )
    return left_df.join(
        keys_df, [F.expr(f"{name} <=> wanted_{name}") for name in join_keys], how
    )


class BatchUpdate:
    """Stages one batch's changes to the tables in a folder, with at most one write per table."""

    def __init__(
        self, spark: SparkSession, folder: str, staging: str, days: int, buckets: int
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._staging = staging
        self._days = days
        self._buckets = buckets
        self._kept = 0
        self.rewritten: dict[str, list[str]] = {}

    def period_of(self, time_col: str) -> Column:
        """Return the start date of a timestamp's partition period, for ``partition_column``."""
        day = F.to_date(time_col)
        return F.date_sub(day, F.pmod(F.unix_date(day), F.lit(self._days)))

    def bucket_of(self, key_col: str) -> Column:
        """Return the hash bucket of a key, for ``partition_column``."""
        return F.pmod(F.xxhash64(key_col), F.lit(self._buckets))

    def read(
        self, table: PartitionedTable, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read a table as it was before this batch."""
        return table.read(self._spark, self._folder, partitions)

    def keep(self, df: DataFrame, **metrics: Column) -> tuple[DataFrame, dict]:
        """Materialize a DataFrame for the duration of the batch, so Spark knows its actual size.

        Also returns its partitions (``parts``) and any other ``metrics`` observed during the write.
        """
        self._kept += 1
        df, get_metrics = observe_metrics(df, parts=F.collect_set("part"), **metrics)
        return write_parquet(df, f"{self._staging}/kept-{self._kept}"), get_metrics()

    def append(
        self, table: PartitionedTable, df: DataFrame, replacing: Sequence[str] = ()
    ) -> None:
        """Stage new rows, and mark the partitions in ``replacing`` to be overwritten."""
        rebalanced_df = df.select(self.read(table, []).columns).hint(
            "rebalance", "part"
        )
        writer = rebalanced_df.sortWithinPartitions(
            "part", *table.key
        ).write.partitionBy("part")
        writer.parquet(f"{self._staging}/{table.name}")
        self.rewritten[table.name] = list(replacing)

    def _is_crowded(self, table: PartitionedTable, part: str) -> bool:
        """Return whether a partition's small files justify compaction, by count and size share."""
        files = storage.iterate_files(
            self._spark, f"{self._folder}/{table.name}/part={part}"
        )
        sizes = [size for _, size, _ in files]
        small_sizes = [size for size in sizes if size < _SMALL_FILE_BYTES]
        return len(small_sizes) >= _CROWDING_FILES and _MAX_REWRITE_FACTOR * sum(
            small_sizes
        ) >= sum(sizes)

    def insert_new(
        self, table: PartitionedTable, incoming_df: DataFrame, existing_df: DataFrame
    ) -> DataFrame:
        """Append and return the incoming rows whose key is not in ``existing_df``.

        Every batch adds files, so scanned partitions with too many small files are compacted.
        """
        # Semi-join to the batch's keys first to avoid shuffling all existing keys.
        matched_df = _join_null_safe(existing_df, incoming_df, table.key, "semi")
        new_df = _join_null_safe(incoming_df, matched_df, table.key, "anti")
        file_counts = Counter(
            path.split("/")[-2].removeprefix("part=")
            for path in existing_df.inputFiles()
        )
        candidates = (
            part for part, count in file_counts.items() if count >= _CROWDING_FILES
        )
        partitions_to_compact = [
            part for part in candidates if self._is_crowded(table, part)
        ]
        compaction_df = self.read(table, partitions_to_compact)
        self.append(
            table,
            compaction_df.union(new_df.select(compaction_df.columns)),
            replacing=partitions_to_compact,
        )
        return new_df

    def merge(
        self,
        table: PartitionedTable,
        incoming_df: DataFrame,
        existing_df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        join_keys: Sequence[str] = (),
    ) -> DataFrame:
        """Upsert the result of applying ``combine`` to the incoming and matching existing rows.

        Pass ``join_keys`` to match on a subset of the table's key. Returns the net changes: removed
        rows with a ``weight`` of -1, and inserted rows with a ``weight`` of 1.
        """
        matched_df = _join_null_safe(
            existing_df, incoming_df, join_keys or table.key, "semi"
        )
        merged_df = combine(matched_df.unionByName(incoming_df)).select(
            *matched_df.columns, F.lit(1)
        )
        weighted_df = matched_df.withColumn("weight", F.lit(-1)).union(merged_df)
        net_df = weighted_df.groupBy(matched_df.columns).agg(
            F.sum("weight").alias("weight")
        )
        partitions_to_rewrite = F.collect_set(F.expr("if(weight < 0, part, NULL)"))
        changes_df, stats = self.keep(
            net_df.filter("weight != 0"), touched=partitions_to_rewrite
        )
        rewrite_df = self.read(table, stats["touched"])
        unchanged_df = _join_null_safe(
            rewrite_df, changes_df.filter("weight < 0"), table.key, "anti"
        )
        inserts_df = changes_df.filter("weight > 0").drop("weight")
        self.append(table, unchanged_df.union(inserts_df), replacing=stats["touched"])
        return changes_df

    def add_up(
        self,
        table: PartitionedTable,
        deltas_df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Merge deltas into a table whose partition column is derived from its key."""
        deltas_df, stats = self.keep(deltas_df)
        self.merge(table, deltas_df, self.read(table, stats["parts"]), combine)


StageFunction = Callable[[DataFrame, BatchUpdate], object]


class CommitLog:
    """Applies each batch exactly once. ``stage_fn`` writes a batch's changes to a ``BatchUpdate``.

    Only the last two entries are retained, in two alternating files, so a torn write loses nothing.
    Opening the log completes any commit that a previous run recorded but didn't finish publishing.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        stage_fn: StageFunction,
        batching: Batching,
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._stage = stage_fn
        self._spans = batching.spans
        num_tasks = get_shuffle_partitions(spark)
        layout = {
            "days": batching.days
            or min(math.ceil(_TASKS_FOR_SINGLE_DAYS / num_tasks), _MAX_DAYS),
            "buckets": batching.buckets or max(num_tasks // _TASKS_PER_BUCKET, 1),
        }
        entries = [{"step": 0, "layout": layout, "batch_id": -1, "through": None}]
        for slot in range(2):
            with suppress(FileNotFoundError, json.JSONDecodeError):
                entries.append(json.loads(storage.read_text(spark, self._slot(slot))))
        self._last = max(entries, key=lambda entry: entry["step"])
        if self._last["step"]:
            self._publish()

    def _slot(self, step: int) -> str:
        return f"{self._folder}/_journal/{step % 2}.json"

    def _publish(self) -> None:
        spark = self._spark
        folder = self._folder
        staging = self._last["staging"]
        if not storage.exists(spark, staging) or storage.exists(
            spark, f"{staging}/published"
        ):
            return
        for name, partitions in self._last["rewritten"].items():
            archive_dir = f"{folder}/_replaced/{self._last['step']}/{name}"
            dirs_to_archive = {f"part={part}" for part in partitions} - set(
                storage.list_names(spark, archive_dir)
            )
            storage.move_folders(
                spark, f"{folder}/{name}", dirs_to_archive, archive_dir
            )
            staged_dirs = set(storage.list_names(spark, f"{staging}/{name}")) - {
                "_SUCCESS"
            }
            storage.move_folders(
                spark, f"{staging}/{name}", staged_dirs, f"{folder}/{name}"
            )
        storage.write_text(spark, f"{staging}/published", "")

    def commit(self, df: DataFrame, **position: object) -> None:
        """Stage the changes for ``df``, and publish them as an all-or-nothing commit."""
        staging_dir = storage.TempFolder(self._spark, f"{self._folder}/_staging")
        update = BatchUpdate(
            self._spark, self._folder, staging_dir.path, **self._last["layout"]
        )
        self._stage(df, update)
        step = self._last["step"] + 1
        self._last |= {
            "step": step,
            "staging": staging_dir.path,
            "rewritten": update.rewritten,
        }
        self._last |= position
        storage.write_text(self._spark, self._slot(step), json.dumps(self._last))
        self._publish()
        staging_dir.discard()

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Commit a micro-batch's uncommitted rows, one ``received_at`` span at a time."""
        last_batch_id = self._last["batch_id"]
        committed_through = self._last["through"]
        if batch_id < last_batch_id:
            raise RuntimeError(
                f"the checkpoint in {self._folder} is older than its tables"
            )
        if batch_id > last_batch_id or committed_through:
            resume_after = (
                datetime.fromisoformat(committed_through) if committed_through else None
            )
            for span_df, end in split_into_time_spans(
                batch_df, "received_at", self._spans, resume_after
            ):
                self.commit(span_df, batch_id=batch_id, through=end and end.isoformat())


def start_merge_stream(
    stream_df: DataFrame, folder: str, stage_fn: StageFunction, batching: Batching
) -> StreamingQuery:
    """Apply ``stage_fn`` to a message stream, with exactly-once semantics across restarts."""
    commit_log = CommitLog(stream_df.sparkSession, folder, stage_fn, batching)
    return (
        build_checkpointed_writer(stream_df, folder, batching.interval)
        .foreachBatch(commit_log.apply)
        .start()
    )
