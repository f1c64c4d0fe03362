"""Check that streaming results are unaffected by arrival order, failures and restarts."""

import itertools
import os
import random
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta
from decimal import Decimal
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tallyworks.plans.catalog import get_reference_sql
from tallyworks.sources import storage
from tallyworks.sources.tables import load_table, table_path
from tallyworks.streaming import (
    clean_sales,
    daily_revenue,
    failure_alerts,
    ledger,
    spells,
)
from tallyworks.streaming.arrivals import (
    Batching,
    read_payment_stream,
    read_sales_file_stream,
)
from tests import awkward_tables
from tests.comparing import assert_matches_sql, assert_rows

START = datetime(2025, 1, 20, 10)
BUCKETED = Batching(days=1, buckets=4)
DATA_FILE_GLOB = "[!_]*/part=*/*.parquet"

STREAMS = {
    "ledger": (ledger.start_ledger, ledger.read_ledger, ledger.payment_ledger_merge),
    "metrics": (
        ledger.start_daily_metrics,
        ledger.read_daily_metrics,
        ledger.daily_metrics_upsert,
    ),
    "revenue": (
        daily_revenue.start_daily_revenue,
        daily_revenue.read_daily_revenue,
        daily_revenue.stream_daily_revenue,
    ),
    "alerts": (
        failure_alerts.start_failure_alerts,
        failure_alerts.read_failure_alerts,
        failure_alerts.stream_failure_alerts,
    ),
    "spells": (
        spells.start_spells,
        spells.read_spells,
        spells.stream_customer_activity,
    ),
}


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "results")


def make_payment_feeder(spark, base_dir):
    """Return a function that writes a payments file and runs a stream to completion.

    Each file gets an earlier modification time than the previous one.
    """
    landing_dir = base_dir / "landing"
    landing_dir.mkdir()
    file_counter = itertools.count()

    def run(start, *messages):
        file_index = next(file_counter)
        path = landing_dir / f"{file_index}.parquet"
        awkward_tables.write_rows(path, "payments", messages)
        mtime = (START - timedelta(days=30 * file_index)).timestamp()
        os.utime(path, (mtime, mtime))
        start(
            read_payment_stream(spark, str(landing_dir)), str(base_dir / "results")
        ).awaitTermination()

    return run


@pytest.fixture
def deliver(spark, tmp_path):
    return make_payment_feeder(spark, tmp_path)


@pytest.fixture
def for_each_stream(tmp_path):
    """Run a check on all streams concurrently, since one stream would leave most cores idle."""

    def run(check):
        def run_isolated(name):
            (tmp_path / name).mkdir()
            try:
                check(name, tmp_path / name, str(tmp_path / name / "results"))
            except BaseException as exc:
                exc.add_note(f"in the stream {name}")
                raise

        with ThreadPoolExecutor(len(STREAMS)) as pool:
            list(pool.map(run_isolated, STREAMS))

    return run


def message(transaction_id, day=0, received=None, **overrides):
    return {
        "transaction_id": transaction_id,
        "customer_id": 1,
        "transaction_date": START + timedelta(day),
        "amount": 10.0,
        "customer_type": "SMB",
        "payment_status": "Success",
        "payment_method": "card",
        "received_at": START + timedelta(day if received is None else received),
        **overrides,
    }


def test_results_are_independent_of_arrival_order(spark, awkward_dir, for_each_stream):
    messages = awkward_tables.generate_tables()["payments"]
    random.Random(5).shuffle(messages)

    def check(name, base_dir, folder):
        (start, read, backfill), deliver = STREAMS[name], make_payment_feeder(
            spark, base_dir
        )
        for batch in (messages[:200], [], messages[200:]):
            deliver(start, *batch)
        result_df = read(spark, folder).drop(
            "customer_type" if name == "ledger" else "updated_at"
        )
        assert_matches_sql(result_df, get_reference_sql(backfill), awkward_dir)

    for_each_stream(check)


def test_backfill_resumes_after_mid_batch_failure(
    spark, awkward_dir, for_each_stream, monkeypatch
):
    original_move = storage.move_folders
    failed_folders = set()

    def move_half_then_fail(spark, parent, names, new_parent):
        folder, is_staged, _ = parent.partition("/_staging/")
        if (
            is_staged
            and storage.exists(spark, new_parent)
            and folder not in failed_folders
        ):
            failed_folders.add(folder)
            original_move(spark, parent, sorted(names)[::2], new_parent)
            raise OSError("simulated crash")
        original_move(spark, parent, names, new_parent)

    def check(name, _, folder):
        backfill = STREAMS[name][-1]
        with pytest.raises(StreamingQueryException, match="simulated crash"):
            backfill(spark, awkward_dir, folder)
        resumed_df = backfill(spark, awkward_dir, folder)
        assert_matches_sql(resumed_df, get_reference_sql(backfill), awkward_dir)

    monkeypatch.setattr(storage, "move_folders", move_half_then_fail)
    for_each_stream(check)


@pytest.mark.parametrize(
    "name, backfill",
    [
        ("payments", daily_revenue.stream_daily_revenue),
        ("order_feed", clean_sales.stream_clean_sales),
    ],
)
def test_multi_file_table_is_streamed_in_place(
    spark, awkward_dir, tmp_path, folder, name, backfill
):
    load_table(spark, awkward_dir, name).repartition(6).write.parquet(
        table_path(tmp_path, name)
    )
    size = sum(
        file.stat().st_size
        for file in Path(table_path(tmp_path, name)).glob("*.parquet")
    )
    result_df = backfill(spark, str(tmp_path), folder, batch_bytes=size * 2 // 3)
    assert_matches_sql(result_df, get_reference_sql(backfill), awkward_dir)
    assert Path(folder, "_checkpoint/commits/1").exists()


def test_rerun_ingests_new_files(spark, for_each_stream):
    messages = sorted(
        awkward_tables.generate_tables(scale=0.06)["payments"],
        key=lambda m: m["received_at"],
    )
    older, newer = messages[:-8], messages[-8:]
    # The second and last files fall within the time range already ingested; the third extends it.
    files = [[*older[:-1:3], older[-1]], older[1:-1:3], newer, older[2:-1:3]]

    def check(name, base_dir, folder):
        backfill = STREAMS[name][-1]
        table_dir = Path(table_path(base_dir, "payments"))
        all_rows = []
        for directory in (table_dir, base_dir / "whole"):
            directory.mkdir()
        for file_index, rows in enumerate(files):
            awkward_tables.write_rows(
                table_dir / f"{file_index}.parquet", "payments", rows
            )
            all_rows += rows
            reference_dir = awkward_tables.write_tables(
                base_dir / "whole", {"payments": all_rows}
            )
            assert_matches_sql(
                backfill(spark, str(base_dir), folder),
                get_reference_sql(backfill),
                reference_dir,
            )

    for_each_stream(check)


def test_late_row_updates_one_partition_per_table(spark, for_each_stream):
    def check(name, base_dir, folder):
        deliver = partial(
            make_payment_feeder(spark, base_dir),
            partial(STREAMS[name][0], batching=BUCKETED),
        )
        deliver(
            *(message(f"t{day}", day, customer_id=day % 7) for day in range(0, 400, 9))
        )
        files_before = set(Path(folder).glob(DATA_FILE_GLOB))
        deliver(message("t90", 90, received=500, customer_id=90 % 7, amount=25.0))
        files_after = set(Path(folder).glob(DATA_FILE_GLOB))
        modified = {file.parent for file in files_before ^ files_after}
        assert modified and len(modified) == len(
            {partition.parent for partition in modified}
        )
        assert len(files_before - files_after) <= len(modified) < len(files_before) / 20

    for_each_stream(check)


def test_append_only_partition_is_compacted(spark, deliver, folder, monkeypatch):
    monkeypatch.setattr("tallyworks.streaming.upserts._CROWDING_FILES", 2)
    file_counts = []
    for count in range(1, 5):
        deliver(
            daily_revenue.start_daily_revenue, *(message(f"t{n}") for n in range(count))
        )
        file_counts.append(
            len(
                list(
                    Path(folder, daily_revenue.SEEN_MESSAGES.name).glob(
                        "part=*/*.parquet"
                    )
                )
            )
        )
    assert file_counts == [1, 2, 1, 2]
    assert daily_revenue.SEEN_MESSAGES.read(spark, folder).count() == 4
    assert_rows(
        daily_revenue.read_daily_revenue(spark, folder).select("messages"), [(4,)]
    )


def test_corrections_update_only_affected_days(spark, deliver, folder):
    def read_metrics_by_date():
        rows = ledger.read_daily_metrics(spark, folder).collect()
        return {row.aggregation_date: row for row in rows}

    originals = [message("moved"), message("refunded", 30), message("quiet", 31)]
    deliver(ledger.start_daily_metrics, *originals)
    before = read_metrics_by_date()
    updates = [
        message("moved", 60),
        message("refunded", 30, received=70, payment_status="Refunded"),
    ]
    deliver(ledger.start_daily_metrics, *updates)
    after = read_metrics_by_date()
    assert {day: (row.row_count, row.revenue) for day, row in after.items()} == {
        date(2025, 2, 19): (1, 0),
        date(2025, 2, 20): (1, Decimal(10)),
        date(2025, 3, 21): (1, Decimal(10)),
    }
    assert after[date(2025, 2, 20)] == before[date(2025, 2, 20)]
    assert after[date(2025, 2, 19)].updated_at > before[date(2025, 2, 19)].updated_at
    deliver(ledger.start_daily_metrics, *originals, *updates)
    assert read_metrics_by_date() == after


def test_late_successes_retract_alert(spark, deliver, folder):
    deliver(failure_alerts.start_failure_alerts, message("a", payment_status="Failed"))
    assert_rows(
        failure_alerts.read_failure_alerts(spark, folder), [(START, "card", 1, 1, 1)]
    )
    deliver(failure_alerts.start_failure_alerts, *[message("b", received=200)] * 19)
    assert failure_alerts.read_failure_alerts(spark, folder).isEmpty()


def test_journal_is_bounded_and_recovers_from_partial_write(spark, deliver, folder):
    for i in range(3):
        deliver(ledger.start_ledger, message(f"t{i}"))
    # Simulate a partial write to the older entry, which is the one the next batch overwrites.
    storage.write_text(spark, f"{folder}/_journal/0.json", '{"step": 4, "buck')
    deliver(ledger.start_ledger, message("last"))
    assert ledger.read_ledger(spark, folder).count() == 4
    assert storage.list_names(spark, f"{folder}/_journal") == ["0.json", "1.json"]


def test_late_payment_merges_two_sessions(spark, deliver, folder):
    deliver(spells.start_spells, message("a", 0), message("b", 15))
    assert spells.read_spells(spark, folder).count() == 2
    deliver(spells.start_spells, message("c", 14.9, received=200))
    assert_rows(
        spells.read_spells(spark, folder), [(1, START, START + timedelta(15), 3, 30)]
    )


def test_sales_files_are_processed_exactly_once_across_restarts(
    spark, tmp_path, folder
):
    landing_dir = tmp_path / "sales"
    landing_dir.mkdir()
    header = "customer_id,order_id,amount,date,segment\n"
    for name, records in {
        "1.csv": "a,1,5,,SMB\nNA,2,5,,SMB\n",
        "2.csv": 'a,3,"1,5",,\n',
    }.items():
        (landing_dir / name).write_text(header + records)
        stream_df = read_sales_file_stream(spark, str(landing_dir))
        clean_sales.start_clean_sales(stream_df, folder).awaitTermination()
    validated_df = clean_sales.read_validated_sales(spark, folder)
    assert_rows(
        validated_df.select("source_file", "order_id", "outcome"),
        [
            ("1.csv", "1", "clean"),
            ("1.csv", "2", "no_customer"),
            ("2.csv", "3", "bad_amount"),
        ],
    )
    assert spark.read.parquet(f"{folder}/records/output=clean").count() == 1
