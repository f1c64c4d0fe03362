"""Tests for files, tables, snapshots and the shared folder. File contents are synthetic."""

import json
import random
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException

from tallyworks.errors import CheckFailed
from tallyworks.session import run_concurrently
from tallyworks.sources import files, storage, workspace
from tallyworks.sources.snapshots import verify_snapshot, write_snapshot
from tallyworks.sources.tables import read_table, write_table
from tests.comparing import assert_rows

NOTES = [
    'a,"b"',
    "back\\slash\\",
    "two\nlines",
    "a\r\nb",
    "a\rb",
    " pad ",
    "#1",
    "Zoë",
    None,
]


def test_csv_round_trip(spark, table, tmp_path):
    schema = "note string, amount double, at timestamp_ntz"
    rows = [(note, 0.1, datetime(2025, 3, 9, 2, 30, 0, 7)) for note in NOTES]
    files.write_csv(table(schema, rows), str(tmp_path / "out"))
    assert_rows(
        files.read_csv(spark, str(tmp_path / "out"), schema, multiline=True), rows
    )


def test_csv_schema_is_applied_by_name_and_na_values_become_null(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b"extra;n\r\nNA;1\r\n007;NaN\r\n")
    df = files.read_csv(
        spark, str(tmp_path), "n double, gone int", delimiter=";", missing=["NA"]
    )
    assert df.dtypes == [("extra", "string"), ("n", "double")]
    assert_rows(df, [(None, 1), ("007", None)])


@pytest.mark.parametrize(
    "note, splittable", [('a, ""b""', True), ("two\nlines", False)]
)
def test_large_csv_is_split_unless_multiline(
    spark, configured, tmp_path, note, splittable
):
    (tmp_path / "a.csv").write_text("n,note\n" + f'1,"{note}"\n' * 1000)
    with configured({"spark.sql.files.maxPartitionBytes": "4000"}):
        df = files.read_csv(spark, str(tmp_path), "n int", multiline=not splittable)
        assert (df.rdd.getNumPartitions() > 1) == splittable
        assert_rows(df.groupBy("note").sum("n"), [(note.replace('""', '"'), 1000)])


@pytest.mark.parametrize("multiline", [False, True])
def test_csv_quoting_and_encoding_are_validated(spark, tmp_path, multiline):
    path = tmp_path / "a.csv"
    malformed_inputs = {
        "unclosed": b'n,note\n1,"open\n2,x\n',
        "utf-8": b"n,note\n1,Zo\xeb\n",
    }
    for expected_error, content in malformed_inputs.items():
        path.write_bytes(content)
        with pytest.raises(CheckFailed, match=expected_error):
            files.read_csv(spark, str(path), multiline=multiline)
    latin1_df = files.read_csv(
        spark, str(path), encoding="latin-1", multiline=multiline
    )
    assert_rows(latin1_df, [(1, "Zoë")])


def test_reads_utf16_csv(spark, tmp_path):
    (tmp_path / "a.csv").write_text('n,note\n1,"Zoë, ∢"\n', encoding="utf-16")
    df = files.read_csv(spark, str(tmp_path), encoding="utf-16", multiline=True)
    assert_rows(df, [(1, "Zoë, ∢")])


def test_csv_files_with_different_headers_fail(spark, tmp_path):
    (tmp_path / "a.csv").write_text("x,y\n1,2\n")
    (tmp_path / "b.csv").write_text("y,x\n2,1\n")
    with pytest.raises(Exception, match="header"):
        files.read_csv(spark, str(tmp_path), "x int, y int").collect()


@pytest.mark.parametrize(
    "encoding, delimiter", [("utf-8-sig", ","), ("latin-1", ";"), ("utf-8", "\t")]
)
def test_csv_dialect_is_detected(spark, tmp_path, encoding, delimiter):
    lines = [f"id{delimiter}name", f"1{delimiter}Ann", f"2{delimiter}Zoë"]
    (tmp_path / "a.csv").write_text("\n".join(lines), encoding=encoding)
    df = files.read_csv_fallback(spark, str(tmp_path))
    assert df.columns == ["id", "name"]
    assert_rows(df, [(1, "Ann"), (2, "Zoë")])


def test_nested_json_is_flattened_without_exploding_arrays(spark, tmp_path):
    record = {"customer": {"id": 7, "home": {"city": "Oslo"}}, "tags": ["a", "b"]}
    (tmp_path / "a.json").write_text(json.dumps([record], indent=2))
    flat_df = files.flatten_nested(files.read_dataset(spark, str(tmp_path / "a.json")))
    assert flat_df.columns == ["customer.home.city", "customer.id", "tags"]
    assert_rows(flat_df, [("Oslo", 7, ["a", "b"])])


def test_unsupported_format_is_rejected(spark):
    with pytest.raises(ValueError, match="xlsx"):
        files.read_dataset(spark, "sales.xlsx")


def test_write_table_save_modes(spark, table, tmp_path):
    df = table("n int", [1, 2])
    assert write_table(df, "numbers", "fail", path=str(tmp_path / "a")) == 2
    assert write_table(df, "numbers", "append", path=str(tmp_path / "b")) == 4
    with pytest.raises(AnalysisException):
        write_table(df, "numbers", "fail")
    assert write_table(df, "numbers", path=str(tmp_path / "a")) == 2
    assert_rows(read_table(spark, "numbers"), [(1,), (2,)])
    with pytest.raises(ValueError):
        write_table(df, "numbers", "merge")


def test_append_preserves_data_of_dropped_external_table(spark, table, tmp_path):
    df = table("n int", [1, 2])
    path = str(tmp_path / "kept")
    write_table(df, "forgotten", path=path)
    spark.sql("DROP TABLE forgotten")
    assert write_table(df, "forgotten", "append", path=path) == 4


def test_snapshots_are_retained_and_corruption_is_detected(spark, table, tmp_path):
    df = table(
        "at timestamp_ntz, amount double", [(datetime(2025, 1, n), 1.5) for n in (1, 2)]
    )
    first, second = (
        write_snapshot(df.coalesce(1), str(tmp_path), "at") for _ in range(2)
    )
    Path(second, "data", "stray.csv").write_text("at,amount\n,1\n")
    verified = [
        verify_snapshot(spark, path, "amount").first().verified
        for path in (first, second)
    ]
    assert verified == [True, False]
    with pytest.raises(CheckFailed, match="manifest"):
        verify_snapshot(spark, str(tmp_path), "amount")


def test_snapshot_round_trips_special_characters(spark, table, tmp_path):
    rng = random.Random(7)

    def generate_text():
        return "".join(rng.choices('a ,""\\#\r\n\x00\ufeffé', k=rng.randrange(5)))

    rows = [
        (generate_text(), None, 1.0, generate_text(), generate_text())
        for _ in range(5000)
    ]
    schema = "first string, at timestamp_ntz, amount double, middle string, last string"
    folder = write_snapshot(table(schema, rows), str(tmp_path), "at")
    manifest = verify_snapshot(spark, folder, "amount").first()
    assert (manifest.verified, manifest.amount_read_back) == (True, len(rows))
    snapshot_df = files.read_csv(
        spark, f"{folder}/data", schema, multiline=True
    ).fillna("")
    assert_rows(snapshot_df, rows)


def test_discarding_temp_folder_preserves_sibling_files(spark, tmp_path):
    (tmp_path / "keep").write_text("")
    temp_folder = storage.TempFolder(spark, str(tmp_path))
    storage.write_text_atomically(spark, f"{temp_folder.path}/note", "Zoë")
    assert storage.read_text(spark, f"{temp_folder.path}/note") == "Zoë"
    temp_folder.discard()
    assert storage.list_names(spark, str(tmp_path)) == ["keep"]


def test_outputs_default_to_the_configured_shared_folder(spark):
    first, second = (workspace.resolve_output_folder(spark, "job") for _ in range(2))
    assert first != second
    assert first.startswith(
        storage.qualify_path(spark, spark.conf.get("spark.checkpoint.dir"))
    )


def mock_cluster_session(conf, master="yarn"):
    dirs = [None]
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: dirs[-1], setCheckpointDir=dirs.append
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_cluster_session_never_falls_back_to_local_folder():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(
            mock_cluster_session({"spark.sql.warehouse.dir": "file:/warehouse"})
        )
    conf = {"spark.sql.warehouse.dir": "hdfs:///warehouse"}
    assert workspace.get_shared_folder(mock_cluster_session(conf)).startswith(
        "hdfs:///warehouse/"
    )
    checkpoint_conf = {**conf, "spark.checkpoint.dir": "hdfs:///work"}
    assert (
        workspace.get_shared_folder(mock_cluster_session(checkpoint_conf))
        == "hdfs:///work"
    )


def test_local_session_falls_back_to_warehouse_dir():
    session = mock_cluster_session(
        {"spark.sql.warehouse.dir": "file:/warehouse"}, "local[2]"
    )
    assert workspace.get_shared_folder(session).startswith("file:/warehouse/")


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(1).count) == [3, 1]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)
