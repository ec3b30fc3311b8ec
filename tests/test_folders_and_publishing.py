"""Test that no file, tape or frame is silently dropped and that publishing is resumable."""

import json
from collections import defaultdict

import pytest

from ictalwatch import schemas
from ictalwatch.jobs import recordings as jobs
from ictalwatch.plans import recordings, streams
from ictalwatch.plans.workspace import Workspace
from ictalwatch.sinks.quarantine import line_quarantine
from ictalwatch.sinks.topic import KafkaTopic, LogFolder
from ictalwatch.sources.messages import Topic
from ictalwatch.sources.recordings import read_recordings
from ictalwatch.streaming import uploads
from ictalwatch.streaming.runner import Run, await_all
from tests.awkward_tables import LABELS, csv_line, make_edf_file
from tests.support import (
    assert_rows_equal,
    timestamp_at,
    create_df,
    read_rows,
    run_named_query,
    collect_sorted_tuples,
    write_tables,
)


def tape(name: str, *times: float) -> tuple:
    return (
        f"{name[0]}/{name}.csv",
        timestamp_at(0),
        "\n".join(["header", *map(csv_line, times)]),
    )


@pytest.fixture(scope="module")
def folders(awkward_dir, tmp_path_factory):
    """Write the edge-case recordings to disk and return the root directory."""
    root = tmp_path_factory.mktemp("real files+")
    for file_format in ("edf", "csv"):
        for row in read_rows(awkward_dir, f"{file_format}_files"):
            (file := root / file_format / row["file_path"]).parent.mkdir(
                parents=True, exist_ok=True
            )
            file.write_bytes(
                row["content"] if file_format == "edf" else row["content"].encode()
            )
    return root


def test_directory_and_table_sources_produce_same_ledger_and_audit(
    spark, awkward_dir, folders, tmp_path
):
    requests_df = Workspace(spark, awkward_dir).table("export_requests")
    ledger_path = str(tmp_path / "ledger")
    run = Run(str(tmp_path / "progress"))
    await_all(
        uploads.start_export(
            spark,
            str(folders / "edf"),
            str(tmp_path / "csv"),
            requests_df,
            ledger_path,
            run,
        )
    )
    expected_df = streams.stream_export_recordings(spark, awkward_dir)
    assert_rows_equal(
        uploads.export_ledger(spark, ledger_path).read(), expected_df.toArrow()
    )
    assert_rows_equal(
        jobs.audit_csv_files(spark, str(folders / "csv")),
        run_named_query(awkward_dir, "csv_file_audit"),
    )


def test_single_subject_is_reconciled_from_its_own_directories(
    spark, awkward_dir, folders, tmp_path
):
    workspace = Workspace(spark, awkward_dir)
    source_dirs = (str(folders / "edf"), str(folders / "csv"))
    assert all(
        "/edf/c/" in file
        for file in read_recordings(spark, source_dirs[0], "edf", "c").inputFiles()
    )
    tables = workspace.table("export_requests"), workspace.table("tape_replays")
    subject_df = jobs.reconcile_archive(
        spark, *source_dirs, *tables, str(tmp_path), subject="c"
    )
    assert_rows_equal(
        subject_df,
        recordings.reconcile_recording_archive(spark, awkward_dir)
        .filter("subject_id = 'c'")
        .toArrow(),
    )
    assert collect_sorted_tuples(spark.read.parquet(str(tmp_path / "strays"))) == [
        ("edf", "c/C_1.edf"),
        ("edf", "c/c_1.edf\n"),
    ]


def test_empty_files_are_listed_regardless_of_name(spark, tmp_path):
    (tmp_path / "a").mkdir()
    names = sorted(["a_1.edf", "a_2.EDF", "50% + é.txt"])
    for name in names:
        (tmp_path / "a" / name).touch()
    assert collect_sorted_tuples(read_recordings(spark, str(tmp_path), "edf")) == [
        (f"a/{name}", None, b"") for name in names
    ]


def test_every_tape_is_scheduled_or_reported(spark, tmp_path):
    files = [
        tape("a_1", 1.7e9),
        tape("a_2", -5),
        tape("a_3", 1e30),
        tape("a_4"),
        tape("a_5", 1),
    ]
    data_dir = write_tables(
        tmp_path,
        csv_files=[*files, tape("b_1", 9e12), tape("b_2", 9e12), tape("b_3", 1)],
    )
    assert_rows_equal(
        recordings.replay_schedule(spark, data_dir),
        run_named_query(data_dir, "replay_schedule"),
    )
    replays_df = jobs.schedule_replays(
        spark,
        f"{data_dir}/csv_files.parquet",
        timestamp_at(0),
        f"{data_dir}/replays",
        data_dir,
    )
    assert replays_df.count() == 7
    statuses = [
        status
        for _, status in collect_sorted_tuples(
            spark.read.parquet(f"{data_dir}/irregular")
        )
    ]
    assert statuses == [
        "negative_clock",
        "clock_overflow",
        "no_frames",
        "beyond_calendar",
    ]


def test_far_future_frames_are_replayed_and_timestamp_overflows_are_reported(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        csv_files=[tape("a_1", 0, 1, 1.5e11, 1e13)],
        edf_files=[
            (
                "a/a_1.edf",
                timestamp_at(0),
                make_edf_file(LABELS, n_records=3, seconds="5e12", per_record=1),
            )
        ],
        export_requests=[(1, "a", "1", "1")],
        tape_replays=[(1, "a", "1", timestamp_at(0))],
    )
    workspace = Workspace(spark, data_dir)
    requests_df = workspace.table("export_requests")
    replays_df = workspace.table("tape_replays")
    jobs.publish_tapes(
        spark, workspace.path("csv_files"), f"{data_dir}/log", replays_df, data_dir
    )
    assert LogFolder(spark, f"{data_dir}/log").table.read().count() == 69
    assert collect_sorted_tuples(
        line_quarantine(spark, f"{data_dir}/quarantine").read().drop("line")
    ) == [("a/a_1.csv", 5)]
    assert {
        row.n_windows for row in streams.stream_csv_screening(spark, data_dir).collect()
    } == {8}

    scores_df = jobs.score_recordings(
        spark,
        workspace.path("edf_files"),
        f"{data_dir}/scores",
        requests_df,
        replays_df,
        data_dir,
    )
    assert scores_df.count() == 2 * 4 * 23
    assert collect_sorted_tuples(spark.read.parquet(f"{data_dir}/beyond_calendar")) == [
        (1, "a/a_1.edf", 4)
    ]


def test_publishing_to_topic_resumes_after_last_completed_batch(
    spark, tmp_path, monkeypatch
):
    data_dir = write_tables(
        tmp_path, csv_files=[tape(f"a_{n}", 0, 1) for n in range(3)]
    )
    replays_df = create_df(
        spark,
        [(9 - n, "a", str(n), timestamp_at(2 * n)) for n in range(3)],
        schemas.TABLES["tape_replays"],
    )
    received = defaultdict(list)
    failure_flags = [False, True]

    def fake_send(_, records_df):
        if failure_flags and failure_flags.pop(0):
            raise ConnectionError
        for key, value in records_df.collect():
            received[bytes(key)].append(json.loads(value)["timestamp"] % 86400)

    monkeypatch.setattr(KafkaTopic, "_send", fake_send)
    publish_args = (
        spark,
        f"{data_dir}/csv_files.parquet",
        "kafka://broker.example/eeg",
        replays_df,
        f"{data_dir}/reports",
    )
    with pytest.raises(ConnectionError):
        jobs.publish_tapes(*publish_args, replays_per_shipment=1)
    jobs.publish_tapes(*publish_args, replays_per_shipment=1)
    assert list(received.values()) == [[0, 1, 2, 3, 4, 5]] * 23


def test_stream_defaults_to_earliest_offsets_and_bounded_batches():
    topic = Topic.parse("kafka://broker.example/eeg")
    assert topic.stream_options()["startingOffsets"] == "earliest"
    assert topic.stream_options()["maxOffsetsPerTrigger"] > 0
    assert topic.stream_options(startingOffsets="latest")["startingOffsets"] == "latest"
