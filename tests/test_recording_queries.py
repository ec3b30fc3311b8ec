"""Test the EDF queries and tape scoring against a field-by-field reference parser."""

from collections import Counter
from datetime import timedelta

import pytest

from ictalwatch.plans import recordings as queries
from ictalwatch.plans import streams
from ictalwatch.settings import STANDARD_MONTAGE
from tests import brute_force as brute
from tests.support import assert_rows_equal, read_rows, run_named_query


@pytest.fixture(scope="session")
def files(data_dir):
    """Return each EDF file with the ID and tape type of its latest export request."""
    requests = sorted(
        read_rows(data_dir, "export_requests"), key=lambda row: row["request_id"]
    )
    latest_requests = {
        (row["subject_id"], row["tape"]): (row["request_id"], row["tape_type"])
        for row in requests
    }
    recordings = [
        brute.Recording(row["file_path"], row["content"])
        for row in read_rows(data_dir, "edf_files")
    ]
    return [
        (file, *latest_requests.get((file.subject, file.tape), (None, None)))
        for file in recordings
    ]


@pytest.fixture(scope="session")
def readable(files):
    return [entry for entry in files if entry[0].status == "ok"]


@pytest.fixture(scope="session")
def exports(files):
    return {
        file: file.csv_lines(tape_type)
        for file, _, tape_type in files
        if file.export_status(tape_type) == "exported"
    }


def test_edf_validation(spark, data_dir, files):
    expected = [
        (file.path, file.subject, file.tape, len(file.content), file.status)
        for file, *_ in files
    ]
    assert_rows_equal(queries.edf_validation(spark, data_dir), expected)


def test_reconcile_recording_archive(spark, data_dir, files, exports):
    edf_status = {
        (file.subject, file.tape): file.status for file, *_ in files if file.subject
    }
    exported_frame_counts = {
        (f.subject, f.tape): (len(lines) - 1) * (lines[1].count(",") >= 23)
        for f, lines in exports.items()
    }
    audits = run_named_query(data_dir, "csv_file_audit").to_pylist()
    csv_frame_counts = {
        tuple(audit["file_path"][:-4].split("/")[1].split("_")): audit["n_frames"]
        for audit in audits
    }
    request_counts, replay_counts = (
        Counter((row["subject_id"], row["tape"]) for row in read_rows(data_dir, name))
        for name in ("export_requests", "tape_replays")
    )
    expected = []
    for tape in {*edf_status, *csv_frame_counts, *request_counts, *replay_counts}:
        n_frames = csv_frame_counts.get(tape, exported_frame_counts.get(tape, 0))
        status_conditions = {
            "no_file": tape not in edf_status and tape not in csv_frame_counts,
            "not_requested": tape not in csv_frame_counts
            and edf_status.get(tape) == "ok"
            and not request_counts[tape],
            "unplayable": not n_frames,
            "not_replayed": not replay_counts[tape],
        }
        status = next(filter(status_conditions.get, status_conditions), "replayed")
        expected.append(
            (
                *tape,
                tape in edf_status,
                tape in csv_frame_counts,
                request_counts[tape],
                replay_counts[tape],
                n_frames,
                status,
            )
        )
    assert_rows_equal(queries.reconcile_recording_archive(spark, data_dir), expected)


def test_edf_signal_catalog(spark, data_dir, readable):
    expected = [
        (
            file.path,
            signal_no,
            signal["label"],
            signal["unit"],
            signal["n"] / file.seconds,
            signal["n"] * file.n_records,
        )
        + (signal["low"], signal["high"], file.recorded_at())
        for file, *_ in readable
        for signal_no, signal in enumerate(file.signals, 1)
    ]
    assert_rows_equal(
        queries.edf_signal_catalog(spark, data_dir), expected, tolerance=0
    )


def test_edf_samples(spark, data_dir, readable):
    expected = [
        (file.path, signal_no, index, index / (signal["n"] / file.seconds), value)
        for file, *_ in readable
        for signal_no, (signal, values) in enumerate(
            zip(file.signals, file.values()), 1
        )
        for index, value in enumerate(values)
    ]
    assert_rows_equal(queries.edf_samples(spark, data_dir), expected, tolerance=0)


def test_montage_selection(spark, data_dir, readable):
    channels = dict(enumerate(STANDARD_MONTAGE, 1))
    expected = []
    for file, request_id, tape_type in readable:
        if request_id is not None:
            for position, (signal_no, name) in enumerate(
                (file.kept(tape_type) or {}).items(), 1
            ):
                channel = channels.get(position)
                expected.append(
                    (
                        file.path,
                        signal_no,
                        request_id,
                        position,
                        name,
                        channel,
                        name == channel,
                    )
                )
    assert_rows_equal(queries.montage_selection(spark, data_dir), expected)


def test_infer_tape_type(spark, data_dir, readable):
    expected = []
    for file, _, requested_type in readable:
        inferred_type, n_matching = {23: "1", 24: "2", 28: "3", 38: "4"}.get(
            len(file.signals)
        ), None
        if inferred_type:
            labels = [
                file.signals[signal_no - 1]["label"].upper()
                for signal_no in file.kept(inferred_type)
            ]
            n_matching = sum(
                label == name.removesuffix(".1")
                for label, name in zip(labels, STANDARD_MONTAGE)
            )
        types_match = (
            None
            if None in (inferred_type, requested_type)
            else inferred_type == requested_type
        )
        expected.append(
            (
                file.path,
                len(file.signals),
                inferred_type,
                n_matching,
                requested_type,
                types_match,
            )
        )
    assert_rows_equal(queries.infer_tape_type(spark, data_dir), expected)


def test_export_recordings_to_csv(spark, data_dir, exports):
    expected = [
        (file.path[:-3] + "csv", *line)
        for file, lines in exports.items()
        for line in enumerate(lines, 1)
    ]
    assert_rows_equal(queries.export_recordings_to_csv(spark, data_dir), expected)


def test_stream_export_recordings(spark, data_dir, files, exports):
    def summarize_export(file, tape_type):
        lines = exports[file]
        return (
            file.path[:-3] + "csv",
            len(file.kept(tape_type)),
            len(lines),
            sum(len(line.encode()) + 1 for line in lines),
        )

    expected = [
        (
            file.path,
            file.export_status(tape_type),
            *(summarize_export(file, tape_type) if file in exports else [None] * 4),
        )
        for file, _, tape_type in files
    ]
    assert_rows_equal(streams.stream_export_recordings(spark, data_dir), expected)


def test_recordings_to_indicators(spark, data_dir, exports):
    lines_by_tape = {
        (file.subject, file.tape): lines for file, lines in exports.items()
    }
    samples = []
    for replay in read_rows(data_dir, "tape_replays"):
        for line_no, line in enumerate(
            lines_by_tape.get((replay["subject_id"], replay["tape"]), [])[1:], 2
        ):
            seconds, *voltages = map(float, line.split(","))
            if len(voltages) >= 23:
                time = replay["started_at"] + timedelta(seconds=seconds)
                frame_key = (replay["replay_id"], line_no, replay["subject_id"])
                samples += [
                    (*frame_key, channel, time, voltage)
                    for channel, voltage in zip(STANDARD_MONTAGE, voltages)
                ]
    assert_rows_equal(
        queries.recordings_to_indicators(spark, data_dir),
        brute.score_replay_windows(samples),
    )


def test_stream_csv_screening(spark, data_dir):
    series = {}
    for *key, window_end, _, score, _ in brute.score_replay_windows(
        zip(*run_named_query(data_dir, "csv_long_samples").to_pydict().values())
    ):
        series.setdefault(tuple(key), []).append((score, window_end))
    expected = []
    for key, windows in series.items():
        scored_windows = [window for window in windows if window[0] is not None]
        peak = min(
            scored_windows,
            key=lambda window: (-window[0], window[1]),
            default=(None, None),
        )
        expected.append(
            (
                *key,
                len(windows),
                len(scored_windows),
                sum(score > 0.25 for score, _ in scored_windows),
                *peak,
            )
        )
    assert_rows_equal(streams.stream_csv_screening(spark, data_dir), expected)
