"""Test checkpoint recovery: feed each streaming job incrementally, crash it between write and commit, then restart."""

from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from ictalwatch import schemas
from ictalwatch.plans import streams
from ictalwatch.plans.workspace import Workspace
from ictalwatch.settings import Windowing
from ictalwatch.sinks.quarantine import line_quarantine, message_quarantine
from ictalwatch.sinks.store import FolderStore
from ictalwatch.streaming import followers, scoring, signal, uploads
from ictalwatch.streaming.runner import Run, await_all
from tests.awkward_tables import make_message
from tests.support import (
    assert_rows_equal,
    timestamp_at,
    create_df,
    run_named_query,
    collect_sorted_tuples,
    write_rows,
)


class Crash(Exception):
    pass


class CrashingRun(Run):
    """A run that fails right after each query writes its first micro-batch."""

    def start(self, name, stream, batch_handler, mode="append"):
        def write_and_crash(batch_df, batch_id):
            batch_handler(batch_df, batch_id)
            raise Crash

        return super().start(name, stream, write_and_crash, mode)


def split_in_half(table: pa.Table, column: str | None) -> list[pa.Table]:
    """Split the table at the median of ``column``, or at the middle row if ``column`` is None."""
    if column is None:
        return [table[: len(table) // 2], table[len(table) // 2 :]]
    is_below_median = pc.less(table[column], table[column].sort()[len(table) // 2])
    return [table.filter(is_below_median), table.filter(pc.invert(is_below_median))]


@pytest.fixture
def out(tmp_path):
    return lambda name: str(tmp_path / name)


@pytest.fixture
def interrupted(awkward_dir, tmp_path):
    """Return a helper that runs ``start(source, run)`` on half a table, crashes it on the rest, and restarts it."""

    def crash_and_resume(table_name: str, split_col: str | None, start) -> None:
        source_dir = tmp_path / "inbox.parquet"
        checkpoint_dir = str(tmp_path / "checkpoint")
        source_dir.mkdir()
        first_half, second_half = split_in_half(
            pq.read_table(f"{awkward_dir}/{table_name}.parquet"), split_col
        )
        pq.write_table(first_half, source_dir / "first.parquet")
        await_all(start(str(source_dir), Run(checkpoint_dir)))
        pq.write_table(second_half, source_dir / "second.parquet")
        for query in start(str(source_dir), CrashingRun(checkpoint_dir)):
            with pytest.raises(Exception, match="Crash"):
                query.awaitTermination()
        await_all(start(str(source_dir), Run(checkpoint_dir)))

    return crash_and_resume


def assert_quarantined_once(spark, path: str, data_dir: str) -> None:
    columns = [*schemas.RECORD_KEY, "reason"]
    quarantined_df = message_quarantine(spark, path).read()
    assert_rows_equal(
        quarantined_df.select(columns),
        run_named_query(data_dir, "quarantine_messages").select(columns),
    )


def test_scoring_with_alerts(spark, awkward_dir, interrupted, out):
    def start(source, run):
        return scoring.start_scoring_with_alerts(
            spark, source, out("store"), out("alerts"), out("quarantine"), run
        )

    interrupted("eeg_messages", "broker_time", start)
    assert_rows_equal(
        FolderStore(spark, out("store")).read(),
        streams.stream_indicator_job(spark, awkward_dir).toArrow(),
    )
    alerts_df = scoring.subject_alert_table(spark, out("alerts")).read()
    assert not alerts_df.isEmpty()
    assert_rows_equal(
        alerts_df, streams.stream_messages_to_alerts(spark, awkward_dir).toArrow()
    )
    assert_quarantined_once(spark, out("quarantine"), awkward_dir)


def test_window_counts(spark, awkward_dir, interrupted, out):
    interrupted(
        "eeg_messages",
        "broker_time",
        lambda source, run: signal.start_window_counts(
            spark, source, out("counts"), run
        ),
    )
    assert_rows_equal(
        signal.window_count_table(spark, out("counts")).read(),
        run_named_query(awkward_dir, "stream_window_counts"),
    )


def test_sessions(spark, awkward_dir, interrupted, out):
    interrupted(
        "eeg_messages",
        "broker_time",
        lambda source, run: signal.start_sessions(spark, source, out("sessions"), run),
    )
    uninterrupted_df = streams.stream_monitoring_sessions(spark, awkward_dir)
    assert_rows_equal(
        signal.session_table(spark, out("sessions")).read(), uninterrupted_df.toArrow()
    )


def test_archive(spark, awkward_dir, interrupted, out):
    output_paths = out("archive"), out("quarantine")
    interrupted(
        "eeg_messages",
        "broker_time",
        lambda source, run: signal.start_archive(spark, source, *output_paths, run),
    )
    assert_rows_equal(
        signal.archive_table(spark, out("archive")).read(),
        run_named_query(awkward_dir, "stream_sample_archive"),
    )
    assert_quarantined_once(spark, out("quarantine"), awkward_dir)


def test_rule_alerts(spark, awkward_dir, interrupted, out):
    rules_df = Workspace(spark, awkward_dir).table("alert_rules")
    interrupted(
        "eeg_analysis",
        None,
        lambda source, run: followers.start_rule_alerts(
            spark, source, rules_df, out("alerts"), run
        ),
    )
    alerts_df = followers.rule_alert_table(spark, out("alerts")).read()
    # When a window is rewritten, its alert keeps whichever score exceeded the threshold first.
    assert alerts_df.filter("abnormality_indicator <= threshold").isEmpty()
    expected = run_named_query(awkward_dir, "stream_threshold_alerts").drop_columns(
        "abnormality_indicator"
    )
    assert_rows_equal(alerts_df.drop("abnormality_indicator"), expected)


def test_pages(spark, awkward_dir, interrupted, out):
    workspace = Workspace(spark, awkward_dir)
    lookup_dfs = workspace.table("alert_rules"), workspace.table("observer_shifts")
    interrupted(
        "eeg_analysis",
        "ingest_time",
        lambda source, run: followers.start_pages(
            spark, source, *lookup_dfs, out("box"), run
        ),
    )
    assert_rows_equal(
        followers.page_outbox(spark, out("box")).read(),
        run_named_query(awkward_dir, "stream_observer_pages"),
    )


@pytest.mark.parametrize(
    ("start", "table", "cut_by", "statement"),
    [
        (
            followers.start_latest_state,
            followers.latest_state_table,
            None,
            "stream_latest_state",
        ),
        (
            followers.start_hourly_rollup,
            followers.rollup_table,
            None,
            "stream_hourly_rollup",
        ),
        (
            followers.start_transitions,
            followers.transition_table,
            "ingest_time",
            "stream_alert_transitions",
        ),
    ],
)
def test_store_consumers(
    spark, awkward_dir, interrupted, out, start, table, cut_by, statement
):
    interrupted(
        "eeg_analysis",
        cut_by,
        lambda source, run: start(spark, source, out("target"), run),
    )
    assert_rows_equal(
        table(spark, out("target")).read(), run_named_query(awkward_dir, statement)
    )
    assert followers.out_of_order_table(spark, out("target")).read().isEmpty()


def test_transitions_route_late_windows_to_out_of_order_table(spark, tmp_path, out):
    for batch_no, window_ends in enumerate([(8,), (4, 12)]):
        rows = [
            (timestamp_at(end), timestamp_at(end), "s", "c", 0.5, 4096)
            for end in window_ends
        ]
        write_rows(tmp_path / "store" / f"{batch_no}.parquet", rows, schemas.ANALYSIS)
        await_all(
            followers.start_transitions(
                spark, out("store"), out("changes"), Run(out("checkpoint"))
            )
        )
    assert collect_sorted_tuples(
        followers.out_of_order_table(spark, out("changes")).read()
    ) == [("s", "c", timestamp_at(4), 0.5)]
    assert followers.transition_table(spark, out("changes")).read().count() == 1


def test_upload_export(spark, awkward_dir, interrupted, out):
    requests_df = Workspace(spark, awkward_dir).table("export_requests")
    file_versions = set()

    def record_file_versions():
        file_versions.update(
            (file, file.stat().st_mtime_ns) for file in Path(out("csv")).rglob("*.csv")
        )

    def start(source, run):
        record_file_versions()
        return uploads.start_export(
            spark, source, out("csv"), requests_df, out("ledger"), run
        )

    interrupted("edf_files", "content", start)
    record_file_versions()
    assert set(Counter(file for file, _ in file_versions).values()) == {1}
    uninterrupted_df = streams.stream_export_recordings(spark, awkward_dir)
    assert_rows_equal(
        uploads.export_ledger(spark, out("ledger")).read(), uninterrupted_df.toArrow()
    )


def test_upload_screening(spark, awkward_dir, interrupted, out):
    job_args = (
        out("screening"),
        Workspace(spark, awkward_dir).table("tape_replays"),
        out("quarantine"),
    )
    interrupted(
        "csv_files",
        "content",
        lambda source, run: uploads.start_screening(spark, source, *job_args, run),
    )
    uninterrupted_df = streams.stream_csv_screening(spark, awkward_dir)
    assert_rows_equal(
        uploads.screening_table(spark, out("screening")).read(),
        uninterrupted_df.toArrow(),
    )
    n_bad_lines = pc.sum(
        run_named_query(awkward_dir, "csv_file_audit")["n_bad_lines"]
    ).as_py()
    assert line_quarantine(spark, out("quarantine")).read().count() == n_bad_lines


def test_late_sample_is_dropped_only_from_closed_windows(spark, tmp_path, out):
    for batch_no, seconds in enumerate([(1, 13), (2, 100)]):
        records = [
            make_message(10 * batch_no + i, second) for i, second in enumerate(seconds)
        ]
        write_rows(tmp_path / "log" / f"{batch_no}.parquet", records, schemas.MESSAGES)
        await_all(
            scoring.start_scoring(
                spark,
                out("log"),
                out("store"),
                out("quarantine"),
                Run(out("checkpoint")),
            )
        )
    counts_df = (
        FolderStore(spark, out("store")).read().select("ingest_time", "num_datapoints")
    )
    assert collect_sorted_tuples(counts_df) == [
        (timestamp_at(4 * n), count) for n, count in enumerate([1, 1, 2, 3, 1, 1, 1], 1)
    ]


def test_chained_live_jobs_can_start_before_store_exists(spark, tmp_path, out):
    (tmp_path / "log").mkdir()
    rules_df = create_df(spark, [(1, None, None, -10.0)], schemas.TABLES["alert_rules"])
    run = Run(out("checkpoint"), live=True)
    windowing = Windowing(size_s=4, min_samples=8)
    alert_queries = followers.start_rule_alerts(
        spark, out("store"), rules_df, out("alerts"), run
    )
    queries = (
        scoring.start_scoring(
            spark, out("log"), out("store"), out("quarantine"), run, windowing
        )
        + alert_queries
    )
    try:
        records = [make_message(n, n / 4, voltage=n % 5) for n in range(33)]
        Path(write_rows(tmp_path / "draft.parquet", records, schemas.MESSAGES)).rename(
            tmp_path / "log/0.parquet"
        )
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    assert collect_sorted_tuples(
        followers.rule_alert_table(spark, out("alerts")).read().select("ingest_time")
    ) == [(timestamp_at(4),)]
