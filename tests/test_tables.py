"""Test idempotent writes for Parquet tables, the analysis store and its maintenance jobs."""

from datetime import date
from pathlib import Path

import pytest

from ictalwatch import schemas
from ictalwatch.folders import Folder
from ictalwatch.jobs import dashboards
from ictalwatch.jobs import store as jobs
from ictalwatch.jobs.notifications import notify_observers
from ictalwatch.sinks.store import (
    DatabaseStore,
    FolderStore,
    open_store,
    build_table_ddl,
)
from ictalwatch.sinks.tables import Table
from ictalwatch.streaming import followers, signal
from ictalwatch.streaming.runner import Run, await_all
from tests.support import timestamp_at, create_df, get_query_plan, collect_sorted_tuples

SECONDS_PER_DAY = 86400


def window(
    end: int, score: float | None = 0.5, instr: int | None = None, subject: str = "s"
) -> tuple:
    return (
        timestamp_at(end if instr is None else instr),
        timestamp_at(end),
        subject,
        "CZ-PZ",
        score,
        4096,
    )


def list_parquet_files(directory: Path) -> set[Path]:
    return set(directory.glob("*.parquet"))


@pytest.fixture
def rows(spark):
    return lambda *windows: create_df(spark, windows, schemas.ANALYSIS)


@pytest.fixture
def store(spark, tmp_path):
    return FolderStore(spark, str(tmp_path / "store"), schemas.WINDOW_KEY)


def test_unwritten_table_reads_as_empty(store):
    assert store.read().columns == list(schemas.ANALYSIS_COLUMNS)
    assert store.read().count() == 0


def test_append_missing_skips_existing_keys(store, rows):
    store.append_missing(rows(window(4), window(SECONDS_PER_DAY, None)))
    store.append_missing(
        rows(window(4, 0.75), window(SECONDS_PER_DAY, None), window(8))
    )
    store.append_missing(rows())
    assert collect_sorted_tuples(store.read()) == [
        window(4),
        window(8),
        window(SECONDS_PER_DAY, None),
    ]


def test_replace_rejects_directory_with_unrelated_files(spark, tmp_path, rows):
    (tmp_path / "thesis.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        FolderStore(spark, str(tmp_path)).replace(rows(window(4)))
    assert (tmp_path / "thesis.txt").exists()


def test_range_read_prunes_date_partitions(store, rows):
    store.replace(rows(window(4), window(SECONDS_PER_DAY), window(2 * SECONDS_PER_DAY)))
    for day in ("2024-03-10", "2024-03-12"):
        for file in list_parquet_files(Path(store.path, f"instr_date={day}")):
            file.write_bytes(b"damaged on purpose for the test")
    in_range_df = store.between(
        timestamp_at(SECONDS_PER_DAY), timestamp_at(2 * SECONDS_PER_DAY)
    )
    assert collect_sorted_tuples(in_range_df) == [window(SECONDS_PER_DAY)]
    assert "GreaterThanOrEqual(instr_time" in get_query_plan(in_range_df)


def test_merge_moves_windows_between_dates_and_rewrites_only_affected_partitions(
    spark, store, rows
):
    store.replace(
        rows(
            window(4),
            window(SECONDS_PER_DAY + 4, instr=-SECONDS_PER_DAY),
            window(SECONDS_PER_DAY + 8),
        )
    )
    unaffected_files = list_parquet_files(Path(store.path, "instr_date=2024-03-10"))
    recomputed_df = rows(window(SECONDS_PER_DAY + 4, None), window(3 * SECONDS_PER_DAY))
    expected = [
        window(4),
        window(SECONDS_PER_DAY + 4, None),
        window(SECONDS_PER_DAY + 8),
        window(3 * SECONDS_PER_DAY),
    ]

    result_df = jobs.merge_into_store(spark, recomputed_df, store.path)
    actions = ["kept", "updated", "kept", "inserted"]
    assert collect_sorted_tuples(result_df) == [
        (*row, action) for row, action in zip(expected, actions)
    ]
    jobs.merge_into_store(spark, recomputed_df, store.path)
    assert collect_sorted_tuples(store.read()) == expected
    assert (
        list_parquet_files(Path(store.path, "instr_date=2024-03-10"))
        == unaffected_files
    )


def test_upsert_recovers_from_interrupted_partition_swap(
    store, rows, tmp_path, monkeypatch
):
    def remove_partition_and_fail(table):
        Path(table.path, "instr_date=2024-03-10").rename(tmp_path / "lost")
        raise OSError("stopped")

    store.replace(rows(window(4), window(8)))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Table, "_publish_staged", remove_partition_and_fail)
        store.upsert(rows(window(8, 1.0)))
    store.upsert(rows(window(8, 1.0)))
    assert collect_sorted_tuples(store.read()) == [window(4), window(8, 1.0)]


def test_upsert_does_not_list_unaffected_partitions(spark, tmp_path, monkeypatch):
    table = signal.window_count_table(spark, str(tmp_path / "counts"))
    schema = table.read().schema.toDDL()
    table.upsert(
        create_df(
            spark, [("s", "c", timestamp_at(4), timestamp_at(3), 1, False)], schema
        )
    )
    for block in range(10_000):
        (tmp_path / f"counts/time_block={block}").mkdir()
    with monkeypatch.context() as patch:
        patch.delattr(Folder, "names")
        table.upsert(
            create_df(
                spark, [("s", "c", timestamp_at(4), timestamp_at(3), 2, False)], schema
            )
        )
    assert (
        spark.read.parquet(str(next(tmp_path.glob("counts/time*/*.parquet"))))
        .first()
        .num_datapoints
        == 2
    )


def test_read_near_prunes_buckets_and_time_ranges_despite_clock_skew(spark, tmp_path):
    archive = signal.archive_table(spark, str(tmp_path / "archive"))

    def make_samples_df(*subject_times):
        rows = [
            (subject, "c", timestamp_at(second), timestamp_at(second), 1.0)
            for subject, second in subject_times
        ]
        return create_df(spark, rows, archive.read().schema.toDDL())

    archive.append(
        make_samples_df(
            *((f"s{n}", second) for n in range(20) for second in range(0, 3700, 10))
        )
    )
    nearby_df = archive.read_near(
        make_samples_df(("s1", 3690), ("s1", 3700), ("s2", 100))
    )
    assert collect_sorted_tuples(nearby_df.select("subject_id", "instr_time")) == [
        ("s1", timestamp_at(3690)),
        ("s2", timestamp_at(100)),
    ]
    assert len(nearby_df.inputFiles()) <= 2 < len(archive.read().inputFiles())


def test_load_overwrites_store_and_rejects_rows_with_null_series_key(
    spark, store, rows, tmp_path
):
    store.replace(rows(window(SECONDS_PER_DAY)))
    history_df = rows(window(4), window(4), window(8, None), window(4, subject=None))
    totals_df = jobs.load_store(
        spark, history_df, store.path, str(tmp_path / "refused")
    )
    assert collect_sorted_tuples(totals_df) == [
        (
            timestamp_at(0).date(),
            "s",
            3,
            2,
            1,
            3 * 4096,
            timestamp_at(4),
            timestamp_at(8),
        )
    ]
    assert collect_sorted_tuples(spark.read.parquet(str(tmp_path / "refused"))) == [
        window(4, subject=None)
    ]


def test_compaction_quarantines_null_window_keys_and_never_overwrites_source(
    spark, store, rows, tmp_path
):
    null_key_row = (timestamp_at(4), None, "s", "CZ-PZ", 0.5, 1)
    store.replace(rows(window(4), window(4, 0.75), null_key_row))
    compacted_df = jobs.compact_store(
        spark, store.read(), str(tmp_path / "new"), str(tmp_path / "aside")
    )
    assert collect_sorted_tuples(compacted_df) == [(*window(4, 0.75), 2)]
    assert collect_sorted_tuples(spark.read.parquet(str(tmp_path / "aside"))) == [
        null_key_row
    ]
    with pytest.raises(ValueError, match="own files"):
        jobs.compact_store(spark, store.read(), store.path, str(tmp_path / "aside"))


def test_notify_observers_rerun_adds_only_new_episodes(spark, rows, tmp_path):
    shifts_df = create_df(
        spark, [(1, 7, "s", timestamp_at(0), None)], schemas.TABLES["observer_shifts"]
    )
    outbox_path = str(tmp_path / "outbox")
    uncovered_path = str(tmp_path / "uncovered")
    notify_observers(spark, rows(window(4)), shifts_df, outbox_path, uncovered_path)
    updated_scores_df = rows(
        window(4), window(8), window(40), window(4, subject="alone")
    )
    notifications_df = notify_observers(
        spark, updated_scores_df, shifts_df, outbox_path, uncovered_path
    )
    assert collect_sorted_tuples(notifications_df) == [
        ("s", "CZ-PZ", timestamp_at(end), 7, timestamp_at(end), 0.5) for end in (4, 40)
    ]
    assert collect_sorted_tuples(spark.read.parquet(uncovered_path)) == [
        ("alone", "CZ-PZ", timestamp_at(4))
    ]


def test_database_store_requires_credentials_in_environment(spark, monkeypatch):
    monkeypatch.delenv("POSTGRES_USER", raising=False)
    with pytest.raises(RuntimeError, match="POSTGRES_USER"):
        open_store(spark, "jdbc:postgresql://db.example/eeg")


@pytest.fixture
def database(spark, tmp_path, monkeypatch) -> str:
    # Dummy credentials for the embedded, in-memory Derby database that ships with Spark.
    monkeypatch.setenv("POSTGRES_USER", "app")
    monkeypatch.setenv("POSTGRES_PASSWORD", "unused")
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    return f"jdbc:derby:memory:{tmp_path.name};create=true#scores"


def test_table_ddl_has_one_partition_per_day():
    ddl = build_table_ddl(date(2024, 2, 28), date(2024, 2, 29), "scores")
    assert all(f"\n    {name} " in ddl for name in schemas.ANALYSIS_COLUMNS)
    assert [
        ddl.count(clause) for clause in ("NOT NULL", "instr_time DESC", "FOR VALUES")
    ] == [3, 2, 2]
    assert (
        "scores_20240229 PARTITION OF scores FOR VALUES FROM ('2024-02-29') TO ('2024-03-01')"
        in ddl
    )


def test_paging_and_dashboards_read_from_database_store(
    spark, rows, database, tmp_path
):
    rules_df = create_df(spark, [(1, None, None, 0.25)], schemas.TABLES["alert_rules"])
    shifts_df = create_df(
        spark,
        [
            (1, 7, "s", timestamp_at(-SECONDS_PER_DAY), None),
            (2, 7, "s", timestamp_at(0), timestamp_at(64)),
        ],
        schemas.TABLES["observer_shifts"],
    )
    outbox_path = str(tmp_path / "outbox")
    run = Run(str(tmp_path / "progress"))
    for window_ends in [(4, 8), (60, 64, 68)]:
        open_store(spark, database).append(rows(*map(window, window_ends)))
        await_all(
            followers.start_pages(
                spark, database, rules_df, shifts_df, outbox_path, run
            )
        )
    assert collect_sorted_tuples(
        followers.page_outbox(spark, outbox_path).read().select("page_time")
    ) == [(timestamp_at(4),), (timestamp_at(64),)]
    assert collect_sorted_tuples(
        dashboards.shift_dashboards(spark, database, shifts_df).select("n_windows")
    ) == [(3,), (5,)]


def test_database_store_append_missing_is_idempotent(spark, rows, database):
    store = open_store(spark, database)
    assert isinstance(store, DatabaseStore)

    store.append_missing(rows(window(4), window(8, None)))
    store.append_missing(rows(window(8, None), window(SECONDS_PER_DAY)))
    assert collect_sorted_tuples(store.read()) == [
        window(4),
        window(8, None),
        window(SECONDS_PER_DAY),
    ]
    assert collect_sorted_tuples(
        store.between(timestamp_at(8), timestamp_at(SECONDS_PER_DAY))
    ) == [window(8, None)]
    store.replace(rows())
    assert collect_sorted_tuples(store.read()) == []
