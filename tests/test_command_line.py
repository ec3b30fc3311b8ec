"""End-to-end CLI tests on the local filesystem, from EDF recordings through CSV files and messages to scores."""

from collections import defaultdict

import pytest

from ictalwatch import cli, schemas
from ictalwatch.operators import messages
from ictalwatch.plans.registry import QUERIES
from ictalwatch.sinks.store import FolderStore
from tests import brute_force as brute
from tests.awkward_tables import LABELS, csv_line, make_edf_file
from tests.support import (
    assert_rows_equal,
    timestamp_at,
    create_df,
    collect_dicts,
    collect_sorted_tuples,
    write_rows,
)

EDF_RECORDING = make_edf_file([*LABELS, "ECG"], n_records=30, per_record=8, rhythm=50)
MIN_SAMPLES_OPTION = "--min-samples 100"


@pytest.fixture(scope="module")
def home(tmp_path_factory):
    return tmp_path_factory.mktemp("chain")


@pytest.fixture(scope="module")
def run(spark, home):
    return lambda command: cli.main(command.replace("~", str(home)).split())


@pytest.fixture(scope="module")
def exported(home, run):
    (home / "edf/a").mkdir(parents=True)
    # The second file is deliberately truncated.
    for name, content in {
        "a_1.edf": EDF_RECORDING,
        "a_2.edf": EDF_RECORDING[:-1],
    }.items():
        (home / "edf/a" / name).write_bytes(content)
    (home / "requests.csv").write_text(
        "request_id,subject_id,tape,tape_type\n1,a,1,2\n2,a,2,2\n3,a,3,2\n"
    )
    for _ in range(2):
        run(
            "export --source ~/edf --target ~/csv --requests ~/requests.csv --reports ~/export"
        )


@pytest.fixture(scope="module")
def published(home, run, exported):
    replays = [(1, "a", "1", timestamp_at(0)), (2, "a", "1", timestamp_at(100))]
    for scheduled_replays in (replays[:1], replays):
        write_rows(home / "replays", scheduled_replays, schemas.TABLES["tape_replays"])
        run(
            "publish --source ~/csv --target ~/log --replays ~/replays --reports ~/publish --subject a"
        )


@pytest.fixture(scope="module")
def direct_scores(spark, home, run, published):
    input_options = "--source ~/edf --requests ~/requests.csv --replays ~/replays"
    run(
        f"score-recordings {input_options} --store ~/direct --reports ~/scoring {MIN_SAMPLES_OPTION}"
    )
    scores_df = spark.read.parquet(str(home / "direct")).withColumnRenamed(
        "window_end", "ingest_time"
    )
    assert not scores_df.filter("abnormality_indicator != 0").isEmpty()
    return scores_df.select(*schemas.ANALYSIS_COLUMNS)


def test_export_writes_complete_files_and_reports_rejection_reasons(
    spark, home, exported
):
    assert [file.name for file in (home / "csv/a").iterdir()] == ["a_1.csv"]
    assert (home / "csv/a/a_1.csv").read_text() == "\n".join(
        [*brute.Recording("a/a_1.edf", EDF_RECORDING).csv_lines("2"), ""]
    )
    rejected_df = spark.read.parquet(str(home / "export/refused")).select(
        "tape", "reason"
    )
    assert collect_sorted_tuples(rejected_df) == [("2", "truncated"), ("3", "no_file")]


def times_by_key(spark, log_path) -> list[list]:
    """Return the instrument times for each (topic partition, channel) pair, ordered by offset."""
    times = defaultdict(list)
    for sample in collect_dicts(
        messages.decode(spark.read.parquet(str(log_path))).orderBy("msg_offset")
    ):
        times[sample["topic_partition"], sample["channel"]].append(sample["instr_time"])
    return list(times.values())


def test_each_replay_is_published_once_and_in_order(spark, home, published):
    assert (
        times_by_key(spark, home / "log")
        == [[timestamp_at(start + n / 8) for start in (0, 100) for n in range(240)]]
        * 23
    )


def test_scheduled_tapes_are_published_as_one_session(spark, home, run):
    (home / "short/b").mkdir(parents=True)
    for tape in range(30):
        (home / f"short/b/b_{tape}.csv").write_text(
            f"header\n{csv_line(0)}\n{csv_line(255 / 256)}\n"
        )
    run(
        f"schedule --source ~/short --start {timestamp_at(0).isoformat()} --target ~/schedule --reports ~/scheduling"
    )
    run(
        "publish --source ~/short --target ~/session --replays ~/schedule --reports ~/publish"
    )
    assert (
        times_by_key(spark, home / "session")
        == [
            [
                timestamp_at(n + fraction)
                for n in range(30)
                for fraction in (0, 255 / 256)
            ]
        ]
        * 23
    )


def test_published_message_scores_match_direct_scores(spark, home, run, direct_scores):
    run(
        f"score --source ~/log --store ~/live --quarantine ~/bad --checkpoint ~/progress --once {MIN_SAMPLES_OPTION}"
    )
    live_store = FolderStore(spark, str(home / "live"))
    assert_rows_equal(
        live_store.read(),
        [
            row
            for row in collect_sorted_tuples(direct_scores)
            if row[1] <= timestamp_at(124)
        ],
    )

    run(
        f"backfill --log ~/log --store ~/backfill --quarantine ~/bad {MIN_SAMPLES_OPTION}"
    )
    run("merge-into-store --recomputed ~/backfill --store ~/live")
    assert_rows_equal(live_store.read(), direct_scores.toArrow())


def test_rescored_archive_matches_direct_scores(spark, home, run, direct_scores):
    run(
        "archive --source ~/log --target ~/archive --quarantine ~/unarchived --checkpoint ~/archiving --once"
    )
    run(f"rescore-archive --archive ~/archive --target ~/rescored {MIN_SAMPLES_OPTION}")
    rescored_df = spark.read.parquet(str(home / "rescored")).withColumnRenamed(
        "window_end", "ingest_time"
    )
    expected_df = direct_scores.drop("instr_time")
    assert_rows_equal(rescored_df.select(expected_df.columns), expected_df.toArrow())


def test_reads_prune_date_partitions_and_do_not_modify_store(spark, home, run):
    rows = [
        (timestamp_at(n * 43200), timestamp_at(n * 43200), s, c, n / 4, 4096)
        for n in range(5)
        for s in "ab"
        for c in "xy"
    ]
    FolderStore(spark, str(home / "served")).replace(
        create_df(spark, rows, schemas.ANALYSIS)
    )
    for file in (home / "served/instr_date=2024-03-12").glob("*.parquet"):
        file.write_bytes(b"damaged on purpose for the test")
    mtimes_before = {
        path: path.stat().st_mtime_ns for path in (home / "served").rglob("*")
    }

    read_options = "--store ~/served --subject a --channel y --start 2024-03-10T12:00 --end 2024-03-12T00:00 --threshold 0.25"
    run(f"read-scores {read_options} --output ~/scores")
    run(f"subject-dashboard {read_options} --output ~/panel")
    scores = collect_sorted_tuples(spark.read.parquet(str(home / "scores")))
    assert [row[2:5] for row in scores] == [("a", "y", 0.5), ("a", "y", 0.75)]
    assert collect_sorted_tuples(spark.read.parquet(str(home / "panel"))) == [
        ("a", "y", 3, 3, 2, *[0.75, timestamp_at(129600)] * 2)
    ]
    assert mtimes_before == {
        path: path.stat().st_mtime_ns for path in (home / "served").rglob("*")
    }


def test_query_command_writes_result_to_parquet(spark, home, run, awkward_dir):
    run(f"query threshold_alerts --data {awkward_dir} --output ~/alerts")
    assert_rows_equal(
        spark.read.parquet(str(home / "alerts")),
        QUERIES["threshold_alerts"](spark, awkward_dir).toArrow(),
    )


def test_queries_are_listed(capsys):
    cli.main(["queries"])
    assert [
        line.split(":")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(QUERIES)


@pytest.mark.parametrize("command", cli.JOBS)
def test_every_job_has_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([command, "--help"])
    assert ("--checkpoint" in capsys.readouterr().out) == (
        command in cli.STREAMING_JOBS
    )
