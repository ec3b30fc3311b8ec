"""Scalability tests for scan pruning, shuffle counts and partition skew on high-volume series."""

import re

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from ictalwatch.functions import clock
from ictalwatch.operators import alerts, edf, frames, lateness, tapes, windows
from ictalwatch.plans.registry import QUERIES
from ictalwatch.plans.workspace import Workspace
from ictalwatch.session import overriding
from ictalwatch.streaming import replay
from tests.awkward_tables import make_edf_file
from tests.support import get_query_plan, write_tables


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def largest_task_share(df) -> float:
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture
def uncoalesced(spark):
    """Disable AQE partition coalescing so that small results still show how work was distributed across tasks."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield spark
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.parametrize(
    ("name", "most"),
    {
        "decode_messages": 0,
        "edf_signal_catalog": 0,
        "threshold_alerts": 1,
        "window_ordered_series": 2,
        "samples_to_frames": 2,
        "signal_gaps": 3,
        "baseline_deviation": 2,
        "alert_episodes": 3,
    }.items(),
)
def test_plan_has_single_scan_bounded_shuffles_and_no_python_udfs(
    spark, awkward_dir, name, most
):
    plan = get_query_plan(QUERIES[name](spark, awkward_dir))
    assert plan.count("ReadSchema") == 1
    assert count_shuffles(plan) <= most
    assert "Python" not in plan and "Arrow" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "seizure_detection_latency",
        "false_alarm_rate",
        "threshold_sweep",
        "unwatched_periods",
        "alert_rule_audit",
    ],
)
def test_interval_and_rule_joins_are_equi_joins(spark, awkward_dir, name):
    plan = get_query_plan(QUERIES[name](spark, awkward_dir))
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_threshold_filter_is_pushed_down_to_scan(spark, awkward_dir):
    plan = get_query_plan(QUERIES["alert_episodes"](spark, awkward_dir))
    assert "GreaterThan(abnormality_indicator,0.25)" in plan
    assert "num_datapoints" not in plan


def test_each_payload_is_parsed_once(spark, awkward_dir):
    assert (
        get_query_plan(QUERIES["samples_to_frames"](spark, awkward_dir)).count(
            "from_json"
        )
        == 2
    )


def test_late_message_audit_prunes_payload_column(spark, awkward_dir):
    assert "msg_value" not in get_query_plan(
        QUERIES["late_message_audit"](spark, awkward_dir)
    )


def test_request_and_replay_joins_avoid_extra_recording_shuffles(spark, awkward_dir):
    def count_content_shuffles(df) -> int:
        return len(
            re.findall(r"\) Exchange\nInput .*\b(content|piece)#", get_query_plan(df))
        )

    workspace = Workspace(spark, awkward_dir)
    with overriding(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        exports_df = tapes.plan_exports(
            edf.inspect_headers(workspace.table("edf_files")),
            workspace.table("export_requests"),
        )
        assert count_content_shuffles(exports_df) == 0
        assert (
            count_content_shuffles(
                frames.distribute_pieces_by_replay(
                    edf.cut(exports_df), workspace.table("tape_replays")
                )
            )
            == 1
        )


def test_recordings_are_decoded_in_small_arrow_batches(spark, tmp_path, monkeypatch):
    def report_batch_sizes(batches):
        for batch in batches:
            signal = {
                "file_path": [""],
                "signal_no": pa.array([1], pa.int32()),
                "first_index": [0],
                "rate_hz": [1.0],
            }
            yield pa.record_batch(signal | {"physical_values": [[float(batch.nbytes)]]})

    monkeypatch.setattr(edf, "_decode_pieces", report_batch_sizes)
    content = make_edf_file(["CZ-PZ"], n_records=256, per_record=256)
    n_files = 48 * spark.sparkContext.defaultParallelism
    input_dir = write_tables(
        tmp_path,
        edf_files=[(f"s1/s1_{tape}.edf", None, content) for tape in range(n_files)],
    )
    batch_sizes = [
        row.physical_value for row in QUERIES["edf_samples"](spark, input_dir).collect()
    ]
    assert sum(batch_sizes) > n_files * 256 * 256 * 2
    assert max(batch_sizes) < 3 << 20


def create_single_series_df(spark, n_rows: int, step_s: int):
    ingest_time = clock.from_epoch_micros("time_us")
    return (
        spark.range(n_rows)
        .selectExpr(
            "'s' AS subject_id",
            "'c' AS channel",
            f"id * {step_s} * 1000000 AS time_us",
            "id AS msg_offset",
        )
        .withColumns(
            {
                "ingest_time": ingest_time,
                "topic_partition": lit(0),
                "voltage": lit(1.0).cast("float"),
            }
        )
    )


def test_sliding_windows_avoid_skew_on_single_series(uncoalesced):
    assert (
        largest_task_share(
            windows.build_sliding_windows(
                create_single_series_df(uncoalesced, 50_000, 1)
            )
        )
        < 0.25
    )


def test_state_transitions_avoid_skew_on_single_series(uncoalesced):
    states_df = create_single_series_df(uncoalesced, 100_000, 4).selectExpr(
        "*", "string(msg_offset % 2) AS state", "voltage AS score"
    )
    assert largest_task_share(alerts.find_state_transitions(states_df)) < 0.25


def test_alert_episodes_avoid_skew_on_single_series(uncoalesced):
    isolated_alerts_df = create_single_series_df(
        uncoalesced, 50_000, 8
    ).withColumnRenamed("voltage", "score")
    assert (
        largest_task_share(alerts.merge_alerts_into_episodes(isolated_alerts_df)) < 0.25
    )


def test_late_record_detection_avoids_skew_on_single_topic_partition(uncoalesced):
    records_df = create_single_series_df(uncoalesced, 50_000, -8).withColumn(
        "msg_offset", col("msg_offset") * 1000
    )
    assert (
        largest_task_share(
            lateness.find_late_records(
                records_df.withColumnRenamed("ingest_time", "broker_time")
            )
        )
        < 0.25
    )


def test_delivery_batching_keeps_records_with_null_timestamps(spark):
    time_expr = "CASE WHEN id > 1 THEN TIMESTAMP_NTZ '2024-03-01 08:00:00' + id * INTERVAL 1 SECOND END AS broker_time"
    batched_df = replay._with_delivery(
        spark.range(8).selectExpr("id", time_expr), col("broker_time"), max_rows=3
    )
    assert [row.delivery for row in batched_df.orderBy("id").collect()] == [
        0,
        0,
        0,
        0,
        0,
        1,
        1,
        1,
    ]
