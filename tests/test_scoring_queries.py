"""Test the message log scoring queries against SQL windowing and brute-force reference scores."""

from collections import Counter, defaultdict
from datetime import timedelta
from functools import partial
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, size, sort_array, struct

from ictalwatch import schemas
from ictalwatch.operators import lateness, windows
from ictalwatch.operators.messages import decode
from ictalwatch.plans import messages, sql, store, streams
from ictalwatch.plans.workspace import Workspace
from ictalwatch.session import overriding
from ictalwatch.sinks.store import FolderStore
from ictalwatch.streaming import gathering, replay
from ictalwatch.streaming.runner import Run
from tests import brute_force as brute
from tests.awkward_tables import make_message, make_signal
from tests.support import (
    assert_rows_equal,
    timestamp_at,
    epoch_seconds,
    create_df,
    run_sql,
    run_named_query,
    collect_sorted_tuples,
    write_rows,
    write_tables,
)


def reference_scores(data_dir: str, windowed_samples_sql: str) -> list[tuple]:
    """Compute the expected analysis store rows from a query that tags each sample with its ``window_end``."""
    window_table = run_sql(
        data_dir,
        f"""SELECT max(instr_time), window_end, subject_id, channel,
            list(voltage ORDER BY instr_time, topic_partition, msg_offset)
        FROM ({windowed_samples_sql}) GROUP BY ALL""",
    )
    return [
        (
            time,
            end,
            subject,
            channel,
            brute.window_score(voltages, subject, channel, end),
            len(voltages),
        )
        for time, end, subject, channel, voltages in zip(
            *window_table.to_pydict().values()
        )
    ]


@pytest.fixture(scope="session")
def samples(data_dir):
    return run_named_query(data_dir, "decode_messages").to_pylist()


@pytest.fixture(scope="session")
def watermark(samples):
    return timestamp_at(-4, max(sample["ingest_time"] for sample in samples))


@pytest.fixture(scope="session")
def all_windows(data_dir):
    return reference_scores(data_dir, sql.build_statement("windowed_samples"))


@pytest.fixture(scope="session")
def closed_windows(all_windows, watermark):
    return [row for row in all_windows if row[1] <= watermark]


def test_backfill_indicators(spark, data_dir, all_windows):
    assert any(row[4] for row in all_windows)
    assert_rows_equal(messages.backfill_indicators(spark, data_dir), all_windows)


def test_stream_indicator_job(spark, data_dir, closed_windows):
    assert_rows_equal(streams.stream_indicator_job(spark, data_dir), closed_windows)


def test_stream_indicator_restart(spark, data_dir, samples, closed_windows):
    restart_time = timestamp_at(
        20, run_sql(data_dir, "SELECT min(broker_time) FROM eeg_messages")[0][0].as_py()
    )
    first_watermark = timestamp_at(
        -4,
        max(
            sample["ingest_time"]
            for sample in samples
            if sample["ingest_time"] < restart_time
        ),
    )
    expected = [(*row, 1 if row[1] <= first_watermark else 2) for row in closed_windows]
    assert {row[-1] for row in expected} == {1, 2}
    assert_rows_equal(streams.stream_indicator_restart(spark, data_dir), expected)


@pytest.fixture(scope="session")
def live_windows(data_dir):
    watermarks_sql = f"""SELECT topic_partition, msg_offset, max(ingest_time) OVER (PARTITION BY topic_partition
            ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 4 SECOND AS mark
        FROM ({sql.build_statement("decode_messages")})"""
    on_time_sql = f"""SELECT * FROM ({sql.build_statement("windowed_samples")}) JOIN ({watermarks_sql}) USING (topic_partition, msg_offset)
        WHERE mark IS NULL OR window_end > mark"""
    return reference_scores(data_dir, on_time_sql)


def test_stream_late_drop(
    spark, data_dir, closed_windows, live_windows, watermark, tmp_path
):
    deliveries = replay.assign_deliveries_by_arrival(
        Workspace(spark, data_dir).table("eeg_messages")
    ).toArrow()
    deliveries_by_partition = (
        deliveries.sort_by("msg_offset")
        .to_pandas()
        .groupby("topic_partition")["delivery"]
    )
    assert deliveries_by_partition.is_monotonic_increasing.all()
    pq.write_table(deliveries, deliveries_path := tmp_path / "deliveries.parquet")
    delivery_watermarks_sql = f"""SELECT delivery, max(max(ingest_time)) OVER (ORDER BY delivery
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 4 SECOND AS mark FROM '{deliveries_path}' GROUP BY 1"""
    watermarks_sql = f"SELECT topic_partition, msg_offset, mark FROM '{deliveries_path}' JOIN ({delivery_watermarks_sql}) USING (delivery)"
    on_time_sql = f"""SELECT * FROM ({sql.build_statement("windowed_samples")}) JOIN ({watermarks_sql}) USING (topic_partition, msg_offset)
        WHERE mark IS NULL OR window_end > mark"""
    expected = [
        row for row in reference_scores(data_dir, on_time_sql) if row[1] <= watermark
    ]
    assert sum(row[5] for row in expected) < sum(row[5] for row in closed_windows)
    stored_df = streams.stream_late_drop(spark, data_dir)
    assert_rows_equal(stored_df, expected)
    assert_rows_equal(stored_df, [row for row in live_windows if row[1] <= watermark])


def test_late_score_drift(spark, data_dir, all_windows, live_windows):
    live_by_key = {row[1:4]: row[4:] for row in live_windows}
    expected = []
    for _, end, subject, channel, score, count in all_windows:
        live_score, live_count = live_by_key.get((end, subject, channel), (None, 0))
        if live_count < count:
            alert_lost = (score or 0) > 0.25 >= (live_score or 0)
            expected.append(
                (
                    subject,
                    channel,
                    end,
                    count,
                    live_count,
                    score,
                    live_score,
                    alert_lost,
                )
            )
    assert_rows_equal(messages.late_score_drift(spark, data_dir), expected)


def test_stream_messages_to_alerts(spark, data_dir, closed_windows):
    scores_by_window = defaultdict(list)
    for _, end, subject, channel, score, _ in closed_windows:
        if score is not None:
            scores_by_window[subject, end].append((channel, score))
    expected = [
        (
            *key,
            len(scores),
            sum(score > 0.25 for _, score in scores),
            *min(scores, key=lambda s: (-s[1], s[0])),
        )
        for key, scores in scores_by_window.items()
    ]
    assert_rows_equal(
        streams.stream_messages_to_alerts(spark, data_dir),
        [row for row in expected if row[3]],
    )


def test_instrument_time_indicators(spark, data_dir):
    instr_time_windows_sql = f"""SELECT *, 0 AS topic_partition, 0 AS msg_offset,
            make_timestamp((epoch_us(instr_time) // 4000000 + unnest([1, 2, 3, 4])) * 4000000) AS window_end
        FROM ({sql.build_statement("stream_sample_archive")})"""
    expected = [
        (*series, end, count, score)
        for _, end, *series, score, count in reference_scores(
            data_dir, instr_time_windows_sql
        )
    ]
    assert_rows_equal(messages.instrument_time_indicators(spark, data_dir), expected)


def test_merge_backfill_into_store(spark, data_dir, all_windows):
    existing = {
        row[1:4]: row[:6]
        for row in zip(
            *run_named_query(data_dir, "compact_analysis_store").to_pydict().values()
        )
    }
    merged = {key: (*row, "kept") for key, row in existing.items()}
    merged |= {
        row[1:4]: (*row, "updated" if row[1:4] in existing else "inserted")
        for row in all_windows
    }
    assert_rows_equal(
        store.merge_backfill_into_store(spark, data_dir), list(merged.values())
    )


def test_alert_evidence_clips(spark, data_dir, samples, all_windows):
    clips = []
    for subject, channel, end, score in sorted(
        (r[2], r[3], r[1], r[4]) for r in all_windows if (r[4] or 0) > 0.25
    ):
        if (
            clips
            and clips[-1][:2] == [subject, channel]
            and timestamp_at(-16, end) <= clips[-1][3]
        ):
            clips[-1][3:] = end, clips[-1][4] + 1, max(clips[-1][5], score)
        else:
            clips.append([subject, channel, timestamp_at(-16, end), end, 1, score])
    samples_by_series = defaultdict(list)
    for sample in sorted(
        samples, key=lambda s: (s["instr_time"], s["topic_partition"], s["msg_offset"])
    ):
        samples_by_series[sample["subject_id"], sample["channel"]].append(sample)
    expected = [
        (
            *clip,
            [
                s["voltage"]
                for s in samples_by_series[clip[0], clip[1]]
                if clip[2] <= s["ingest_time"] < clip[3]
            ],
        )
        for clip in clips
    ]
    assert_rows_equal(messages.alert_evidence_clips(spark, data_dir), expected)


def test_stream_monitoring_sessions(spark, data_dir, samples, watermark):
    sessions = []
    for subject, time, channel in sorted(
        (s["subject_id"], s["ingest_time"], s["channel"]) for s in samples
    ):
        if (
            not sessions
            or sessions[-1][0] != subject
            or time - sessions[-1][2] > timedelta(seconds=16)
        ):
            sessions.append([subject, time, time, []])
        sessions[-1][2] = time
        sessions[-1][3].append(channel)
    expected = [
        (*row[:3], len(row[3]), len(set(row[3])))
        for row in sessions
        if timestamp_at(16, row[2]) <= watermark
    ]
    assert_rows_equal(streams.stream_monitoring_sessions(spark, data_dir), expected)


def test_mains_hum_removal(spark, data_dir, all_windows):
    order_by = "ORDER BY instr_time, topic_partition, msg_offset"
    complete_windows = run_sql(
        data_dir,
        f"""SELECT subject_id, channel, window_end, list(voltage {order_by}), list(epoch_us(instr_time) {order_by})
        FROM ({sql.build_statement("windowed_samples")}) GROUP BY ALL HAVING count(*) >= 3687""",
    )
    raw_scores = {(*row[2:4], row[1]): row[4] for row in all_windows}
    expected = []
    for subject, channel, end, voltages, times in zip(
        *complete_windows.to_pydict().values()
    ):
        phases = 2 * np.pi * (np.array(times) % 10**6) / 1e6
        design_matrix = np.array(
            [
                phases**0,
                *(
                    wave(hertz * phases)
                    for hertz in (50, 60)
                    for wave in (np.sin, np.cos)
                ),
            ]
        ).T
        hum = (
            design_matrix
            @ np.linalg.solve(
                design_matrix.T @ design_matrix, design_matrix.T @ voltages
            )
            * (len(set(voltages)) > 1)
        )
        raw_score = raw_scores[subject, channel, end]
        clean_score = np.float32(
            brute.indicator(
                voltages - hum, f"{subject}|{channel}|{epoch_seconds(end)}"
            )[2]
        )
        outcome = ["quiet", "hidden_by_hum", "caused_by_hum", "confirmed"][
            2 * (raw_score > 0.25) + (clean_score > 0.25)
        ]
        expected.append(
            (subject, channel, end, raw_score, hum.std(ddof=1), clean_score, outcome)
        )
    assert_rows_equal(messages.mains_hum_removal(spark, data_dir), expected)


def test_watermark_drops_late_samples_and_ignores_malformed_records(spark, tmp_path):
    # The first record is deliberately malformed, with a timestamp far ahead. The last sample is a minute late.
    on_time_messages = [make_message(n + 1, n) for n in range(60)]
    log_df = create_df(
        spark,
        [(*make_message(0, 45)[:5], b"{"), *on_time_messages, make_message(61, 0.5)],
        schemas.MESSAGES,
    )
    query = replay.score_deliveries(
        replay.assign_deliveries_by_arrival(log_df),
        str(tmp_path / "store"),
        str(tmp_path / "replay"),
    )
    assert any(
        state.numRowsDroppedByWatermark
        for batch in query.recentProgress
        for state in batch.stateOperators
    )

    on_time_scores_df = windows.score_windows(
        windows.build_sliding_windows(
            decode(create_df(spark, on_time_messages, schemas.MESSAGES))
        )
    )
    assert (
        collect_sorted_tuples(FolderStore(spark, str(tmp_path / "store")).read())
        == collect_sorted_tuples(on_time_scores_df)[:13]
    )
    assert collect_sorted_tuples(
        lateness.compute_score_drift(log_df).select("window_end")
    ) == [(timestamp_at(end),) for end in (4, 8, 12, 16)]


def test_late_samples_skip_closed_windows_and_overlapping_bursts_share_delivery_boundary(
    spark, tmp_path
):
    late_times_by_second = {
        8: [0.5],
        12: [1.5],
        30: [17.5],
        33: [2.5],
        41: [3.5, 30.5],
        47: [40.5],
        55: [22.5],
    }
    times = [
        time
        for second in range(60)
        for time in (second, *late_times_by_second.get(second, []))
    ]
    log_df = create_df(
        spark,
        [make_message(offset, time) for offset, time in enumerate(times)],
        schemas.MESSAGES,
    )
    deliveries_df = replay.assign_deliveries_by_arrival(log_df)
    replay.score_deliveries(
        deliveries_df, str(tmp_path / "store"), str(tmp_path / "replay")
    )

    watermarks = [
        timestamp_at(max(times[:offset], default=0) - 4) for offset in range(len(times))
    ]
    window_ends = [
        end
        for time, cutoff in zip(times, watermarks)
        for end in brute.window_ends(timestamp_at(time))
        if cutoff < end <= timestamp_at(55)
    ]
    stored_df = FolderStore(spark, str(tmp_path / "store")).read()
    assert dict(
        collect_sorted_tuples(stored_df.select("ingest_time", "num_datapoints"))
    ) == Counter(window_ends)
    assert deliveries_df.select("delivery").distinct().count() == 5


@pytest.mark.parametrize(("limits", "n_batches"), [({}, 2), ({"max_records": 100}, 4)])
def test_late_sample_bursts_do_not_add_micro_batches(
    spark, tmp_path, limits, n_batches
):
    times = [
        time
        for second in range(30, 150)
        for time in (second, second - 4.5 - second % 19)
    ]
    log_df = create_df(
        spark,
        [make_message(offset, time) for offset, time in enumerate(times)],
        schemas.MESSAGES,
    )
    deliveries_df = replay.assign_deliveries_by_arrival(log_df)
    assert deliveries_df.select("delivery").distinct().count() > 20
    query = replay.score_deliveries(
        deliveries_df, str(tmp_path / "store"), str(tmp_path / "replay"), **limits
    )
    assert sum(batch.numInputRows > 0 for batch in query.recentProgress) == n_batches
    assert any(
        state.numRowsDroppedByWatermark
        for batch in query.recentProgress
        for state in batch.stateOperators
    )

    watermarks = [
        timestamp_at(max(times[:offset], default=0) - 4) for offset in range(len(times))
    ]
    window_ends = [
        end
        for time, cutoff in zip(times, watermarks)
        for end in brute.window_ends(timestamp_at(time))
        if cutoff < end <= timestamp_at(145)
    ]
    stored_df = FolderStore(spark, str(tmp_path / "store")).read()
    assert dict(
        collect_sorted_tuples(stored_df.select("ingest_time", "num_datapoints"))
    ) == Counter(window_ends)


def test_unordered_backlog_is_scored_in_batches_without_data_loss(spark, tmp_path):
    log_path = str(tmp_path / "log")
    store_path = tmp_path / "store"
    for file_index in range(9):
        records = [
            make_message(n, n / 2, channel=f"c{file_index}")
            for n in range(file_index, 180, 9)
        ]
        write_rows(
            tmp_path / "log" / f"{file_index}.parquet", records, schemas.MESSAGES
        )
    replay.score_backlog(
        spark,
        log_path,
        str(store_path),
        str(tmp_path / "bad"),
        str(tmp_path / "work"),
        max_records=60,
    )
    backfilled = collect_sorted_tuples(
        windows.score_windows(
            windows.build_sliding_windows(decode(spark.read.parquet(log_path)))
        )
    )
    assert collect_sorted_tuples(FolderStore(spark, str(store_path)).read()) == [
        row for row in backfilled if row[1] <= timestamp_at(85.5)
    ]
    assert len(list(store_path.rglob("*.parquet"))) == 3


@pytest.fixture
def started(monkeypatch):
    """Record the names of the streaming queries started during the test."""
    query_names, original_start = [], Run.start

    def record_and_start(run, name, *args):
        query_names.append(name)
        return original_start(run, name, *args)

    monkeypatch.setattr(Run, "start", record_and_start)
    return query_names


def test_backlog_uses_one_scoring_query_with_state_partitions_sized_for_one_batch(
    spark, tmp_path, started
):
    log_path = write_rows(
        tmp_path / "log.parquet",
        [make_message(n, n / 2) for n in range(180)],
        schemas.MESSAGES,
    )
    n_partitions = 2 * spark.sparkContext.defaultParallelism + 24
    with overriding(spark, {"spark.sql.shuffle.partitions": str(n_partitions)}):
        replay.score_backlog(
            spark,
            log_path,
            *(str(tmp_path / name) for name in ("store", "bad", "work")),
            max_records=90,
        )
    assert started == ["scores", "quarantine"]
    assert (
        0
        < len(list(tmp_path.glob("work/checkpoint/scores/state/0/[0-9]*")))
        < n_partitions
    )
    assert FolderStore(spark, str(tmp_path / "store")).read().count() == 21


def test_replay_restarts_exactly_once_regardless_of_log_size(spark, tmp_path, started):
    log_df = create_df(
        spark, [make_message(n, n / 2) for n in range(180)], schemas.MESSAGES
    )
    stored_df = replay.replay_with_restart(
        log_df, str(tmp_path / "store"), str(tmp_path / "work"), max_records=90
    )
    assert started == ["scores", "quarantine"] * 2
    backfilled = collect_sorted_tuples(
        windows.score_windows(windows.build_sliding_windows(decode(log_df)))
    )
    assert collect_sorted_tuples(stored_df) == [
        (*row, 1 if row[1] <= timestamp_at(15.5) else 2)
        for row in backfilled
        if row[1] <= timestamp_at(85.5)
    ]


def test_alerts_on_multi_batch_log_use_one_scoring_query(
    spark, tmp_path, monkeypatch, started
):
    records = [
        make_message(n, n / 256, voltage=voltage)
        for n, voltage in enumerate(make_signal(30 * 256, 1, rhythm=40.0))
    ]
    tables_dir = write_tables(tmp_path, eeg_messages=records)
    alert_windows = [
        row
        for row in reference_scores(tables_dir, sql.build_statement("windowed_samples"))
        if (row[4] or 0) > 0.25
    ]
    expected = [
        (subject, end, 1, 1, channel, score)
        for _, end, subject, channel, score, _ in alert_windows
        if end < timestamp_at(26)
    ]
    assert expected
    monkeypatch.setattr(
        replay, "in_time_order", partial(replay.in_time_order, max_records=22 * 256)
    )
    assert_rows_equal(streams.stream_messages_to_alerts(spark, tables_dir), expected)
    assert started == ["scores", "quarantine"]


def test_merge_runs_returns_sorted_samples_for_any_step_size(spark):
    sort_keys = product(
        [5, 2**31 + 5, 0, 2**50, 4], [1, None, 0], [2**62, 7, None, -(2**62), 6]
    )
    rows = [
        (f"s{n % 2}", timestamp_at(n), *sort_key, float(n))
        for n, sort_key in enumerate(sort_keys)
    ]
    fields = "time_us BIGINT, topic_partition INT, msg_offset BIGINT, voltage FLOAT"
    samples_df = create_df(
        spark, rows, f"id STRING, ingest_time TIMESTAMP_NTZ, {fields}"
    ).coalesce(2)
    grouped_runs = gathering.collect_runs(samples_df, ["id"]).groupBy("id")
    latest_ingest_time = F.max("ingest_time").alias("latest")
    aggregated_df = grouped_runs.agg(
        latest_ingest_time,
        collect_list("run").alias("runs"),
        F.sum(size("run.voltage")).alias("n_samples"),
    )
    sorted_samples = sort_array(
        collect_list(struct("time_us", "topic_partition", "msg_offset", "voltage"))
    )
    expected_df = samples_df.groupBy("id").agg(
        latest_ingest_time, sorted_samples.time_us, sorted_samples.voltage
    )
    assert collect_sorted_tuples(
        gathering.merge_runs(aggregated_df).select("id", "latest", "samples.*")
    ) == collect_sorted_tuples(expected_df)
