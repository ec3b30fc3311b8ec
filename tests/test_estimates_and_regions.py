"""Test approximate queries against their error bounds and seizure spread regions against a reference flood fill."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import timedelta

from ictalwatch.plans import alerts, messages, store
from ictalwatch.settings import STANDARD_MONTAGE
from tests.support import (
    assert_rows_equal,
    read_rows,
    run_named_query,
    collect_sorted_tuples,
)


def assert_quantiles(
    df, groups: dict, probabilities: list[float], relative_error: float
) -> None:
    rows = collect_sorted_tuples(df)
    assert [row[:2] for row in rows] == sorted(
        (key, len(values)) for key, values in groups.items()
    )
    for key, n, *estimates in rows:
        assert estimates == sorted(estimates)
        values = sorted(groups[key])
        for probability, estimate in zip(probabilities, estimates, strict=True):
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            assert min_rank <= max_rank
            assert (
                min_rank - (relative_error * n + 1)
                <= probability * n
                <= max_rank + (relative_error * n + 1)
            )


def test_indicator_percentiles(spark, data_dir):
    scores = defaultdict(list)
    for window in run_named_query(data_dir, "labelled_windows").to_pylist():
        scores[window["channel"]].append(window["score"])
    assert_quantiles(
        store.indicator_percentiles(spark, data_dir),
        scores,
        [0.5, 0.9, 0.99, 0.999],
        0.0005,
    )


def test_ingest_lag_percentiles(spark, data_dir):
    lags = defaultdict(list)
    for sample in run_named_query(data_dir, "decode_messages").to_pylist():
        lags[sample["subject_id"]].append(
            (sample["ingest_time"] - sample["instr_time"]) // timedelta(microseconds=1)
        )
    assert_quantiles(
        messages.ingest_lag_percentiles(spark, data_dir), lags, [0.5, 0.95, 0.99], 0.002
    )


def test_daily_monitored_counts(spark, data_dir):
    series_by_day = defaultdict(list)
    for row in read_rows(data_dir, "eeg_analysis"):
        series_by_day[row["instr_time"].date()].append(
            (row["subject_id"], row["channel"])
        )
    rows = collect_sorted_tuples(store.daily_monitored_counts(spark, data_dir))
    assert [row[:2] for row in rows] == sorted(
        (day, len(series)) for day, series in series_by_day.items()
    )
    for day, _, *estimates in rows:
        week_subjects = [
            subject
            for lag in range(7)
            for subject, _ in series_by_day.get(day - timedelta(days=lag), [])
        ]
        exact_counts = (
            len({subject for subject, _ in series_by_day[day]}),
            len(set(series_by_day[day])),
            len(set(week_subjects)),
        )
        assert all(
            abs(estimate - count) <= max(2, 0.05 * count)
            for estimate, count in zip(estimates, exact_counts)
        )


def test_seizure_spread_regions(spark, data_dir):
    electrodes = [set(name.removesuffix(".1").split("-")) for name in STANDARD_MONTAGE]
    nodes_by_subject = defaultdict(list)
    for alert in run_named_query(data_dir, "threshold_alerts").to_pylist():
        if alert["channel"] in STANDARD_MONTAGE:
            nodes_by_subject[alert["subject_id"]].append(
                (alert["ingest_time"], STANDARD_MONTAGE.index(alert["channel"]))
            )

    expected, max_gap = [], timedelta(seconds=4)
    for subject, nodes in nodes_by_subject.items():
        nodes.sort()
        seen = set()
        for origin in (node for node in nodes if node not in seen):
            region = [origin]
            seen.add(origin)
            for time, channel_index in region:
                candidates = nodes[
                    bisect_left(nodes, (time - max_gap, 0)) : bisect_right(
                        nodes, (time + max_gap, 99)
                    )
                ]
                neighbors = [
                    other
                    for other in candidates
                    if other not in seen
                    and electrodes[channel_index] & electrodes[other[1]]
                ]
                region += neighbors
                seen.update(neighbors)
            region_summary = (origin[0], STANDARD_MONTAGE[origin[1]], len(region))
            expected += [
                (subject, STANDARD_MONTAGE[channel_index], time, *region_summary)
                for time, channel_index in region
            ]
    assert_rows_equal(alerts.seizure_spread_regions(spark, data_dir), expected)
