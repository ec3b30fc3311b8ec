"""Test the block-partitioned sequence operators against plain loops, using timestamps near block boundaries."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ictalwatch import schemas
from ictalwatch.functions import clock
from ictalwatch.operators import regions, sequences, trends
from tests.support import (
    EPOCH,
    assert_rows_equal,
    timestamp_at,
    create_df,
    run_named_query,
    collect_sorted_tuples,
    write_tables,
)

SCHEMA = "key STRING, time TIMESTAMP_NTZ, value BIGINT"


@pytest.fixture(scope="module")
def series() -> dict[str, list[tuple]]:
    rng = random.Random(5)
    boundary_seconds = [
        3600 * hour + step / 2
        for hour in (-2, -1, 0, 1, 2, 5)
        for step in range(-40, 40)
    ]
    seconds_by_key = {
        f"sparse{n}": sorted(rng.sample(boundary_seconds, 10 * n + 1))
        for n in range(12)
    }
    seconds_by_key["unbroken"] = range(0, 4 * 3600, 4)
    return {
        key: [(timestamp_at(second, EPOCH), rng.randrange(3)) for second in times]
        for key, times in seconds_by_key.items()
    }


@pytest.fixture(scope="module")
def rows(spark, series):
    return create_df(
        spark,
        [(key, *row) for key, points in series.items() for row in reversed(points)],
        SCHEMA,
    )


def reference_labels(series, max_gap_s: int) -> list[tuple]:
    labeled_rows = []
    for key, points in series.items():
        run_start = previous_time = points[0][0]
        for time, value in points:
            run_start = (
                time if time > timestamp_at(max_gap_s, previous_time) else run_start
            )
            previous_time = time
            labeled_rows.append((key, time, value, run_start))
    return labeled_rows


@pytest.mark.parametrize("max_gap_s", [4, 5000])
def test_sessionization(rows, series, max_gap_s):
    expected = []
    for (key, run_start), run_rows in groupby(
        reference_labels(series, max_gap_s), lambda row: (row[0], row[3])
    ):
        _, times, values, _ = zip(*run_rows)
        expected.append((key, run_start, times[-1], sum(values)))
    assert_rows_equal(
        sequences.sessionize(rows, ["key"], "time", max_gap_s, value=F.sum), expected
    )
    assert_rows_equal(
        sequences.with_run_start(rows, ["key"], "time", max_gap_s),
        reference_labels(series, max_gap_s),
    )


def test_detect_changes(rows, series):
    lagged_rows = [
        (key, *row, previous[1])
        for key, points in series.items()
        for previous, row in zip([(None, None), *points], points)
    ]
    assert_rows_equal(
        sequences.detect_changes(rows, ["key"], "time", "value"),
        [row for row in lagged_rows if row[2] != row[3]],
    )


def test_running_sum(rows, series):
    expected = []
    for key, points in series.items():
        running_sum = 0
        total = sum(value for _, value in points)
        for time, value in points:
            expected.append((key, time, value, running_sum, total))
            running_sum += value
    assert_rows_equal(
        sequences.with_running_sum(
            rows, ["key"], "time", clock.time_block("time"), n=col("value")
        ),
        expected,
    )


def test_chain_spanning_thousands_of_blocks_is_one_connected_component(spark):
    edges = [("s", 40 * node, node, node + 1) for node in range(100)] + [
        ("other", 0, 7, 7)
    ]
    components_df = regions.find_connected_components(
        create_df(
            spark, edges, "subject_id STRING, block BIGINT, node BIGINT, other BIGINT"
        )
    )
    assert collect_sorted_tuples(
        components_df.groupBy("subject_id", "root").count()
    ) == [("other", 7, 1), ("s", 0, 101)]


def test_extreme_outlier_does_not_reduce_precision_of_later_baselines(spark, tmp_path):
    low_variance_scores = [
        100 + 1e-4 * (n % 3) + 1e-3 * (n % 90 == 89) for n in range(400)
    ]
    cases = {"wild": [1e30, *low_variance_scores], "constant": [0.1] * 50 + [0.9]}
    rows = [
        (timestamp_at(4 * n), timestamp_at(4 * n), "s", name, score, 1)
        for name, scores in cases.items()
        for n, score in enumerate(scores)
    ]
    expected = run_named_query(
        write_tables(tmp_path, eeg_analysis=rows), "baseline_deviation"
    )
    assert expected.num_rows == 4
    assert_rows_equal(
        trends.baseline_deviation(create_df(spark, rows, schemas.ANALYSIS)),
        expected,
        tolerance=1e-8,
    )
