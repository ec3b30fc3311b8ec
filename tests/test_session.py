"""Test settings, the shared checkpoint directory, and time arithmetic independent of the session time zone."""

from datetime import datetime
from types import SimpleNamespace

import pytest

from ictalwatch import session
from ictalwatch.functions import clock
from ictalwatch.settings import Windowing
from tests.support import epoch_seconds, create_df, collect_sorted_tuples


def test_materialize_writes_to_session_checkpoint_dir(spark):
    files = session.materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.new_scratch_path(SimpleNamespace(sparkContext=context, conf={}), "step")


def test_configure_preserves_user_settings(spark):
    user_session = spark.newSession()
    user_session.conf.set("spark.sql.files.openCostInBytes", "8m")
    assert (
        session.configure(user_session).conf.get("spark.sql.files.openCostInBytes")
        == "8m"
    )


@pytest.mark.parametrize(
    "settings", [{"size_s": 15}, {"hop_s": 0}, {"watermark_s": -1}]
)
def test_windowing_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        Windowing(**settings)


def test_timestamps_in_dst_gaps_and_overlaps_are_preserved(spark):
    times = [
        datetime(1969, 12, 31, 23, 59, 57),
        datetime(2024, 3, 10, 2, 30, 1),
        datetime(2024, 11, 3, 1, 30, 1),
    ]
    result_df = create_df(spark, [(time,) for time in times], "t TIMESTAMP_NTZ").select(
        clock.from_zoned(clock.to_zoned("t")),
        clock.epoch_seconds("t"),
        clock.floor_time("t", 4),
    )
    assert collect_sorted_tuples(result_df) == [
        (time, epoch_seconds(time), time.replace(second=time.second - 1))
        for time in times
    ]
