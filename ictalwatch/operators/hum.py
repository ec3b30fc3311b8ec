"""Mains hum removal. Hum at 50 or 60 Hz lies inside the scored band and can raise a false alert or mask a true one."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, when

from ictalwatch.functions.arrays import denoised, apply_signal_udf
from ictalwatch.functions.indicator import indicator_of
from ictalwatch.operators import panes
from ictalwatch.operators.layout import flatten_struct_once
from ictalwatch.operators.windows import surrogate_seed
from ictalwatch.schemas import SERIES
from ictalwatch.settings import ALERT_THRESHOLD, WINDOWING, Windowing

MAINS_HZ = (50, 60)


def fit_mains_hum(voltages: np.ndarray, time_s: np.ndarray) -> np.ndarray:
    """Return the least-squares fit of a constant and both mains frequencies. Samples may be unevenly spaced."""
    angles = 2 * np.pi * np.outer(time_s, MAINS_HZ)
    design_matrix = np.column_stack(
        [np.ones(len(time_s)), np.sin(angles), np.cos(angles)]
    )
    return design_matrix @ np.linalg.lstsq(design_matrix, voltages)[0]


def _scores_of(
    voltages_then_micros: np.ndarray, seed: str
) -> tuple[float, float, float]:
    voltages, time_us = np.split(voltages_then_micros, 2)
    if voltages.min() == voltages.max():
        return 0.0, 0.0, 0.0
    hum = fit_mains_hum(voltages, time_us % 1e6 / 1e6)
    return (
        indicator_of(voltages, seed)[-1],
        hum.std(ddof=1),
        indicator_of(voltages - hum, seed)[-1],
    )


def score_without_hum(
    windows: DataFrame,
    threshold: float = ALERT_THRESHOLD,
    windowing: Windowing = WINDOWING,
) -> DataFrame:
    """Score each complete window before and after hum removal, and classify the effect on its alert.

    ``outcome`` is ``confirmed``, ``caused_by_hum``, ``hidden_by_hum`` or ``quiet``. ``hum_stddev`` is the standard
    deviation of the fitted hum.
    """
    complete_windows = windows.filter(panes.sample_count() >= windowing.min_samples)
    # Casting is lossless: a double represents any sample's microsecond timestamp exactly.
    udf_input = concat(
        *(
            col(f"samples.{name}").cast("array<double>")
            for name in ("voltage", "time_us")
        )
    )
    scores = apply_signal_udf(
        _scores_of,
        "struct<raw: float, hum: double, clean: float>",
        udf_input,
        surrogate_seed(),
    )
    is_raw_alert = col("raw") > threshold
    is_clean_alert = col("clean") > threshold
    outcome = when(is_raw_alert & is_clean_alert, "confirmed").when(
        is_raw_alert, "caused_by_hum"
    )
    return flatten_struct_once(
        complete_windows, scores, [*SERIES, "window_end"]
    ).select(
        *SERIES,
        col("window_end").alias("ingest_time"),
        col("raw").alias("abnormality_indicator"),
        denoised(col("hum")).alias("hum_stddev"),
        col("clean").alias("clean_indicator"),
        outcome.when(is_clean_alert, "hidden_by_hum")
        .otherwise("quiet")
        .alias("outcome"),
    )
