"""Decode the data records of a validated EDF file into numpy arrays. Headers are parsed in ``operators.edf``.

A *layout* holds the file's ``record_seconds``, each signal's samples ``per_record``, and the ``signals`` to decode. A
*chunk* holds the ``data`` of consecutive records and the index of the ``first_record``.
"""

from __future__ import annotations

import numpy as np


def physical_values(layout: dict, chunk: dict) -> list[np.ndarray]:
    """Decode the samples of each signal in the layout to physical units."""
    offsets = np.cumsum([0, *layout["per_record"]])
    records = np.frombuffer(chunk["data"], "<i2").reshape(-1, offsets[-1])
    return [
        _calibrate(
            records[:, offsets[signal["signal_no"] - 1] : offsets[signal["signal_no"]]],
            signal,
        )
        for signal in layout["signals"]
    ]


def decode_frame_matrix(layout: dict, chunk: dict) -> tuple[np.ndarray, np.ndarray]:
    """Return the sample indexes and one row of elapsed seconds and voltages per index. Assumes a single sample rate."""
    per_record = layout["per_record"][0]
    columns = physical_values(layout, chunk)
    indexes = chunk["first_record"] * per_record + np.arange(len(columns[0]))
    return indexes, np.column_stack(
        [indexes / (per_record / layout["record_seconds"]), *columns]
    )


def round_to_six_decimals(values: np.ndarray) -> np.ndarray:
    """Round to match a ``.6f`` string round trip, falling back to string formatting only for edge cases."""
    scaled = values * 1e6
    rounded = np.rint(scaled)
    result = rounded / 1e6
    needs_fallback = ~((np.abs(scaled - rounded) < 0.5) & (np.abs(scaled) < 1e15))
    result[needs_fallback] = [
        float(f"{value:.6f}") for value in values[needs_fallback].tolist()
    ]
    return result


def _calibrate(digital_values: np.ndarray, signal: dict) -> np.ndarray:
    steps = digital_values.astype(np.float64).ravel() - signal["digital_min"]
    physical_range = signal["physical_max"] - signal["physical_min"]
    return signal["physical_min"] + steps * physical_range / (
        signal["digital_max"] - signal["digital_min"]
    )
