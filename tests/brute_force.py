"""Brute-force reference implementations of the signal metrics and file formats. They share no code with the library."""

from __future__ import annotations

import hashlib
import math
import re
import struct
from collections import Counter, defaultdict
from datetime import datetime

import numpy as np

from tests.support import EPOCH, timestamp_at, epoch_seconds

# The Daubechies-4 low-pass taps.
LOW_PASS_TAPS = [
    -0.010597401785069032,
    0.0328830116668852,
    0.030841381835560764,
    -0.18703481171909309,
    -0.027983769416859854,
    0.6308807679298589,
    0.7148465705529157,
    0.2303778133088965,
]
HIGH_PASS_TAPS = [(-1) ** (j + 1) * LOW_PASS_TAPS[7 - j] for j in range(8)]

# Signal numbers (1-based) to drop for each tape type.
DROPPED_SIGNALS_BY_TYPE = {
    "2": {24},
    "3": {5, 10, 13, 18, 23},
    "4": {5, 10, 13, 14, 19, 24, *range(30, 39)},
}


def to_array_if_usable(samples) -> np.ndarray | None:
    if (
        samples is None
        or len(samples) < 8
        or any(v is None or not math.isfinite(v) for v in samples)
    ):
        return None
    return np.array(samples, np.float64)


def snap_to_zero(value: float) -> float:
    return 0.0 if abs(value) < 1e-9 else float(value)


def wavelet_step(x, taps) -> np.ndarray:
    n = len(x)
    k = np.arange((n + 7) // 2)
    total = np.zeros(len(k))
    for j, tap in enumerate(taps):
        i = 2 * k + 1 - j
        total += (
            tap
            * np.asarray(x)[np.where(i < 0, -i - 1, np.where(i >= n, 2 * n - 1 - i, i))]
        )
    return total


def wavelet_bands(x, levels: int) -> dict[str, np.ndarray]:
    bands = {}
    for level in range(1, levels + 1):
        bands[f"d{level}"], x = wavelet_step(x, HIGH_PASS_TAPS), wavelet_step(
            x, LOW_PASS_TAPS
        )
    return bands | {f"a{levels}": x}


def wavelet_detail(x) -> np.ndarray:
    return wavelet_step(wavelet_step(x, LOW_PASS_TAPS), HIGH_PASS_TAPS)


def rotate_phases(x, phases) -> np.ndarray:
    """Rotate the Fourier coefficients of ``x`` by ``phases`` and invert the full complex spectrum to a real series."""
    half_spectrum = np.fft.fft(x)[: len(x) // 2 + 1] * np.exp(1j * np.asarray(phases))
    half_spectrum[0], half_spectrum[-1] = half_spectrum[0].real, half_spectrum[-1].real
    return np.fft.ifft(
        np.concatenate([half_spectrum, half_spectrum[-2:0:-1].conj()])
    ).real


def surrogate(x, seed: str) -> np.ndarray:
    hashes = [
        int(hashlib.md5(f"{seed}|{k}".encode()).hexdigest()[:8], 16)
        for k in range(len(x) // 2 + 1)
    ]
    return rotate_phases(x, [math.pi * h / 2**32 for h in hashes])


def entropy(x, order: int = 2, tolerance_ratio: float = 0.2) -> float:
    x = np.asarray(x)
    radius = tolerance_ratio * x.std(ddof=1)
    within_radius = np.array([np.abs(x - value) <= radius for value in x])

    def phi(length: int) -> float:
        n = len(x) - length + 1
        matches = np.ones((n, n), bool)
        for lag in range(length):
            matches &= within_radius[lag : lag + n, lag : lag + n]
        return np.log(matches.sum(axis=1) / n).mean()

    return snap_to_zero(phi(order) - phi(order + 1))


def indicator(x, seed: str) -> tuple[float, float, float]:
    if min(x) == max(x):
        return 0.0, 0.0, 0.0
    coefficients = wavelet_detail(np.asarray(x, np.float64))
    signal_entropy = entropy(coefficients)
    surrogate_entropy = entropy(surrogate(coefficients, seed))
    return (
        signal_entropy,
        surrogate_entropy,
        snap_to_zero(surrogate_entropy - signal_entropy),
    )


def window_score(
    voltages, subject: str, channel: str, end: datetime, min_samples: int = 3687
) -> float | None:
    if len(voltages) < min_samples:
        return None
    return float(
        np.float32(
            indicator(
                np.float32(voltages), f"{subject}|{channel}|{epoch_seconds(end)}"
            )[2]
        )
    )


def window_ends(time: datetime) -> list[datetime]:
    return [
        timestamp_at((epoch_seconds(time) // 4 + offset) * 4, EPOCH)
        for offset in (1, 2, 3, 4)
    ]


def _parse_float(text: str) -> float | None:
    is_decimal = re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text, re.ASCII)
    return float(text) if is_decimal and math.isfinite(float(text)) else None


def _parse_int(text: str) -> int | None:
    return int(text) if re.fullmatch(r"[+-]?\d+", text, re.ASCII) else None


class Recording:
    """An EDF file, read field by field and sample by sample."""

    def __init__(self, path: str, content: bytes) -> None:
        self.path, self.content = path, content
        path_match = re.fullmatch(r"([A-Za-z0-9]+)/\1_([A-Za-z0-9]+)\.edf", path)
        self.subject, self.tape = path_match.groups() if path_match else (None, None)
        self.status = self._read() if path_match else "bad_path"

    def _text(self, start: int, width: int) -> str:
        return self.content[start : start + width].decode("latin-1").strip(" ")

    def _read(self) -> str:
        self.n_records, self.seconds = _parse_int(self._text(236, 8)), _parse_float(
            self._text(244, 8)
        )
        n_signals = _parse_int(self._text(252, 4))
        if any(v is None or v <= 0 for v in (self.n_records, self.seconds, n_signals)):
            return "bad_header"
        if len(self.content) < 256 * (n_signals + 1):
            return "bad_header"
        self.signals, offset = [{} for _ in range(n_signals)], 256
        layout = [
            ("label", 16, str),
            ("sensor", 80, str),
            ("unit", 8, str),
            ("low", 8, _parse_float),
            ("high", 8, _parse_float),
        ]
        layout += [
            ("floor", 8, _parse_int),
            ("ceiling", 8, _parse_int),
            ("filter", 80, str),
            ("n", 8, _parse_int),
        ]
        for name, width, parse in layout:
            for signal in self.signals:
                signal[name], offset = parse(self._text(offset, width)), offset + width
        for s in self.signals:
            if (
                None in s.values()
                or s["low"] == s["high"]
                or s["floor"] >= s["ceiling"]
                or s["n"] <= 0
            ):
                return "bad_signal"
        expected_bytes = 256 * (n_signals + 1) + 2 * self.n_records * sum(
            s["n"] for s in self.signals
        )
        return "truncated" if len(self.content) < expected_bytes else "ok"

    def recorded_at(self) -> datetime | None:
        try:
            day, month, year = map(int, self._text(168, 8).split("."))
            return datetime(
                year + (1900 if year >= 85 else 2000),
                month,
                day,
                *map(int, self._text(176, 8).split(".")),
            )
        except ValueError:
            return None

    def values(self) -> list[list[float]]:
        values = [[] for _ in self.signals]
        offset = 256 * (len(self.signals) + 1)
        for _ in range(self.n_records):
            for s, series in zip(self.signals, values):
                for d in struct.unpack_from(f"<{s['n']}h", self.content, offset):
                    series.append(
                        s["low"]
                        + (d - s["floor"])
                        * (s["high"] - s["low"])
                        / (s["ceiling"] - s["floor"])
                    )
                offset += 2 * s["n"]
        return values

    def kept(self, tape_type: str) -> dict[int, str] | None:
        """Map retained signal numbers to column names, or return None if a signal to drop is missing."""
        dropped_signals = DROPPED_SIGNALS_BY_TYPE.get(tape_type, set())
        if any(number > len(self.signals) for number in dropped_signals):
            return None
        label_counts, column_names = Counter(), {}
        for number, signal in enumerate(self.signals, 1):
            if number not in dropped_signals:
                label = signal["label"]
                column_names[number] = (
                    f"{label}.{label_counts[label]}" if label_counts[label] else label
                )
                label_counts[label] += 1
        return column_names

    def export_status(self, tape_type: str | None) -> str:
        if self.status != "ok":
            return "unreadable"
        if tape_type is None:
            return "not_requested"
        if len({signal["n"] for signal in self.signals}) > 1:
            return "mixed_rates"
        return "exported" if self.kept(tape_type) else "too_few_signals"

    def csv_lines(self, tape_type: str) -> list[str]:
        columns = self.kept(tape_type)
        values = self.values()
        rate = self.signals[0]["n"] / self.seconds
        rows = (
            [i / rate, *(values[number - 1][i] for number in columns)]
            for i in range(len(values[0]))
        )
        return [
            "# Time," + ",".join(columns.values()),
            *(",".join(f"{value:.6f}" for value in row) for row in rows),
        ]


def score_replay_windows(samples) -> list[tuple]:
    """Score windows of ``(replay_id, line_no, subject, channel, time, voltage)`` rows, separately for each replay."""
    windows = defaultdict(list)
    for replay_id, line_no, subject, channel, time, voltage in samples:
        for end in window_ends(time):
            windows[replay_id, subject, channel, end].append((time, line_no, voltage))
    return [
        (
            *key,
            max(rows)[0],
            window_score([v for *_, v in sorted(rows)], *key[1:]),
            len(rows),
        )
        for key, rows in windows.items()
    ]
