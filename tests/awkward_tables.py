"""Small synthetic versions of all input tables, for testing edge cases.

The data includes consecutive alerts that cross hour and day boundaries, tied scores, skew toward one subject, and many
deliberately corrupted payloads and files.
"""

from __future__ import annotations

import random
from datetime import datetime
from pathlib import Path

import numpy as np

from ictalwatch.settings import STANDARD_MONTAGE
from tests.support import EPOCH, MIDNIGHT, timestamp_at, epoch_seconds, write_tables

LABELS = [name.removesuffix(".1") for name in STANDARD_MONTAGE]
NIGHT = datetime(2024, 3, 28)


def make_message(
    offset,
    second,
    subject="s1",
    channel="CZ-PZ",
    voltage=1.0,
    instr_second=None,
    partition=0,
) -> tuple:
    """Build a well-formed record timestamped ``second`` seconds after midnight."""
    timestamp = epoch_seconds(MIDNIGHT) + (
        second if instr_second is None else instr_second
    )
    key = f'{{"subject": "{subject}", "ch": "{channel}"}}'
    value = f'{{"timestamp": {timestamp:.6f}, "v": {voltage:.6f}}}'
    return (
        offset,
        partition,
        "eeg-signal",
        timestamp_at(round(second, 3)),
        key.encode(),
        value.encode(),
    )


def make_signal(n_samples: int, seed: int, rhythm: float = 0.0) -> np.ndarray:
    """Generate Gaussian noise plus a 48 Hz sine wave with amplitude ``rhythm``."""
    return np.random.default_rng(seed).normal(0, 5, n_samples) + rhythm * np.sin(
        np.arange(n_samples) * 2 * np.pi * 48 / 256
    )


def make_edf_file(
    labels,
    n_records=2,
    seconds="1",
    per_record=8,
    started="10.03.2401.02.03",
    rhythm=0.0,
    **fields,
) -> bytes:
    """Build an EDF file. ``per_record`` and the signal ``fields`` take one shared value or a per-signal list."""
    n_signals = len(labels)

    def format_field(value, width: int) -> str:
        return "".join(
            str(v).ljust(width)
            for v in (value if isinstance(value, list) else [value] * n_signals)
        )

    signal_fields = {
        "unit": "uV",
        "low": -3000,
        "high": 3000,
        "floor": -2048,
        "ceiling": 2047,
    } | fields
    declared_records = signal_fields.pop("announced", n_records)
    header = (
        "0".ljust(168)
        + started
        + f"{256 * (n_signals + 1):<52}{declared_records:<8}{seconds:<8}{n_signals:<4}"
    )
    header += (
        format_field(list(labels), 16)
        + format_field("", 80)
        + "".join(format_field(value, 8) for value in signal_fields.values())
    )
    header += format_field("", 80) + format_field(per_record, 8) + format_field("", 32)
    sizes = per_record if isinstance(per_record, list) else [per_record] * n_signals
    signals = [
        make_signal(size * n_records, index, rhythm).reshape(n_records, size)
        for index, size in enumerate(sizes)
    ]
    return header.encode("latin-1") + (
        np.hstack(signals).astype("<i2").tobytes() if signals else b""
    )


def csv_line(time_s: float, voltages=None) -> str:
    return ",".join(
        f"{value:.6f}"
        for value in [time_s, *(range(1, 24) if voltages is None else voltages)]
    )


def _messages() -> list[tuple]:
    rng = random.Random(1)
    samples = []
    for channel, amplitude, seed in [
        ("CZ-PZ", 80, 1),
        ("T8-P8.1", 80, 2),
        ("cz–pz", 0, 3),
    ]:
        for index, voltage in enumerate(make_signal(256 * 34, seed, amplitude)):
            second = index / 256 - 14
            if rng.random() > 0.01:
                samples.append((second + 0.05, "s1", channel, voltage, second))
            if rng.random() < 0.01:
                samples.append(
                    (second + rng.choice([0.05, 6]), "s1", channel, -voltage, second)
                )
    samples += [
        (index / 256, "flat", "F3-C3", 7.5, index / 256 - 3600)
        for index in range(256 * 21)
    ]
    samples += [
        (second, "pausing", "F3-C3", second, second)
        for second in (100, 116, 132.001, 150, 9000, 9016, 9036)
    ]
    samples += [(9016, "tie", "F3-C3", 0, 9016), (9016.001, "open", "F3-C3", 0, 0)]
    samples_by_arrival = sorted(
        samples,
        key=lambda sample: sample[0]
        + (rng.uniform(0, 25) if rng.random() < 0.005 else 0),
    )
    rows = [
        make_message(997 * n, *sample, partition=len(sample[2]) % 2)
        for n, sample in enumerate(samples_by_arrival)
    ]

    valid_key, valid_value = make_message(0, 1)[4:]
    keys = [
        None,
        b"",
        b"null",
        b"[]",
        valid_key[:-1],
        valid_key + b"}",
        b'{"subject": "s1"}',
    ]
    keys += [
        b'{"subject": 1, "ch": "A"}',
        b'{"ch":"CZ-PZ" ,"subject":"s\\u00e9 ", "x": [1]}',
    ]
    keys += [b'{"subject": "", "ch": ""}', b'{"subject": "\xff", "ch": "A"}']
    values = [
        None,
        b"",
        valid_value[:-3],
        valid_value + b" x",
        b"\xff\xfe",
        b'{"v": 1}',
        b'{"timestamp": 1, "v": nan}',
    ]
    values += [
        b'{"timestamp": "12.5", "v": "-1e-2"}',
        b'{"v":0,"timestamp":0}',
        b'{"timestamp": 4294967296, "v": 1}',
    ]
    values += [
        b'{"timestamp": -1, "v": 1}',
        b'{"timestamp": 1, "v": 1e60}',
        b'{"timestamp": 1, "v": "NaN"}',
    ]
    edge_cases = [(key, valid_value) for key in keys] + [
        (valid_key, value) for value in values
    ]
    return rows + [
        (n, 5, "eeg-signal", timestamp_at(n), key, value)
        for n, (key, value) in enumerate(edge_cases)
    ]


def _edf_files() -> dict[str, bytes]:
    labels_with_spacers = list(LABELS)
    for position in (5, 10, 13, 18, 23):
        labels_with_spacers.insert(position - 1, "-")
    valid_edf = make_edf_file(LABELS)
    title_case_labels = [label.title() for label in LABELS]
    return {
        "a/a_01.edf": make_edf_file(
            labels_with_spacers, n_records=18, per_record=256, rhythm=200
        ),
        "a/a_100.edf": make_edf_file(
            [*LABELS, "ECG"], seconds="0.25", low=2500.5, high=-2500.5
        )
        + b"surplus",
        "a/a_11.edf": make_edf_file(
            ["X"] * 38, started="31.02.2401.02.03", unit="µV", low=-1e-4, high=1e-4
        ),
        "a/a_1b.edf": make_edf_file(
            title_case_labels, per_record=[8] * 22 + [4], started="01.01.8523.59.59"
        ),
        "b/b_1.edf": make_edf_file(
            ["", " A", ""], seconds="3", per_record=7, started="29.02.8400.00.60"
        ),
        "b/b_2.edf": valid_edf,
        "b/b_3.edf": valid_edf,
        "b/b_4.edf": make_edf_file([*LABELS, "ECG"], floor=-32768, ceiling=32767),
        "c/c_1.edf": b"",
        "c/c_2.edf": valid_edf[:700],
        "c/c_3.edf": valid_edf[:-1],
        "c/c_4.edf": make_edf_file(LABELS, announced=-1),
        "c/c_5.edf": make_edf_file(LABELS, seconds="nan"),
        "c/c_6.edf": make_edf_file([]),
        "c/c_7.edf": make_edf_file(["A"], low=5, high="5.0"),
        "c/c_8.edf": make_edf_file(["A"], floor="1.5"),
        "c/c_9.edf": make_edf_file(["A", "B"], per_record=[4, 0]),
        "c/c_10.edf": bytes(range(256)) * 9,
        "c/c_11.edf": make_edf_file(["A"], announced=99999999),
        "c/C_1.edf": valid_edf,
        "c/c_1.edf\n": valid_edf,
        "old/c/c_1.edf": valid_edf,
    }


def _csv_files() -> dict[str, str]:
    header = "# Time," + ",".join(STANDARD_MONTAGE)
    long_recording = np.array(
        [make_signal(256 * 17, seed, 90 * (seed % 2)) for seed in range(23)]
    ).T
    padding = ",".join(["1"] * 20)
    irregular_lines = [
        csv_line(0),
        "",
        csv_line(0.5) + ",marker",
        csv_line(0.5),
        csv_line(0.25)[:-20],
        csv_line(0.1) + "\r",
    ]
    irregular_lines += [
        f" .7 ,\t+1e-7,-0.0000001,0.0078125,{padding}",
        f"0.8,nan,1,1,{padding}",
        f"0.9,1e999,1,1,{padding}",
    ]
    irregular_lines += [
        f"1.0,,1,1,{padding}",
        f"1.1,1d,1,1,{padding}",
        f"1.2000004,-0.0,2.5e-6,1234567890123.5,{padding}",
    ]
    return {
        "a/a_02.csv": "\n".join(
            [header, *(csv_line(i / 256, row) for i, row in enumerate(long_recording))]
        )
        + "\n",
        "a/a_03.csv": "\n".join([header + ",é", *irregular_lines]),
        "a/a_04.csv": "\n".join(
            [
                header,
                *[""] * 2500,
                csv_line(2) + ",1",
                *[""] * 4200,
                *[csv_line(1)] * 1490,
                "",
            ]
        ),
        "b/b_5.csv": "",
        "b/b_6.csv": "\n",
        "b/b_7.csv": header,
        "b/b_8.csv": f"{csv_line(0)}\n{csv_line(1)}\n\n",
        "b/a_9.csv": f"{header}\n{csv_line(0)}\n",
    }


def _analysis() -> list[tuple]:
    rng = random.Random(2)
    channels = [
        "FP1-F7",
        "F7-T7",
        "T7-P7",
        "CZ-PZ",
        "T8-P8",
        "T8-P8.1",
        "cz–pz",
        "\U0001d4b3",
        "ａ",
    ]
    sessions = [
        ("hot", timestamp_at(-1900, datetime(2024, 3, 28)), 1500, channels[:4]),
        ("hot", timestamp_at(7000), 120, channels),
    ]
    sessions += [
        (
            f"s{n}",
            timestamp_at(3600 * n - 120, datetime(2024, 3, 19 + n)),
            70,
            channels[n:],
        )
        for n in range(6)
    ]
    rows = []
    for subject, start, n_windows, session_channels in sessions:
        for index in range(n_windows):
            ingest_time = timestamp_at(4 * index, start)
            is_near_hour_boundary = (epoch_seconds(ingest_time) + 50) % 3600 < 110
            for channel in session_channels:
                if rng.random() < 0.03 or 40 <= index % 400 < 44:
                    continue
                score = (
                    None
                    if rng.random() < 0.04
                    else round(rng.gauss(0.35 * is_near_hour_boundary, 0.06), 2)
                )
                instr_time = timestamp_at(-0.25 - 3600 * (subject == "s1"), ingest_time)
                row = (
                    instr_time,
                    ingest_time,
                    subject,
                    channel,
                    score,
                    rng.choice([None, 3686, 3687, 4096, 4096, 4097]),
                )
                rows += [row] * rng.choice([1] * 9 + [2])
                if rng.random() < 0.03:
                    revised_score = rng.choice([None, score, 0.25, 0.9])
                    rows.append(
                        (
                            timestamp_at(rng.choice([0, 0.1]), instr_time),
                            ingest_time,
                            subject,
                            channel,
                            revised_score,
                            row[5],
                        )
                    )
                if rng.random() < 0.01:
                    rows.append((instr_time, None, subject, channel, 0.8, None))
    rows += [
        (timestamp_at(4 * n), timestamp_at(4 * n), "endless", name, 0.5, 4096)
        for n in range(2000)
        for name in channels[:3]
    ]
    rows += [
        (
            timestamp_at(n * 2.5),
            timestamp_at(n * 2.5),
            "off_grid",
            "CZ-PZ",
            0.3 * (n % 7 > 1),
            4096,
        )
        for n in range(1400, 1500)
    ]
    rows += [(timestamp_at(0), timestamp_at(0), "unscored", "CZ-PZ", None, 10)] * 500
    rng.shuffle(rows)
    return rows


def _segments() -> list[tuple]:
    ramp = np.arange(300.0)
    signals = [
        None,
        [],
        [1.0] * 7,
        [1.0] * 8 + [None],
        [1.0] * 8 + [np.nan],
        [-np.inf] + [1.0] * 8,
        [3.3] * 64,
    ]
    signals += [
        [0.0] * 9,
        ramp,
        ramp**3 / 1e4,
        np.eye(65)[30],
        np.sin(ramp * np.pi / 8),
        [1.0, -1.0] * 8,
    ]
    signals += [make_signal(n, n) for n in (8, 9, 63, 64, 65, 3500)] + [
        make_signal(512, n // 2, 40 * (n % 4 < 2)) for n in range(24)
    ]
    return [
        (
            index - 3,
            "s1",
            None,
            datetime(2024, 3, 20 + index % 3),
            signal if signal is None else list(signal),
            None if index % 11 == 0 else index > 18 and (index - 19) % 4 < 2,
        )
        for index, signal in enumerate(signals)
    ]


def _notes() -> list[tuple]:
    return [
        *[("hot", timestamp_at(-60, NIGHT), timestamp_at(40, NIGHT))] * 2,
        ("hot", timestamp_at(0, NIGHT), timestamp_at(3560, NIGHT)),
        ("hot", timestamp_at(7160), timestamp_at(7240)),
        ("hot", timestamp_at(7000), None),
        ("hot", timestamp_at(7100), timestamp_at(7000)),
        ("nobody", timestamp_at(0), timestamp_at(9)),
        ("s2", datetime(1900, 1, 1), datetime(9999, 1, 1)),
        (
            "s0",
            timestamp_at(-120, datetime(2024, 3, 19)),
            timestamp_at(-100, datetime(2024, 3, 19)),
        ),
        ("endless", timestamp_at(7996), timestamp_at(9000)),
        ("off_grid", timestamp_at(3600.5), timestamp_at(3601)),
    ]


def _shifts() -> list[tuple]:
    shifts = [
        (1, "hot", timestamp_at(0), None),
        (1, "hot", timestamp_at(7200), None),
        (2, "hot", timestamp_at(-3000, NIGHT), NIGHT),
    ]
    shifts += [
        (3, "hot", NIGHT, datetime(9999, 1, 1)),
        (4, "endless", timestamp_at(5000), timestamp_at(5004)),
    ] * 2
    return shifts + [
        (5, "endless", timestamp_at(5001), timestamp_at(5003)),
        (6, "s3", timestamp_at(9, NIGHT), timestamp_at(0)),
        (7, "nobody", timestamp_at(0), None),
    ]


def _rules() -> list[tuple]:
    rules = [
        (None, None, 0.5),
        (None, "CZ-PZ", 0.3),
        ("hot", None, 0.25),
        ("hot", None, 0.25),
        ("s1", "T7-P7", -1.0),
    ]
    return rules + [
        ("hot", "CZ-PZ", None),
        ("hot", "CZ-PZ", float("nan")),
        ("nobody", None, 0.0),
        ("s2", None, 9.0),
    ]


def _requests() -> list[tuple]:
    requests = [
        ("a", "01", "1"),
        ("a", "01", "3"),
        ("a", "100", "2"),
        ("a", "11", "4"),
        ("a", "1b", "1"),
    ]
    return requests + [
        ("b", "1", ""),
        ("b", "2", "2"),
        ("b", "4", "2 "),
        ("c", "3", "1"),
        ("z", "1", "1"),
    ]


def _replays() -> list[tuple]:
    replays = [
        ("a", "01", timestamp_at(-0.9)),
        ("a", "02", timestamp_at(3.700001)),
        ("b", "1", timestamp_at(0)),
        ("b", "4", timestamp_at(3)),
    ]
    replays += [
        ("a", tape, timestamp_at(start))
        for tape in ("03", "100")
        for start in (3.9, 3.9, 500)
    ]
    return replays + [
        ("z", "1", timestamp_at(0)),
        ("b", "8", timestamp_at(0)),
        ("a", "03", timestamp_at(2**32 - 0.6, EPOCH)),
    ]


def _with_row_ids(rows: list[tuple]) -> list[tuple]:
    return [(row_id, *row) for row_id, row in enumerate(rows)]


def write(folder: Path) -> str:
    """Write all the tables into ``folder``."""
    return write_tables(
        folder,
        eeg_messages=_messages(),
        eeg_analysis=_analysis(),
        edf_files=[(path, MIDNIGHT, content) for path, content in _edf_files().items()],
        csv_files=[(path, MIDNIGHT, content) for path, content in _csv_files().items()],
        signal_segments=_segments(),
        seizure_notes=_with_row_ids(_notes()),
        observer_shifts=_with_row_ids(_shifts()),
        alert_rules=_with_row_ids(_rules()),
        export_requests=_with_row_ids(_requests()),
        tape_replays=_with_row_ids(_replays()),
    )
