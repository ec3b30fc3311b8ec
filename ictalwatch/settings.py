"""Constants that define the signal, the windows and the recording formats."""

from __future__ import annotations

from dataclasses import dataclass

SAMPLE_RATE_HZ = 256
MONTAGE_CHANNELS = 23
SIGNAL_TOPIC = "eeg-signal"
ALERT_THRESHOLD = 0.25
# Streaming state holds four copies of each micro-batch, so cap the batch size when processing a backlog.
MAX_BATCH_RECORDS = 20_000_000

# The bipolar scalp montage: channel names in the order of a signal CSV file's voltage columns.
STANDARD_MONTAGE = (
    "FP1-F7",
    "F7-T7",
    "T7-P7",
    "P7-O1",
    "FP1-F3",
    "F3-C3",
    "C3-P3",
    "P3-O1",
    "FP2-F4",
    "F4-C4",
    "C4-P4",
    "P4-O2",
    "FP2-F8",
    "F8-T8",
    "T8-P8",
    "P8-O2",
    "FZ-CZ",
    "CZ-PZ",
    "P7-T7",
    "T7-FT9",
    "FT9-FT10",
    "FT10-T8",
    "T8-P8.1",
)

# Signal numbers (1-based) to drop per tape type: placeholders and extra leads that are not montage channels.
DROPPED_SIGNALS = {
    "1": (),
    "2": (24,),
    "3": (5, 10, 13, 18, 23),
    "4": (5, 10, 13, 14, 19, 24, 30, 31, 32, 33, 34, 35, 36, 37, 38),
}


@dataclass(frozen=True)
class Windowing:
    """Sliding window configuration.

    Windows last ``size_s`` seconds, start at epoch multiples of ``hop_s`` and are end-exclusive. A stream waits
    ``watermark_s`` seconds for late samples. A window is scored only if it has at least ``min_samples`` samples;
    the default allows 10% of the expected 4096 to be missing.
    """

    size_s: int = 16
    hop_s: int = 4
    watermark_s: int = 4
    min_samples: int = 3687

    def __post_init__(self) -> None:
        if self.hop_s <= 0 or self.size_s <= 0 or self.size_s % self.hop_s:
            raise ValueError("the window size must be a positive multiple of the hop")
        if self.watermark_s < 0:
            raise ValueError("the watermark can't be negative")

    @property
    def overlap(self) -> int:
        """Number of windows that contain each sample."""
        return self.size_s // self.hop_s

    @property
    def ideal_samples(self) -> int:
        """Expected sample count per window, assuming no missing or duplicate samples."""
        return self.size_s * SAMPLE_RATE_HZ


WINDOWING = Windowing()
