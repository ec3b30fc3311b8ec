"""Schemas of the tables and streams. Timestamps are timezone-naive and represent UTC."""

from __future__ import annotations

from ictalwatch.settings import MONTAGE_CHANNELS

SERIES = ("subject_id", "channel")
WINDOW_KEY = (*SERIES, "ingest_time")
RECORD_KEY = ("topic_partition", "msg_offset")
TAPE_KEY = ("subject_id", "tape")
PIECE_KEY = ("file_path", "piece_no")
ANALYSIS_COLUMNS = (
    "instr_time",
    "ingest_time",
    "subject_id",
    "channel",
    "abnormality_indicator",
    "num_datapoints",
)

# The columns of a signal CSV file by position, all doubles.
FRAME_COLUMNS = (
    "time_s",
    *(f"ch_{channel_no}" for channel_no in range(1, MONTAGE_CHANNELS + 1)),
)

MESSAGES = (
    "msg_offset BIGINT, topic_partition INT, topic STRING, broker_time TIMESTAMP_NTZ, "
    "msg_key BINARY, msg_value BINARY"
)
QUARANTINED_MESSAGES = f"{MESSAGES}, reason STRING"
ANALYSIS = (
    "instr_time TIMESTAMP_NTZ, ingest_time TIMESTAMP_NTZ, subject_id STRING, channel STRING, "
    "abnormality_indicator FLOAT, num_datapoints INT"
)
EDF_FILES = "file_path STRING, modified_at TIMESTAMP_NTZ, content BINARY"
CSV_FILES = "file_path STRING, modified_at TIMESTAMP_NTZ, content STRING"
QUARANTINED_LINES = "file_path STRING, line_no BIGINT, line STRING"

TABLES = {
    "eeg_messages": MESSAGES,
    "eeg_analysis": ANALYSIS,
    "edf_files": EDF_FILES,
    "csv_files": CSV_FILES,
    "export_requests": "request_id BIGINT, subject_id STRING, tape STRING, tape_type STRING",
    "tape_replays": "replay_id BIGINT, subject_id STRING, tape STRING, started_at TIMESTAMP_NTZ",
    "montage": "channel_no BIGINT, channel STRING",
    "seizure_notes": (
        "note_id BIGINT, subject_id STRING, onset_time TIMESTAMP_NTZ, end_time TIMESTAMP_NTZ, remark STRING"
    ),
    "alert_rules": "rule_id BIGINT, subject_id STRING, channel STRING, threshold DOUBLE",
    "observer_shifts": (
        "shift_id BIGINT, observer_id BIGINT, subject_id STRING, shift_start TIMESTAMP_NTZ, shift_end TIMESTAMP_NTZ"
    ),
    "signal_segments": (
        "segment_id BIGINT, subject_id STRING, channel STRING, start_time TIMESTAMP_NTZ, "
        "samples ARRAY<FLOAT>, is_seizure BOOLEAN"
    ),
}
