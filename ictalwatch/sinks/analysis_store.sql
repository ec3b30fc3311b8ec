CREATE TABLE IF NOT EXISTS {table} (
    instr_time            timestamp NOT NULL,
    ingest_time           timestamp,
    subject_id            text NOT NULL,
    channel               text NOT NULL,
    abnormality_indicator real,
    num_datapoints        integer
) PARTITION BY RANGE (instr_time);

-- Dashboards read a subject or a channel from the newest row back. Alerting jobs ask for the latest windows.
CREATE INDEX IF NOT EXISTS {table}_by_subject ON {table} (subject_id, instr_time DESC);
CREATE INDEX IF NOT EXISTS {table}_by_channel ON {table} (channel, instr_time DESC);
CREATE INDEX IF NOT EXISTS {table}_by_window ON {table} (ingest_time);

-- The rows of an instrument whose clock is far off must not stop the live job.
CREATE TABLE IF NOT EXISTS {table}_other_days PARTITION OF {table} DEFAULT;
