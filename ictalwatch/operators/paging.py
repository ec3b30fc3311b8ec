"""Convert rule firings into pages for on-duty observers, with a cooldown after each page."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    min_by,
    sequence,
    size,
    struct,
)

from ictalwatch.functions import clock
from ictalwatch.operators.observers import with_observers

RECIPIENT_KEY = ("observer_id", "subject_id")


def summarise_firings(firings: DataFrame) -> DataFrame:
    """Aggregate the output of ``rules.evaluate_rules`` to one row per subject and ``ingest_time``."""
    score = col("abnormality_indicator")
    return firings.groupBy("subject_id", "ingest_time").agg(
        size(collect_set("rule_id")).alias("n_rules"),
        size(collect_set("channel")).alias("n_channels"),
        min_by("channel", struct(-score, "channel")).alias("peak_channel"),
        F.max(score).alias("peak_indicator"),
    )


def pages(
    firing_summaries: DataFrame,
    shifts: DataFrame,
    sent_pages: DataFrame,
    cooldown_s: int,
) -> DataFrame:
    """Generate new pages from the output of ``summarise_firings``, given the ``sent_pages`` around those times.

    An on-duty observer is paged for a subject's earliest firing that is at least ``cooldown_s`` seconds from any other
    page, then for the next such firing, and so on. Each page depends on the previous one, so a recipient's candidates
    are processed in order in one task. There is at most one per window end, however many channels and rules fired.
    """
    candidates = with_observers(firing_summaries, shifts).withColumnRenamed(
        "ingest_time", "page_time"
    )
    block = clock.time_block("page_time", cooldown_s)
    history = sent_pages.select(
        *RECIPIENT_KEY,
        col("page_time").alias("sent_at"),
        explode(sequence(block - 1, block + 1)),
    )
    history = history.select(
        struct(*RECIPIENT_KEY, col("col").alias("block")).alias("slot"), "sent_at"
    )
    in_cooldown = F.abs(col("page_time") - col("sent_at")) < clock.seconds(cooldown_s)
    eligible = candidates.join(
        history,
        (struct(*RECIPIENT_KEY, block.alias("block")) == col("slot")) & in_cooldown,
        "left_anti",
    )

    def throttle_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_recipient, cooldown_end_us = None, 0
        for batch in batches:
            recipients = zip(*(batch[name].to_pylist() for name in RECIPIENT_KEY))
            times_us = batch["page_time"].cast(pa.int64()).to_pylist()
            should_page = np.zeros(len(batch), bool)
            for i, (recipient, time_us) in enumerate(zip(recipients, times_us)):
                if recipient != last_recipient or time_us >= cooldown_end_us:
                    should_page[i], last_recipient, cooldown_end_us = (
                        True,
                        recipient,
                        time_us + cooldown_s * 1_000_000,
                    )
            yield batch.filter(should_page)

    sorted_df = eligible.repartition(*RECIPIENT_KEY).sortWithinPartitions(
        *RECIPIENT_KEY, "page_time"
    )
    return sorted_df.mapInArrow(throttle_pages, sorted_df.schema)
