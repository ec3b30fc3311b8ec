"""Route alert episodes to observers. Delivery is handled by downstream consumers of the outbox."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ictalwatch.operators import alerts, observers
from ictalwatch.schemas import SERIES
from ictalwatch.session import materialize
from ictalwatch.settings import ALERT_THRESHOLD
from ictalwatch.sinks.tables import Table, save

_OUTBOX_SCHEMA = (
    "subject_id STRING, channel STRING, first_alert TIMESTAMP_NTZ, observer_id BIGINT, "
    "notify_time TIMESTAMP_NTZ, score FLOAT"
)


def notify_observers(
    spark: SparkSession,
    analysis: DataFrame,
    shifts: DataFrame,
    outbox: str,
    uncovered: str,
    threshold: float = ALERT_THRESHOLD,
) -> DataFrame:
    """Append one notification per episode and on-duty observer to the ``outbox`` table and return that table.

    Existing notifications are skipped. Episodes with no on-duty observer are written to ``uncovered``.
    """
    alerts_df = materialize(alerts.threshold_alerts(analysis, threshold))
    routed_df = materialize(observers.route_episodes_to_observers(alerts_df, shifts))
    table = Table(
        spark, outbox, _OUTBOX_SCHEMA, key=(*SERIES, "first_alert", "observer_id")
    )
    table.append_missing(routed_df.filter("observer_id IS NOT NULL"))
    save(
        routed_df.filter("observer_id IS NULL").select(*SERIES, "first_alert"),
        uncovered,
    )
    return table.read()
