"""Evaluate and audit observers' alert rules.

A rule applies to the windows in its *scope*: a subject and a channel, where null is a wildcard. It fires on a score
strictly above its threshold. A null or NaN threshold disables the rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from ictalwatch.operators.scores import get_scored_windows
from ictalwatch.schemas import SERIES, WINDOW_KEY
from ictalwatch.session import shuffle_partitions

_IS_ENABLED = "threshold IS NOT NULL AND NOT isnan(threshold)"
_SCOPE = "struct(subject_id, channel) AS scope"
_SALTS_PER_SUBJECT = 16


def evaluate_rules(analysis: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one row per rule and window whose score exceeds the rule's threshold.

    Each window is exploded into its four possible scopes, so it joins only to applicable rules. The join is salted
    because the wildcard scope is a hot key shared by every window.
    """
    n_salts = f"IF(scope.subject_id IS NULL, {shuffle_partitions(rules.sparkSession)}, {_SALTS_PER_SUBJECT})"
    enabled_rules = rules.filter(_IS_ENABLED)
    salted_rules = enabled_rules.selectExpr("rule_id", "threshold", _SCOPE).selectExpr(
        "*", f"explode(sequence(0, {n_salts} - 1)) AS salt"
    )
    scopes = ", ".join(
        f"struct({subject} AS subject_id, {channel} AS channel)"
        for subject in ("subject_id", "string(NULL)")
        for channel in ("channel", "string(NULL)")
    )
    candidates = analysis.filter(
        col("abnormality_indicator") > enabled_rules.agg(F.min("threshold")).scalar()
    )
    return (
        get_scored_windows(candidates)
        .selectExpr("*", f"explode(array({scopes})) AS scope")
        .selectExpr(
            "*", f"pmod(hash(subject_id, channel, ingest_time), {n_salts}) AS salt"
        )
        .join(salted_rules, ["scope", "salt"])
        .filter("score > threshold")
        .selectExpr(
            "rule_id", *WINDOW_KEY, "threshold", "score AS abnormality_indicator"
        )
    )


def audit_rules(analysis: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one audit row per rule to identify ineffective and duplicate rules.

    ``n_series`` and ``peak_score`` describe the scored windows in the rule's scope. ``status`` is the first match
    among ``off``, ``covers_nothing``, ``silent`` (threshold never exceeded) and ``firing``. ``same_as`` is the
    lowest ID of an earlier rule with the same scope and threshold. The store is pre-aggregated to one row per scope,
    so individual windows are never joined to rules.
    """
    per_series = (
        analysis.filter("ingest_time IS NOT NULL AND abnormality_indicator IS NOT NULL")
        .groupBy(*SERIES)
        .agg(F.max("abnormality_indicator").alias("score"))
    )
    per_scope = (
        per_series.cube(*SERIES)
        .agg(count("*").alias("n_series"), F.max("score").alias("peak_score"))
        .selectExpr(_SCOPE, "n_series", "peak_score")
    )
    keyed_rules = rules.selectExpr(
        "*", _SCOPE, "struct(subject_id, channel, threshold) AS content"
    )
    original_ids = keyed_rules.groupBy("content").agg(
        F.min("rule_id").alias("original_id")
    )
    return (
        keyed_rules.join(original_ids, "content")
        .join(per_scope, "scope", "left")
        .selectExpr(
            "rule_id",
            f"""CASE WHEN NOT ({_IS_ENABLED}) THEN 'off'
                     WHEN n_series IS NULL THEN 'covers_nothing'
                     WHEN peak_score > threshold THEN 'firing'
                     ELSE 'silent' END AS status""",
            "coalesce(n_series, 0) AS n_series",
            "peak_score",
            "nullif(original_id, rule_id) AS same_as",
        )
    )
