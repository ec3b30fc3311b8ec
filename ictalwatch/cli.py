"""Command-line interface with one subcommand per job.

A job is a function whose first parameter is the session. Its other parameters become the subcommand's options and
its docstring becomes the help text, which keeps the CLI and the Python API in sync.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from ictalwatch import schemas
from ictalwatch.jobs import dashboards, messages, notifications, recordings, store
from ictalwatch.plans.registry import QUERIES
from ictalwatch.session import build_session
from ictalwatch.settings import STANDARD_MONTAGE, WINDOWING, Windowing
from ictalwatch.sinks.store import DEFAULT_TABLE, build_table_ddl
from ictalwatch.sinks.tables import save
from ictalwatch.sources.tables import collect_montage_names, read_table
from ictalwatch.streaming import followers, replay, scoring, signal, uploads
from ictalwatch.streaming.runner import Run, await_all

BATCH_JOBS: dict[str, Callable] = {
    "decode-recordings": recordings.decode_recordings,
    "export": recordings.export_recordings,
    "schedule": recordings.schedule_replays,
    "publish": recordings.publish_tapes,
    "score-recordings": recordings.score_recordings,
    "backfill": messages.backfill,
    "score-backlog": replay.score_backlog,
    "rescore-archive": messages.rescore_archive,
    "evidence-clips": messages.cut_evidence_clips,
    "load-store": store.load_store,
    "compact-store": store.compact_store,
    "merge-into-store": store.merge_into_store,
    "notify": notifications.notify_observers,
}
# These jobs return a DataFrame, which is shown or written to --output.
QUERY_JOBS: dict[str, Callable] = {
    "read-scores": dashboards.read_scores,
    "shift-dashboards": dashboards.shift_dashboards,
    "subject-dashboard": dashboards.subject_dashboard,
    "reconcile": recordings.reconcile_archive,
}
STREAMING_JOBS: dict[str, Callable] = {
    "score": scoring.start_scoring,
    "score-and-alert": scoring.start_scoring_with_alerts,
    "archive": signal.start_archive,
    "window-counts": signal.start_window_counts,
    "sessions": signal.start_sessions,
    "rule-alerts": followers.start_rule_alerts,
    "pages": followers.start_pages,
    "transitions": followers.start_transitions,
    "latest-state": followers.start_latest_state,
    "hourly-rollup": followers.start_hourly_rollup,
    "export-uploads": uploads.start_export,
    "screen-uploads": uploads.start_screening,
}
JOBS = STREAMING_JOBS | BATCH_JOBS | QUERY_JOBS

_TIME_HELP = "UTC, as 2024-03-01T08:00"
_OUTPUT_HELP = "table to write the result to; without it the first rows are shown"

# Maps each DataFrame parameter to the name of the table schema used to read it.
_TABLE_PARAMETERS = {
    "requests": "export_requests",
    "replays": "tape_replays",
    "shifts": "observer_shifts",
    "alert_rules": "alert_rules",
    "analysis": "eeg_analysis",
    "history": "eeg_analysis",
    "recomputed": "eeg_analysis",
}


def _to_cli_flag(name: str) -> str:
    return "--" + name.replace("_", "-")


def _get_docstring_summary(func: Callable) -> str:
    return inspect.getdoc(func).splitlines()[0]


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    return [
        parameter
        for parameter in inspect.signature(job).parameters.values()
        if parameter.name != "spark"
    ]


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    name = parameter.name
    is_required = parameter.default is parameter.empty
    if name == "run":
        parser.add_argument(
            "--checkpoint",
            required=True,
            help="folder in which the job keeps its progress",
        )
        parser.add_argument(
            "--once", action="store_true", help="work off what has arrived, then stop"
        )
        parser.add_argument(
            "--source-option",
            type=_parse_key_value,
            action="append",
            default=[],
            metavar="KEY=VALUE",
        )
    elif name == "windowing":
        for setting, default in asdict(WINDOWING).items():
            parser.add_argument(
                _to_cli_flag(setting),
                type=int,
                default=default,
                help="default: %(default)s",
            )
    elif name == "threshold":
        parser.add_argument(
            "--threshold",
            type=float,
            default=parameter.default,
            help="default: %(default)s",
        )
    elif isinstance(parameter.default, int):
        parser.add_argument(
            _to_cli_flag(name),
            type=int,
            default=parameter.default,
            help="default: %(default)s",
        )
    elif name in ("start", "end"):
        parser.add_argument(
            _to_cli_flag(name),
            type=datetime.fromisoformat,
            required=is_required,
            help=_TIME_HELP,
        )
    elif name == "montage":
        parser.add_argument(
            "--montage", help="table of channel names; default: the standard montage"
        )
    elif name in _TABLE_PARAMETERS:
        parser.add_argument(
            _to_cli_flag(name),
            required=True,
            help=f"Parquet or .csv table like {_TABLE_PARAMETERS[name]}",
        )
    else:
        parser.add_argument(_to_cli_flag(name), required=is_required)


def _resolve_argument(
    spark: SparkSession, name: str, args: argparse.Namespace
) -> object:
    if name == "run":
        return Run(
            args.checkpoint, live=not args.once, source_options=dict(args.source_option)
        )
    if name == "windowing":
        return Windowing(
            **{setting: getattr(args, setting) for setting in asdict(WINDOWING)}
        )
    value = getattr(args, name)
    if name == "montage":
        return (
            collect_montage_names(read_table(spark, value, schemas.TABLES["montage"]))
            if value
            else STANDARD_MONTAGE
        )
    if name in _TABLE_PARAMETERS:
        return read_table(spark, value, schemas.TABLES[_TABLE_PARAMETERS[name]])
    return value


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="ictalwatch", description="EEG seizure monitoring on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in JOBS.items():
        job_parser = subparsers.add_parser(
            name, help=_get_docstring_summary(job), description=inspect.getdoc(job)
        )
        for parameter in _get_job_parameters(job):
            _add_option(job_parser, parameter)
        if name in QUERY_JOBS:
            job_parser.add_argument("--output", help=_OUTPUT_HELP)
    ddl_parser = subparsers.add_parser(
        "store-definition", help="Print the PostgreSQL statements that create a store."
    )
    ddl_parser.add_argument("--first-day", type=date.fromisoformat, required=True)
    ddl_parser.add_argument("--last-day", type=date.fromisoformat, required=True)
    ddl_parser.add_argument(
        "--table", default=DEFAULT_TABLE, help="default: %(default)s"
    )
    subparsers.add_parser("queries", help="List the named queries.")
    query_parser = subparsers.add_parser(
        "query", help="Run a named query on a folder of tables."
    )
    query_parser.add_argument("name", choices=QUERIES, metavar="NAME")
    query_parser.add_argument(
        "--data",
        required=True,
        help="folder that holds <table>.parquet for each input table",
    )
    query_parser.add_argument("--output", help=_OUTPUT_HELP)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one subcommand. A streaming job keeps running until it is stopped, unless ``--once`` is given."""
    args = build_parser().parse_args(argv)
    if args.command == "queries":
        for name, query in QUERIES.items():
            print(f"{name}: {_get_docstring_summary(query)}")
        return
    if args.command == "store-definition":
        print(build_table_ddl(args.first_day, args.last_day, args.table), end="")
        return

    spark = build_session(f"ictalwatch {args.command}")
    if args.command == "query":
        _save_or_show(QUERIES[args.name](spark, args.data), args.output)
        return

    job = JOBS[args.command]
    parameter_names = [parameter.name for parameter in _get_job_parameters(job)]
    result = job(
        spark,
        **{name: _resolve_argument(spark, name, args) for name in parameter_names},
    )
    if args.command in STREAMING_JOBS:
        await_all(result)
    elif args.command in QUERY_JOBS:
        _save_or_show(result, args.output)


def _save_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        save(df, output_path)
    else:
        df.show()
