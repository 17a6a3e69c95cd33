"""Command-line interface with one subcommand per job, intended for use by a scheduler.

Each subcommand's options mirror the parameter names and defaults of its job function. Inputs
are passed as paths or table names and loaded here.
"""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

import feedscope
from feedscope.operators.bands import BandConfig
from feedscope.operators.reshape import preview
from feedscope.plans import alerting, ingest, reporting, studies, summary
from feedscope.session import build_session
from feedscope.sources import logs
from feedscope.sources.database import Database
from feedscope.sources.sql import sql_query
from feedscope.sources.tables import read_location
from feedscope.streaming import daily, experiments, first_seen, slots

BATCH_JOBS = {
    "load-summary": summary.load_day,
    "backfill-summary": summary.backfill,
    "merge-late-rows": summary.merge_late_rows,
    "publish-summary": summary.publish,
    "load-events": ingest.load_event_store,
    "ingest-export": ingest.ingest_export,
    "morning-report": reporting.morning_report,
    "store-active-days": reporting.store_active_days,
    "store-sketches": reporting.store_audience_sketches,
    "alert-scan": alerting.alert_scan,
    "alert-charts": alerting.alert_charts,
    "aa-study": studies.aa_study,
    "uniformity-study": studies.uniformity_study,
    "normality-study": studies.normality_study,
    "ab-study": studies.ab_study,
    "linearization-study": studies.linearization_study,
    "decide-rollouts": studies.decide_rollouts,
    "sql": sql_query,
}
STREAMING_JOBS = {
    "stream-slots": slots.start_slot_metrics,
    "stream-slot-users": slots.start_slot_users,
    "stream-alerts": slots.start_alerts,
    "stream-summary": daily.start_daily_summary,
    "stream-feed-kpis": daily.start_feed_kpis,
    "stream-first-seen": first_seen.start_first_seen,
    "stream-experiments": experiments.start_experiment_monitor,
}
JOBS = {**BATCH_JOBS, **STREAMING_JOBS}


def _parse_int_pair(text: str) -> tuple[int, int]:
    first, second = text.split(",")
    return int(first), int(second)


_DATE_OPTION = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_FLAG_OPTION = {"action": "store_true"}

_OPTIONS = {
    "feed": {"help": "the feed log: a Parquet path or table:NAME"},
    "late_feed": {"help": "the feed rows that were delivered late"},
    "lines": {"help": "the exported lines"},
    "experiments": {"help": "the experiments table"},
    "summary": {"help": "the stored summary table"},
    "active_days": {
        "help": "the table of active days, if it isn't to be kept in the folder"
    },
    "database": {
        "type": Path,
        "help": 'a JSON file with the JDBC "url" and "properties"',
    },
    "location": {"help": "the table to write: a path or table:NAME"},
    "folder": {"help": "the folder for the job's output"},
    "progress": {
        "help": "the folder that notes finished days; give it again to resume"
    },
    "archive": {"help": "the table that keeps all late deliveries"},
    "delivery": {"help": "a name for this delivery"},
    "export": {"help": "a name for this export"},
    "table": {"help": "the database table"},
    "text": {"help": "Spark SQL over feed_actions and message_actions"},
    "parameters": {
        "type": json.loads,
        "help": "values for the :name markers, as a JSON object",
    },
    "run_date": {
        **_DATE_OPTION,
        "help": "the UTC day of the run; the job covers earlier days",
    },
    "first": {**_DATE_OPTION, "help": "the first UTC day"},
    "last": {**_DATE_OPTION, "help": "the last UTC day, included"},
    "now": {
        "type": datetime.fromisoformat,
        "help": "the time of the run, by default in UTC",
    },
    "days": {"type": int, "help": "days in the report"},
    "lookback": {
        "type": int,
        "help": "days in which a new user must not have been seen",
    },
    "rows_per_step": {
        "type": int,
        "help": "feed rows to summarise between two commits",
    },
    "arms": {
        "type": _parse_int_pair,
        "metavar": "A,B",
        "help": "the two groups to compare",
    },
    "pairs": {
        "type": _parse_int_pair,
        "nargs": "+",
        "metavar": "CONTROL,TREATMENT",
        "help": "groups",
    },
    "group": {"type": int, "help": "the experiment group"},
    "replicates": {"type": int, "help": "the number of resamples"},
    "sample_size": {"type": int, "help": "users drawn per arm"},
    "seed": {"type": int, "help": "the seed of the random draws"},
    "alpha": {"type": float, "help": "the significance level"},
    "lateness": {"help": "how long a slot waits for late rows"},
    "max_lead": {"help": "rows further ahead of the clock than this close no slot"},
    "every": {"help": 'keep running with this interval, such as "1 minute"'},
    "append": {**_FLAG_OPTION, "help": "append the day instead of replacing it"},
    "keep_receivers": {**_FLAG_OPTION, "help": "count messages to users who sent none"},
    "fill_gaps": {**_FLAG_OPTION, "help": "count days or slots without events as zero"},
    "drops_only": {**_FLAG_OPTION, "help": "don't alert on spikes"},
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subcommand for each job."""
    parser = argparse.ArgumentParser(prog="feedscope", description=feedscope.__doc__)
    parser.set_defaults(late_rows=None)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        parameters = inspect.signature(job).parameters
        for parameter in parameters.values():
            _add_option(subparser, parameter, streaming=name in STREAMING_JOBS)
        if name in BATCH_JOBS and "logs" in parameters and "archive" not in parameters:
            subparser.add_argument(
                "--late-rows", help="also read the archive of merge-late-rows"
            )
        subparser.add_argument(
            "--show", type=int, default=20, help="result rows to print (20)"
        )
    return parser


def run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run the selected job to completion and return its result."""
    job = JOBS[options.command]
    streaming = options.command in STREAMING_JOBS
    factories = _build_argument_factories(spark, options, streaming)
    arguments = {
        name: factories[name]() if name in factories else getattr(options, name)
        for name in inspect.signature(job).parameters
    }
    return job(**arguments).result() if streaming else job(**arguments)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print a sorted preview of its result. SQL results keep the query's order."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("feedscope").setLevel(logging.INFO)
    result = run(build_session(), options)
    preview_df = result if options.command == "sql" else preview(result, options.show)
    preview_df.show(options.show, truncate=False)


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter, streaming: bool
) -> None:
    logs_kwargs = {"nargs": 2, "metavar": ("FEED", "MESSAGES"), "help": "the raw logs"}
    if parameter.name == "logs" and streaming:
        subparser.add_argument("--logs", required=True, **logs_kwargs)
    elif parameter.name == "logs":
        source_group = subparser.add_mutually_exclusive_group(required=True)
        source_group.add_argument("--logs", **logs_kwargs)
        source_group.add_argument(
            "--event-store", help="the activity table that load-events writes"
        )
    elif parameter.name == "band":
        subparser.add_argument(
            "--width", type=float, default=BandConfig.width, help="the band's width"
        )
        subparser.add_argument(
            "--history", type=int, default=BandConfig.history, help="slots behind it"
        )
    else:
        kwargs = dict(
            _OPTIONS[parameter.name], required=parameter.default is parameter.empty
        )
        if not kwargs["required"]:
            kwargs["default"] = parameter.default
            kwargs["help"] += " (%(default)s)" if parameter.default else ""
        subparser.add_argument("--" + parameter.name.replace("_", "-"), **kwargs)


def _build_argument_factories(
    spark: SparkSession, options: argparse.Namespace, streaming: bool
) -> dict[str, Callable[[], object]]:
    """Return a factory for each job argument that isn't a plain option value."""

    def load_logs() -> logs.Logs:
        if streaming:
            return logs.stream_logs(spark, *options.logs)
        if options.logs:
            event_logs = logs.read_logs(spark, *options.logs)
        else:
            event_logs = ingest.read_event_store(spark, options.event_store)
        return (
            summary.with_late_rows(event_logs, options.late_rows)
            if options.late_rows
            else event_logs
        )

    return {
        "logs": load_logs,
        "feed": lambda: (logs.stream_feed if streaming else logs.read_feed)(
            spark, options.feed
        ),
        "late_feed": lambda: logs.read_feed(spark, options.late_feed),
        "lines": lambda: logs.read_export(spark, options.lines),
        "experiments": lambda: logs.read_experiments(spark, options.experiments),
        "summary": lambda: read_location(spark, options.summary),
        "database": lambda: Database(spark, **json.loads(options.database.read_text())),
        "band": lambda: BandConfig(options.width, options.history),
    }
