"""Command-line interface to refresh tables, run a query or SQL over the views, or run a stream."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from datetime import UTC, date, datetime
from pathlib import Path

from pyspark.sql import DataFrame

from costloom.config import ALL, DEFAULT_RATES, DEFAULT_SCOPE, Period, Rates, Scope
from costloom.jobs import refresh, views
from costloom.model import CostModel
from costloom.plans.catalog import QUERIES
from costloom.session import build_session
from costloom.sources.schemas import SchemaError
from costloom.sources.table import Outputs
from costloom.streaming import nodes, runs, usage
from costloom.streaming.source import LandingZone

STREAMS = {
    "archive_usage": usage.archive_usage,
    "workspace_daily_cost": usage.workspace_daily_cost,
    "cluster_hourly_load": nodes.cluster_hourly_load,
    "cluster_sessions": nodes.cluster_sessions,
    "run_states": runs.run_states,
}


def instant(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def period(text: str) -> Period:
    return Period(*map(date.fromisoformat, text.split("..")))


def job(text: str) -> tuple[str, int]:
    workspace_id, job_id = text.split("/")
    return workspace_id, int(job_id)


def rates_file(path: str) -> Rates:
    try:
        return Rates(**json.loads(Path(path).read_text(encoding="utf-8")))
    except OSError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


# Query parameters exposed as CLI options of the same name, mapped to (parser, metavar).
QUERY_OPTIONS = {
    "period": (period, "FIRST..LAST"),
    "day": (date.fromisoformat, "DATE"),
    "first_scored_day": (date.fromisoformat, "DATE"),
    "job": (job, "WORKSPACE_ID/JOB_ID"),
    "attempt": (int, "N"),
    "top_n": (int, "N"),
    "skip": (int, "N"),
    "horizon_days": (int, "N"),
    "trailing_days": (int, "N"),
    "target_percent": (int, "N"),
    "profiles": (int, "N"),
    "size": (int, "N"),
    "prefix": (str, "TEXT"),
    "tag": (str, "KEY"),
    "output_dir": (str, "FOLDER"),
}


def _output_result(result_df: DataFrame, args: argparse.Namespace) -> None:
    if args.write:
        result_df.write.parquet(args.write)
    else:
        result_df.show(args.rows, truncate=60)


def _list_queries(_: argparse.Namespace) -> None:
    for name, query in QUERIES.items():
        print(f"{name:28}{inspect.getdoc(query).splitlines()[0]}")


def _run_query(args: argparse.Namespace) -> None:
    query = QUERIES[args.name]
    kwargs = {
        name: value
        for name in QUERY_OPTIONS
        if (value := getattr(args, name)) is not None
    }
    if (
        scope := Scope(args.workspaces, args.cluster_prefix, args.month or ALL)
    ) != DEFAULT_SCOPE:
        kwargs["scope"] = scope
    if unsupported := kwargs.keys() - inspect.signature(query).parameters.keys():
        raise SystemExit(f"{args.name} takes no {', '.join(sorted(unsupported))}")
    _output_result(query(build_session(), args.data_dir, **kwargs), args)


def _run_sql(args: argparse.Namespace) -> None:
    spark = build_session()
    views.publish_views(CostModel.open(spark, args.data_dir))
    _output_result(spark.sql(args.statement), args)


def _run_refresh(args: argparse.Namespace) -> None:
    refresh.refresh(
        build_session(),
        args.input_dir,
        args.output_dir,
        args.snapshot_time,
        args.rates,
        args.crawl_cutoff,
        dict(args.archive),
        args.stop_after,
        args.close_gaps,
        args.latest_fetch_only,
        args.publish_to,
    )


def _run_stream(args: argparse.Namespace) -> None:
    start_stream = STREAMS[args.name]
    needs_prices = start_stream is usage.workspace_daily_cost
    if needs_prices and not args.data_dir:
        raise SystemExit(
            f"{args.name} needs --data-dir, for prices, rates and workspace names"
        )
    spark = build_session()
    landing = LandingZone(
        spark, args.landing_dir, args.files_per_batch, args.poll_every
    )
    model_args = [CostModel.open(spark, args.data_dir)] if needs_prices else []
    start_stream(
        landing, Outputs(spark, args.output_dir), *model_args
    ).awaitTermination()


def _list_superseded(args: argparse.Namespace) -> None:
    for path in Outputs(build_session(), args.output_dir).superseded():
        print(path)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="costloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--write", metavar="FOLDER", help="write Parquet to this new folder"
    )
    output_parser.add_argument(
        "--rows", type=int, default=20, help="how many rows to show otherwise"
    )

    subparsers.add_parser("list", help="list the queries").set_defaults(
        run=_list_queries
    )

    query_parser = subparsers.add_parser(
        "query", parents=[output_parser], help="run one query"
    )
    query_parser.set_defaults(run=_run_query)
    query_parser.add_argument("name", choices=QUERIES, metavar="name")
    query_parser.add_argument("data_dir")
    for name, (parse, metavar) in QUERY_OPTIONS.items():
        query_parser.add_argument(
            f"--{name.replace('_', '-')}", type=parse, metavar=metavar
        )
    query_parser.add_argument("--workspaces", default=ALL, metavar="NAME;NAME")
    query_parser.add_argument("--cluster-prefix", default=ALL, metavar="TEXT")
    query_parser.add_argument("--month", type=date.fromisoformat, metavar="DATE")

    sql_parser = subparsers.add_parser(
        "sql", parents=[output_parser], help="run SQL over the views"
    )
    sql_parser.set_defaults(run=_run_sql)
    sql_parser.add_argument("data_dir")
    sql_parser.add_argument("statement")

    refresh_parser = subparsers.add_parser(
        "refresh", help="bring all tables up to date"
    )
    refresh_parser.set_defaults(run=_run_refresh)
    refresh_parser.add_argument("input_dir")
    refresh_parser.add_argument("output_dir")
    refresh_parser.add_argument(
        "--rates", type=rates_file, default=DEFAULT_RATES, metavar="JSON_FILE"
    )
    refresh_parser.add_argument(
        "--snapshot-time", type=instant, default=datetime.now(UTC), metavar="TIME"
    )
    refresh_parser.add_argument(
        "--crawl-cutoff", type=instant, action="append", default=[], metavar="TIME"
    )
    refresh_parser.add_argument(
        "--archive",
        nargs=2,
        action="append",
        default=[],
        metavar=("TABLE", "TIME_COLUMN"),
    )
    refresh_parser.add_argument("--stop-after", choices=refresh.WRITING_STAGES)
    refresh_parser.add_argument(
        "--close-gaps", action="store_true", help="finish runs stored unfinished"
    )
    refresh_parser.add_argument(
        "--latest-fetch-only", action="store_true", help="drop deleted objects"
    )
    refresh_parser.add_argument(
        "--publish-to", metavar="SCHEMA", help="define the views in the catalog"
    )

    stream_parser = subparsers.add_parser("stream", help="follow a landing folder")
    stream_parser.set_defaults(run=_run_stream)
    stream_parser.add_argument("name", choices=STREAMS)
    stream_parser.add_argument("landing_dir")
    stream_parser.add_argument("output_dir")
    stream_parser.add_argument("--data-dir", metavar="FOLDER")
    stream_parser.add_argument(
        "--files-per-batch", type=int, default=LandingZone.files_per_batch, metavar="N"
    )
    stream_parser.add_argument(
        "--poll-every", metavar="INTERVAL", help='keep running, such as "1 minute"'
    )

    superseded_parser = subparsers.add_parser(
        "superseded", help="list the paths that no table reads any more"
    )
    superseded_parser.set_defaults(run=_list_superseded)
    superseded_parser.add_argument("output_dir")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("costloom").setLevel(logging.INFO)
    args = _build_parser().parse_args(argv)
    try:
        args.run(args)
    except SchemaError as error:
        raise SystemExit(f"unusable input: {error}") from error
