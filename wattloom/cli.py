"""Command-line interface with one subcommand per job."""

import argparse
import inspect
import json
import logging
import os
from collections.abc import Callable, Sequence
from dataclasses import asdict, fields
from datetime import date, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wattloom.operators.landing import arrivals_to_bronze
from wattloom.operators.rollups import select_daily_totals
from wattloom.plans.bronze import Bronze, ingest
from wattloom.plans.forecasts import forecast_from_model, train_forecast_model
from wattloom.plans.gold import DAILY, build_gold, reconcile_gold, get_gold_tables
from wattloom.plans.incremental import backfill_daily, load_new_files, withdraw_files
from wattloom.plans.lake import Lake
from wattloom.plans.refresh import refresh
from wattloom.plans.reports import export_reports
from wattloom.plans.silver import SilverTable, build_silver
from wattloom.queries.catalog import QUERIES
from wattloom.session import build_session, local_settings
from wattloom.settings import AnomalyRules, wall_clock_now
from wattloom.sources.csv_files import read_households
from wattloom.sources.streams import stream_arrivals
from wattloom.sources.tables import DEFAULT_FORMAT
from wattloom.streaming.layers import start_bronze, start_silver
from wattloom.streaming.live import LiveJob, LiveStage
from wattloom.streaming.live_tables import (
    LiveCityLoad,
    LiveHourlyConsumption,
    LiveOutages,
    LiveSpikes,
)
from wattloom.streaming.sessions import ReportingSessions

Options = argparse.Namespace

STREAMED_TABLES = (
    "bronze",
    "silver",
    "all",
    "feed",
    "hourly",
    "city_load",
    "spikes",
    "outages",
    "sessions",
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the requested job and print its result as JSON."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("wattloom").setLevel(logging.INFO)
    spark = spark or build_session(
        local_settings(options.local) if options.local else None, options.format
    )
    print(json.dumps(options.job(spark, options)))


def _bronze(spark: SparkSession, options: Options) -> Any:
    """Ingest CSV files into the Bronze table."""
    return {
        "total_rows": ingest(
            options.readings,
            Bronze(spark, options.bronze, options.format),
            options.loaded_at,
        )
    }


def _silver(spark: SparkSession, options: Options) -> Any:
    """Build the Silver table from Bronze and the household file."""
    bronze = Bronze(spark, options.bronze, options.format)
    silver = SilverTable(spark, options.silver, options.format)
    return build_silver(
        bronze,
        read_households(spark, options.households),
        silver,
        _build_rules(options),
    )


def _gold(spark: SparkSession, options: Options) -> Any:
    """Build the five Gold tables from Silver."""
    silver = SilverTable(spark, options.silver, options.format)
    return build_gold(
        silver,
        get_gold_tables(spark, options.gold, options.format),
        _build_rules(options),
    )


def _export(spark: SparkSession, options: Options) -> Any:
    """Export the Gold tables as CSV reports."""
    return export_reports(
        spark, get_gold_tables(spark, options.gold, options.format), options.reports
    )


def _refresh(spark: SparkSession, options: Options) -> Any:
    """Rebuild all layers and reports from CSV files."""
    reports = refresh(
        Lake(spark, options.lake, options.format),
        options.readings,
        options.households,
        rules=_build_rules(options),
        loaded_at=options.loaded_at,
        forecast_at=options.forecast,
        resume=options.resume,
    )
    return [asdict(report) for report in reports]


def _load_new(spark: SparkSession, options: Options) -> Any:
    """Incrementally load new CSV files into Bronze, Silver and Gold."""
    lake = Lake(spark, options.lake, options.format)
    households_df = read_households(spark, options.households)
    return {
        "added_rows": load_new_files(
            lake,
            options.readings,
            households_df,
            _build_rules(options),
            options.loaded_at,
        )
    }


def _backfill(spark: SparkSession, options: Options) -> Any:
    """Backfill a date range of the daily table from Silver."""
    lake = Lake(spark, options.lake, options.format)
    backfill_daily(
        lake.gold[DAILY], lake.silver.read(), options.first_date, options.last_date
    )
    return {"first_date": str(options.first_date), "last_date": str(options.last_date)}


def _check(spark: SparkSession, options: Options) -> Any:
    """List the months in which the Silver and Gold tables do not reconcile."""
    lake = Lake(spark, options.lake, options.format)
    return [
        row.asDict()
        for row in reconcile_gold(lake.silver, lake.gold)
        .filter("NOT is_balanced")
        .collect()
    ]


def _withdraw(spark: SparkSession, options: Options) -> Any:
    """Remove the data of faulty source files from Silver and Gold; Bronze keeps their rows."""
    files_df = spark.tvf.explode(lit(options.files)).toDF("_source_file")
    withdraw_files(
        Lake(spark, options.lake, options.format),
        files_df,
        _load_households(spark, options),
        _build_rules(options),
    )
    return {"withdrawn": options.files}


def _compact(spark: SparkSession, options: Options) -> Any:
    """Compact small files in Bronze partitions before the given date."""
    return {
        "dates": Lake(spark, options.lake, options.format).bronze.compact(
            options.before
        )
    }


def _train(spark: SparkSession, options: Options) -> Any:
    """Train the next-day forecast model on the daily table and save it."""
    train_forecast_model(
        _read_daily_totals(spark, options), options.model, options.before
    )
    return {"model": options.model}


def _forecast(spark: SparkSession, options: Options) -> Any:
    """Forecast a date range from the daily table with a saved model and write the result as Parquet."""
    forecasts_df = forecast_from_model(
        options.model,
        _read_daily_totals(spark, options),
        options.first_date,
        options.last_date,
    )
    return _write_result(forecasts_df, options.result)


def _stream(spark: SparkSession, options: Options) -> Any:
    """Stream Parquet files of readings with arrival timestamps from a directory into the lake's tables."""
    lake = Lake(spark, options.lake, options.format)
    rules = _build_rules(options)
    trigger_interval = options.every
    stream_df = arrivals_to_bronze(stream_arrivals(spark, options.arrivals))
    live_root = f"{lake.root}/live/{options.table}"
    landing_checkpoint = f"{lake.root}/checkpoints/landing"
    table_factories = {
        "hourly": LiveHourlyConsumption,
        "city_load": lambda: LiveCityLoad(_load_households(spark, options)),
        "spikes": lambda: LiveSpikes(rules),
        "outages": lambda: LiveOutages(rules),
    }
    match options.table:
        case "bronze":
            queries = [
                start_bronze(
                    stream_df, lake.bronze, landing_checkpoint, trigger_interval
                )
            ]
        case "silver":
            queries = [
                start_silver(
                    stream_df,
                    lake,
                    _load_households(spark, options),
                    landing_checkpoint,
                    rules,
                    trigger_interval,
                )
            ]
        case "all":
            queries = LiveStage(
                spark,
                live_root,
                _load_households(spark, options),
                rules,
                options.format,
            ).start(stream_df, trigger_interval)
        case "feed":
            queries = [
                LiveJob(spark, live_root, [], options.format, publish_feed=True).start(
                    stream_df, trigger_interval
                )
            ]
        case "sessions":
            sessions = ReportingSessions(
                spark,
                live_root,
                f"{live_root}/checkpoints/sessions",
                table_format=options.format,
            )
            queries = [sessions.start(stream_df, trigger_interval)]
        case table_name:
            queries = [
                LiveJob(
                    spark, live_root, [table_factories[table_name]()], options.format
                ).start(stream_df, trigger_interval)
            ]
    # Poll the queries in turn so that a failure in one is raised while the other is still running.
    while not all([query.awaitTermination(1) for query in queries]):
        pass
    return {"table": options.table}


def _query(spark: SparkSession, options: Options) -> Any:
    """Run a predefined query on a directory of raw tables and write the result as Parquet."""
    query = QUERIES[options.name]
    if options.tables and "output_dir" not in inspect.signature(query).parameters:
        raise SystemExit(f"{options.name} stores no tables or models")
    return _write_result(
        query(
            spark,
            options.data,
            **({"output_dir": options.tables} if options.tables else {}),
        ),
        options.result,
    )


def _write_result(result_df: DataFrame, path: str) -> dict[str, int]:
    result_df.write.parquet(path)
    return {"total_rows": result_df.sparkSession.read.parquet(path).count()}


def _read_daily_totals(spark: SparkSession, options: Options) -> DataFrame:
    return select_daily_totals(
        Lake(spark, options.lake, options.format).gold[DAILY].read()
    )


def _load_households(spark: SparkSession, options: Options) -> DataFrame:
    if not options.households:
        raise SystemExit("this job needs --households")
    return read_households(spark, options.households)


def _build_rules(options: Options) -> AnomalyRules:
    return AnomalyRules(
        **{field.name: getattr(options, field.name) for field in fields(AnomalyRules)}
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wattloom", description="Electricity meter analytics on Spark."
    )
    parser.add_argument(
        "--format",
        default=os.environ.get("TABLE_FORMAT", DEFAULT_FORMAT),
        help="format of all stored tables: parquet, orc or delta (default: $TABLE_FORMAT, else parquet)",
    )
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine instead of a cluster",
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")

    def add_command(
        name: str, job: Callable[..., Any], *path_args: str, with_rules: bool = False
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for path_arg in path_args:
            subparser.add_argument(f"--{path_arg}", required=True, metavar="PATH")
        if "readings" in path_args:
            subparser.add_argument(
                "--loaded-at",
                type=datetime.fromisoformat,
                help="arrival stamp (default: now)",
            )
        for field in fields(AnomalyRules) if with_rules else ():
            flag = f"--{field.name.replace('_', '-')}"
            subparser.add_argument(
                flag,
                type=field.type,
                default=field.default,
                help="default: %(default)s",
            )
        return subparser

    add_command("bronze", _bronze, "readings", "bronze")
    add_command("silver", _silver, "bronze", "households", "silver", with_rules=True)
    add_command("gold", _gold, "silver", "gold", with_rules=True)
    add_command("export", _export, "gold", "reports")
    refresh_parser = add_command(
        "refresh", _refresh, "readings", "households", "lake", with_rules=True
    )
    refresh_parser.add_argument(
        "--resume",
        action="store_true",
        help="keep the stages that the last refresh finished",
    )
    refresh_parser.add_argument(
        "--forecast",
        nargs="?",
        type=datetime.fromisoformat,
        const=wall_clock_now(),
        metavar="TIME",
        help="also publish the day's forecast, as issued at this time or now",
    )
    add_command(
        "load-new", _load_new, "readings", "households", "lake", with_rules=True
    )
    withdraw_parser = add_command(
        "withdraw", _withdraw, "households", "lake", with_rules=True
    )
    withdraw_parser.add_argument("files", nargs="+", metavar="FILE")
    add_command("compact", _compact, "lake").add_argument(
        "--before", type=date.fromisoformat, required=True
    )
    add_command("train", _train, "lake", "model").add_argument(
        "--before", type=date.fromisoformat, default=date.max
    )
    for date_range_parser in (
        add_command("backfill", _backfill, "lake"),
        add_command("forecast", _forecast, "lake", "model", "result"),
    ):
        for flag in ("--first-date", "--last-date"):
            date_range_parser.add_argument(flag, type=date.fromisoformat, required=True)
    add_command("check", _check, "lake")
    stream_parser = add_command("stream", _stream, "arrivals", "lake", with_rules=True)
    stream_parser.add_argument("table", choices=STREAMED_TABLES)
    stream_parser.add_argument(
        "--households", metavar="PATH", help="needed for silver, all and city_load"
    )
    stream_parser.add_argument(
        "--every", help="an interval such as '5 minutes' (default: catch up and end)"
    )
    query_parser = add_command("query", _query, "data", "result")
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="%(choices)s"
    )
    query_parser.add_argument(
        "--tables",
        metavar="PATH",
        help="keep the tables and models that the query stores, here",
    )
    return parser
