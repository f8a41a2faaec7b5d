"""Command-line interface: one subcommand per scheduled job, plus ``run`` for any report by name."""

import argparse
import inspect
import logging
import os
from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from foliomill import catalog
from foliomill.plans.features import refresh, table
from foliomill.plans.ingestion.loading import import_raw_exports
from foliomill.plans.inputs import InputTables
from foliomill.plans.modeling.scoring import score_all_users
from foliomill.plans.modeling.training import train_all_models
from foliomill.plans.quality.checks import validate_raw_tables
from foliomill.session import build_session
from foliomill.settings import Settings, read_env_file
from foliomill.sources.parquet import write_table
from foliomill.sources.rules import DataQualityError, MissingColumnError
from foliomill.sources.scratch import new_scratch_path
from foliomill.streaming.feed import read_landing_stream
from foliomill.streaming.live_tables import LatestRisk, LiveTable, TradingSessions

logger = logging.getLogger("foliomill")

LIVE_TABLES = {table_cls.name: table_cls for table_cls in LiveTable.__subclasses__()}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if the input data is missing or fails validation."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, job in catalog.discover_jobs().items():
            print(f"{name:29}{catalog.get_job_summary(job)}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    settings = Settings.load(args.home, read_env_file(args.env_file) | os.environ)
    try:
        result = _run_command(build_session(), settings, args)
    except (DataQualityError, MissingColumnError, FileNotFoundError) as error:
        logger.error("%s", error)
        return 1
    if result is not None and args.show:
        result.show(args.show, truncate=False)
    return 0


def _run_command(
    spark: SparkSession, settings: Settings, args: argparse.Namespace
) -> DataFrame | None:
    data_dirs = settings.data_raw_dir, settings.data_features_dir
    match args.command:
        case "ingest":
            return refresh.ingest(spark, args.data_dir, settings, args.strict)
        case "adopt":
            return import_raw_exports(spark, args.data_dir, settings.data_raw_dir)
        case "features":
            return refresh.build_features(spark, settings, args.strict)
        case "refresh":
            return refresh.full_refresh(
                spark, args.data_dir, settings, strict=args.strict
            )
        case "validate":
            return validate_raw_tables(
                spark, settings.data_raw_dir, args.strict
            ).orderBy("passed")
        case "increment":
            return table.incremental_feature_refresh(
                spark,
                *data_dirs,
                args.since,
                settings.risk,
                quarantine_dir=settings.quarantine_dir,
            )
        case "backfill":
            return table.backfill_feature_month(
                spark, *data_dirs, args.month, settings.risk
            )
        case "train":
            return train_all_models(spark, args.data_dir, settings)
        case "score":
            return score_all_users(spark, args.data_dir, settings)
        case "stream":
            return _run_stream(spark, settings, args)
        case "run":
            return _run_catalog_job(spark, settings, args)


def _run_catalog_job(
    spark: SparkSession, settings: Settings, args: argparse.Namespace
) -> DataFrame:
    """Run a catalog job with the configured rates and model hyperparameters."""
    job = catalog.discover_jobs()[args.name]
    scratch_settings = settings.with_folders_in(new_scratch_path(spark, args.name))
    configs = (
        scratch_settings,
        settings.risk,
        settings.fees,
        settings.boosting,
        settings.download,
    )
    by_type = {type(config): config for config in configs}
    parameters = inspect.signature(job).parameters
    job_kwargs = {
        n: by_type[p.annotation]
        for n, p in parameters.items()
        if p.annotation in by_type
    }
    if "risk_free_rate" in parameters:
        job_kwargs["risk_free_rate"] = settings.risk_free_annual_rate
    result = job(spark, args.data_dir, **job_kwargs)
    return write_table(result, args.output, args.name) if args.output else result


def _run_stream(
    spark: SparkSession, settings: Settings, args: argparse.Namespace
) -> DataFrame:
    table_cls = LIVE_TABLES[args.table]
    output_dir = settings.data_processed_dir

    def load_calendar() -> DataFrame:
        return InputTables(spark, settings.data_raw_dir, settings.risk).calendar()

    if table_cls is LatestRisk:
        live_table = LatestRisk(
            spark, output_dir, load_calendar, settings.risk, settings.user_buckets
        )
    elif table_cls is TradingSessions:
        live_table = TradingSessions(spark, output_dir, settings.user_buckets)
    else:
        live_table = table_cls(spark, output_dir)
    trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
    stream_df = read_landing_stream(
        spark, args.feed_dir, table_cls.spec, args.files_per_batch
    )
    live_table.start(stream_df, **trigger).awaitTermination()
    return live_table.read()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "foliomill", description="Brokerage account analytics jobs"
    )
    parser.add_argument(
        "--home", default=os.getcwd(), help="base of the relative folders"
    )
    parser.add_argument(
        "--env-file", default=".env", help="file with NAME=value settings"
    )
    parser.add_argument(
        "--show", type=int, default=40, metavar="N", help="result rows to print"
    )
    commands = parser.add_subparsers(dest="command", required=True)

    data = argparse.ArgumentParser(add_help=False)
    data.add_argument("data_dir", help="folder of the landed tables")
    strict = argparse.ArgumentParser(add_help=False)
    strict.add_argument("--strict", action="store_true", help="fail on any broken rule")

    commands.add_parser("ingest", parents=[data, strict], help="fill the raw folder")
    commands.add_parser(
        "adopt", parents=[data], help="fill it from exports without arrival times"
    )
    commands.add_parser("features", parents=[strict], help="build the feature table")
    commands.add_parser(
        "refresh", parents=[data, strict], help="ingest, then build features"
    )
    commands.add_parser(
        "validate", parents=[strict], help="count the raw tables' violations"
    )
    commands.add_parser("train", parents=[data], help="fit and save all models")
    commands.add_parser(
        "score", parents=[data], help="score every user with the saved models"
    )

    increment = commands.add_parser(
        "increment", help="apply newly received rows to the features"
    )
    increment.add_argument(
        "since", type=_parse_timestamp, help="earliest arrival to apply; UTC by default"
    )
    backfill = commands.add_parser(
        "backfill", help="rebuild one month of the feature table"
    )
    backfill.add_argument("month", type=_parse_month, help="as yyyy-mm")

    stream = commands.add_parser("stream", help="keep a live table current from a feed")
    stream.add_argument("table", choices=sorted(LIVE_TABLES))
    stream.add_argument("feed_dir", help="folder that the feed's Parquet files land in")
    stream.add_argument(
        "--every", help="keep running at this interval, such as '10 minutes'"
    )
    stream.add_argument("--files-per-batch", type=int)

    commands.add_parser("list", help="list all jobs and reports, and what each is for")
    run = commands.add_parser(
        "run", help="run one of them, leaving the configured folders alone"
    )
    run.add_argument("name", choices=catalog.discover_jobs(), metavar="name")
    run.add_argument("data_dir", help="folder of the input tables")
    run.add_argument(
        "--output", help="folder to store the result in, as <name>.parquet"
    )
    return parser


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _parse_month(text: str) -> date:
    return date.fromisoformat(f"{text}-01")
