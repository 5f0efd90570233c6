"""Command-line interface with one subcommand per job."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from sunweave.operators.audits import compare_columns
from sunweave.operators.holdout import DEFAULT_RATIO, DEFAULT_SEED
from sunweave.operators.kmeans import DEFAULT_N_CLUSTERS
from sunweave.operators.ordering import sort_by_file_order, sort_by_site_and_time
from sunweave.operators.sites import filter_by_sites
from sunweave.plans.clustering import ClusterStore
from sunweave.plans.config import RunConfig
from sunweave.plans.forecast import SKIPPABLE_STEPS, STEPS, ForecastRun, StepFailedError
from sunweave.plans.ingest import ingest_deliveries
from sunweave.plans.log_target import run_log_target_ensemble
from sunweave.plans.refresh import ObservationHistory
from sunweave.plans.scoring import score_deliveries
from sunweave.plans.split import SPLIT_FORMATS, split_sites
from sunweave.schema import FEED_TYPES, MODEL_OUTPUT_TYPES
from sunweave.session import start_session
from sunweave.sources.csv_files import publish_csv
from sunweave.sources.deliveries import read_lines
from sunweave.sources.observations import (
    ObservationSource,
    read_feed,
    read_observations,
)
from sunweave.streaming.deliveries import StreamingIngestion
from sunweave.streaming.enrichment import StreamingRowFeatures
from sunweave.streaming.feed import LatestReadings, LiveWeatherFill
from sunweave.streaming.predictions import StreamingBlend
from sunweave.streaming.runner import read_stream, await_queries

log = logging.getLogger(__name__)

# Streaming tables that depend only on their own input stream, each with the schema of its Parquet source.
_STREAMING_TABLES = {
    "features": (StreamingRowFeatures, FEED_TYPES),
    "readings": (LatestReadings, FEED_TYPES),
    "weather": (LiveWeatherFill, FEED_TYPES),
    "blend": (StreamingBlend, MODEL_OUTPUT_TYPES),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the process exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("sunweave").setLevel(logging.INFO)
    try:
        options.command(start_session(), options)
    except (StepFailedError, FileNotFoundError, ValueError) as exc:
        log.error("%s", exc)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="sunweave", description="Irradiance features and forecasts on Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, handler, *path_args: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for path_arg in path_args:
            subparser.add_argument(path_arg)
        return subparser

    run = add_command("run", _run_forecast, "config")
    run.add_argument("--step", choices=("all", *STEPS), default="all")
    for subparser in (run, add_command("prepare", _prepare_features, "config")):
        subparser.add_argument(
            "--skip",
            choices=SKIPPABLE_STEPS,
            nargs="+",
            default=(),
            help="use their stored output",
        )
    add_command("log-target", _train_log_target, "config")
    add_command("ingest", _ingest, "deliveries", "output_dir")
    add_command("score", _score, "run_dir", "deliveries", "output_dir")
    add_command("compare", _compare_schemas, "train", "other")

    extract = add_command("extract", _extract, "observations", "sites", "output_dir")
    extract.add_argument(
        "--others", action="store_true", help="take the rows of all sites but these"
    )
    extract.add_argument(
        "--by-site",
        action="store_true",
        help="sort by site and time instead of as in the file",
    )

    merge = add_command("merge", _merge_readings, "observations", "feed", "output_dir")
    merge.add_argument(
        "--fill", action="store_true", help="also keep a gap-filled copy current"
    )
    follow = add_command("follow", _run_stream, "landing_dir", "output_dir")
    follow.add_argument(
        "--table", choices=("deliveries", *_STREAMING_TABLES), required=True
    )
    follow.add_argument(
        "--every",
        help="keep running at this interval, such as '1 minute'; by default, just catch up",
    )

    split = add_command("split", _split, "observations", "output_dir")
    split.add_argument(
        "--ratio",
        type=float,
        default=DEFAULT_RATIO,
        help="share of the sites to hold out",
    )
    split.add_argument("--format", choices=SPLIT_FORMATS, default="csv")
    export = add_command(
        "export-clusters", _export_clusters, "observations", "output_dir"
    )
    export.add_argument("--clusters", type=int, default=DEFAULT_N_CLUSTERS)
    for subparser in (split, export):
        subparser.add_argument("--seed", type=int, default=DEFAULT_SEED)
    return parser


def _run_forecast(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run the forecast pipeline, or a single step of it."""
    ForecastRun(spark, RunConfig.from_file(options.config)).run(
        options.step, options.skip
    )


def _prepare_features(spark: SparkSession, options: argparse.Namespace) -> None:
    """Populate the feature cache without training."""
    ForecastRun(spark, RunConfig.from_file(options.config)).prepare(options.skip)


def _train_log_target(spark: SparkSession, options: argparse.Namespace) -> None:
    """Train the ensemble on the log-transformed target and write its submission."""
    run_log_target_ensemble(spark, RunConfig.from_file(options.config))


def _ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Ingest a directory of CSV deliveries, quarantining invalid lines."""
    ingest_deliveries(read_lines(spark, options.deliveries), options.output_dir)


def _score(spark: SparkSession, options: argparse.Namespace) -> None:
    """Score a directory of CSV deliveries using the artifacts of a completed run."""
    score_deliveries(
        options.run_dir, read_lines(spark, options.deliveries), options.output_dir
    )


def _extract(spark: SparkSession, options: argparse.Namespace) -> None:
    """Export observations as CSV for the sites listed in another table."""
    observations_df = read_observations(spark, options.observations)
    sites_df = read_observations(spark, options.sites)
    sort_fn = sort_by_site_and_time if options.by_site else sort_by_file_order
    publish_csv(
        sort_fn(filter_by_sites(observations_df, sites_df, keep=not options.others)),
        options.output_dir,
    )


def _compare_schemas(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compare the columns of two tables."""
    train_df = read_observations(spark, options.train)
    other_df = read_observations(spark, options.other)
    compare_columns(train_df, other_df).show(
        len(train_df.columns) + len(other_df.columns), truncate=False
    )


def _split(spark: SparkSession, options: argparse.Namespace) -> None:
    """Split observations by site into training and validation directories."""
    split_sites(
        ObservationSource(spark, options.observations),
        options.output_dir,
        options.ratio,
        options.seed,
        options.format,
    )


def _export_clusters(spark: SparkSession, options: argparse.Namespace) -> None:
    """Fit clusters and export their features as CSV, gap-filled in hour order."""
    source = ObservationSource(spark, options.observations)
    store = ClusterStore(spark, options.output_dir)
    store.fit(source, options.clusters, options.seed)
    store.export_in_hour_order(source)


def _merge_readings(spark: SparkSession, options: argparse.Namespace) -> None:
    """Upsert late and corrected readings into the history, initializing it from the observations on the first run."""
    history = ObservationHistory(spark, options.output_dir)
    history.create(read_observations(spark, options.observations))
    history.merge(read_feed(spark, options.feed))
    if options.fill:
        history.refresh_fill()


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Incrementally update a table from the files arriving in a landing directory."""
    if options.table == "deliveries":
        job_cls = StreamingIngestion
        source = options.landing_dir
    else:
        job_cls, column_types = _STREAMING_TABLES[options.table]
        source = read_stream(spark, options.landing_dir, column_types)
    await_queries(*job_cls(spark, options.output_dir).follow(source, options.every))
