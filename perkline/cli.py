"""Command-line interface for running jobs with ``python -m perkline`` or spark-submit."""

from __future__ import annotations

import argparse
import logging
import re
from collections.abc import Callable, Iterable, Sequence
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from perkline.operators.cohort import CAMPAIGN_RULE, CohortRule
from perkline.operators.extraction import SIGN_UPS_2022, SignUpWindow, extract_tables
from perkline.operators.features import build_uncapped_features
from perkline.plans.backfill import backfill_features
from perkline.plans.history import SegmentHistory
from perkline.plans.pipeline import Pipeline
from perkline.plans.refresh import publish_perks
from perkline.plans.reporting import write_gold_reports
from perkline.plans.segmentation import METHODS, THREE_SEGMENTS, SegmentationSettings
from perkline.queries.catalog import all_queries
from perkline.runtime import build_session, materialize, releasing_scratch
from perkline.schemas import CELL_TYPES, TABLE_NAMES, ExtraColumn
from perkline.sources.bronze import BronzeLayer, ExportDialect
from perkline.sources.gold import GoldLayer
from perkline.sources.tables import read_tables, write_table
from perkline.streaming.site import STREAMS, SiteStreams

_FOLDER_HELP = {
    "source": "folder with users.parquet, sessions.parquet, flights.parquet and hotels.parquet",
    "bronze": "folder of CSV exports",
    "output": "folder for silver, gold, reports and other results",
}

_EXTRA_COLUMN_PATTERN = re.compile(
    rf"({'|'.join(TABLE_NAMES)})\.([A-Za-z]\w*):({'|'.join(CELL_TYPES)})", re.ASCII
)


def extract(spark: SparkSession, options: argparse.Namespace) -> None:
    """Export one sign-up cohort from the source tables to bronze."""
    window = SignUpWindow(options.first_sign_up, options.last_sign_up)
    extracts = extract_tables(
        read_tables(spark, options.source, options.keep_column, options.keep_all),
        window,
    )
    print(
        *BronzeLayer(spark, options.bronze).add(extracts.present()).values(), sep="\n"
    )


def run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Build the silver layer, gold segments and reports from the latest exports."""
    settings = SegmentationSettings(
        method=options.method,
        n_components=options.components or None,
        n_clusters=options.clusters,
        eps=options.eps,
        min_samples=options.min_samples,
    )
    pipeline = replace(_build_pipeline(spark, options), settings=settings)
    if options.warm_start:
        pipeline = pipeline.from_saved_centres()
    pipeline.run(options.rebuild_silver).reports.cluster_means.orderBy(
        "cluster_id"
    ).show()


def report(spark: SparkSession, options: argparse.Namespace) -> None:
    """Regenerate the reports from the gold layer, without refitting."""
    reports = write_gold_reports(
        _get_gold_layer(spark, options), f"{options.output}/reports"
    )
    reports.perk_comparison.orderBy("metric", "cluster_id").show(100, truncate=False)


def perks(spark: SparkSession, options: argparse.Namespace) -> None:
    """Add each user's recommended perk to the gold layer."""
    published = publish_perks(_get_gold_layer(spark, options))
    published.groupBy("cluster_id", "perk").count().orderBy("cluster_id").show(
        truncate=False
    )


def refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rescore recently active users in the latest exports with the saved model, and update gold."""
    merged = _build_pipeline(spark, options).refresh(options.since)
    merged.groupBy("outcome").count().orderBy("outcome").show()


def score(spark: SparkSession, options: argparse.Namespace) -> None:
    """Assign users in the source tables to the saved segments, and report feature drift."""
    model = _get_gold_layer(spark, options).model()
    users = materialize(
        build_uncapped_features(
            read_tables(spark, options.source), _build_cohort_rule(options)
        )
    )
    write_table(model.score(users), options.output, "scored_users")
    _write_and_show(model.drift(users), f"{options.output}/reports", "feature_drift")


def backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    """Backfill the feature table as of the given dates, leaving other dates unchanged."""
    tables = read_tables(spark, options.source)
    path = f"{options.output}/feature_history.parquet"
    feature_history = backfill_features(
        tables, options.dates, path, _build_cohort_rule(options)
    )
    feature_history.groupBy("as_of_date").count().orderBy("as_of_date").show()


def history(spark: SparkSession, options: argparse.Namespace) -> None:
    """Refit the segments as of each date, and record each user's segment history."""
    tables = read_tables(spark, options.source)
    segment_history = SegmentHistory(
        spark, f"{options.output}/segment_history", _build_cohort_rule(options)
    )
    for as_of_date in sorted(options.dates):
        segment_history.run(tables, as_of_date)
    segment_history.read().groupBy("valid_from", "cluster_id").count().orderBy(
        "valid_from", "cluster_id"
    ).show()


def stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run one streaming job on the unprocessed files in the source tables."""
    streams = SiteStreams(
        spark,
        options.source,
        options.output,
        _build_cohort_rule(options),
        options.files_per_batch,
    )
    result = options.chosen(streams)
    if options.snapshot:
        _write_and_show(result, f"{options.output}/snapshots", options.chosen.__name__)


def query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run one predefined audit, experiment or report on the source tables, and save its result."""
    _write_and_show(
        options.chosen(spark, options.source),
        f"{options.output}/queries",
        options.chosen.__name__,
    )


def parse_options(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse command-line arguments. The result's ``job`` attribute is the selected command's handler."""
    parser = argparse.ArgumentParser(
        prog="perkline", description="Segment a travel site's users."
    )
    commands = _add_subcommands(
        parser,
        "job",
        (extract, run, report, perks, refresh, score, backfill, history, stream, query),
    )
    _add_folder_options(commands[extract], "source", "bronze")
    _add_extraction_options(commands[extract])

    for job in (run, refresh):
        _add_folder_options(commands[job], "bronze", "output")
        _add_loading_options(commands[job])
        _add_cohort_options(commands[job])
    _add_fitting_options(commands[run])
    commands[refresh].add_argument(
        "--since", type=moment, required=True, help="rescore who was active since"
    )

    for job in (report, perks):
        _add_folder_options(commands[job], "output")

    for job in (score, backfill, history):
        _add_folder_options(commands[job], "source", "output")
        _add_cohort_options(commands[job])
    for job in (backfill, history):
        commands[job].add_argument(
            "--dates", type=date.fromisoformat, nargs="+", required=True
        )

    for subparser in _add_subcommands(commands[stream], "chosen", STREAMS).values():
        _add_folder_options(subparser, "source", "output")
        _add_cohort_options(subparser)
        subparser.add_argument(
            "--files-per-batch",
            type=int,
            help="by default, all new files are one batch",
        )
        subparser.add_argument(
            "--snapshot",
            action="store_true",
            help="also save the table as plain Parquet",
        )

    for subparser in _add_subcommands(
        commands[query], "chosen", all_queries()
    ).values():
        _add_folder_options(subparser, "source", "output")
    return parser.parse_args(argv)


def moment(text: str) -> datetime:
    """Parse an ISO date or wall-clock timestamp."""
    return datetime.fromisoformat(text)


def extra_column(text: str) -> ExtraColumn:
    """A column spelled like ``users.birthdate:timestamp_ntz``."""
    if match := _EXTRA_COLUMN_PATTERN.fullmatch(text):
        return ExtraColumn(*match.groups())
    raise argparse.ArgumentTypeError(
        f"expected TABLE.NAME:TYPE, the type one of {', '.join(CELL_TYPES)}"
    )


def main(argv: Sequence[str] | None = None) -> None:
    options = parse_options(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("perkline").setLevel(logging.INFO)
    with build_session() as spark, releasing_scratch(spark):
        options.job(spark, options)


def _add_subcommands(
    parser: argparse.ArgumentParser, dest: str, handlers: Iterable[Callable]
) -> dict[Callable, argparse.ArgumentParser]:
    """Add a subcommand per handler, with its docstring as help. The selected handler is stored in ``dest``."""
    subparsers = parser.add_subparsers(required=True, metavar="name")
    commands = {}
    for handler in handlers:
        description = handler.__doc__ or ""
        summary = description.partition("\n")[0].replace("%", "%%")
        commands[handler] = subparsers.add_parser(
            handler.__name__, help=summary, description=description
        )
        commands[handler].set_defaults(**{dest: handler})
    return commands


def _add_folder_options(parser: argparse.ArgumentParser, *folders: str) -> None:
    for folder in folders:
        parser.add_argument(f"--{folder}", required=True, help=_FOLDER_HELP[folder])


def _add_extraction_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--first-sign-up", type=moment, default=SIGN_UPS_2022.first, help="included"
    )
    parser.add_argument(
        "--last-sign-up", type=moment, default=SIGN_UPS_2022.last, help="included"
    )
    _add_extra_column_options(parser)


def _add_loading_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--multiline", action="store_true", help="records may span lines"
    )
    parser.add_argument(
        "--time-format", action="append", default=[], help="a further time pattern"
    )
    _add_extra_column_options(parser)


def _add_extra_column_options(parser: argparse.ArgumentParser) -> None:
    help_text = "a further column to carry along, such as users.birthdate:timestamp_ntz"
    parser.add_argument(
        "--keep-column", type=extra_column, action="append", default=[], help=help_text
    )
    parser.add_argument(
        "--keep-all", action="store_true", help="carry every further column along"
    )


def _add_cohort_options(parser: argparse.ArgumentParser) -> None:
    defaults = CAMPAIGN_RULE
    parser.add_argument(
        "--campaign-start",
        type=moment,
        default=defaults.start,
        help="first session to count",
    )
    parser.add_argument(
        "--min-sessions",
        type=int,
        default=defaults.min_sessions,
        help="without a booking",
    )


def _add_fitting_options(parser: argparse.ArgumentParser) -> None:
    defaults = THREE_SEGMENTS
    parser.add_argument("--method", choices=METHODS, default=defaults.method)
    parser.add_argument(
        "--clusters", type=int, default=defaults.n_clusters, help="k for k-means"
    )
    parser.add_argument(
        "--components", type=int, default=defaults.n_components, help="0 for no PCA"
    )
    parser.add_argument(
        "--eps", type=float, default=defaults.eps, help="radius for DBSCAN"
    )
    parser.add_argument(
        "--min-samples",
        type=int,
        default=defaults.min_samples,
        help="neighbours for DBSCAN",
    )
    parser.add_argument(
        "--warm-start", action="store_true", help="start at the saved centres"
    )
    parser.add_argument(
        "--rebuild-silver", action="store_true", help="even if it is complete"
    )


def _build_cohort_rule(options: argparse.Namespace) -> CohortRule:
    return CohortRule(start=options.campaign_start, min_sessions=options.min_sessions)


def _build_pipeline(spark: SparkSession, options: argparse.Namespace) -> Pipeline:
    dialect = ExportDialect(
        options.multiline, options.time_format, options.keep_column, options.keep_all
    )
    return Pipeline(
        spark,
        options.bronze,
        options.output,
        _build_cohort_rule(options),
        dialect=dialect,
    )


def _get_gold_layer(spark: SparkSession, options: argparse.Namespace) -> GoldLayer:
    return GoldLayer(spark, f"{options.output}/gold")


def _write_and_show(df: DataFrame, folder: str, name: str) -> None:
    write_table(df, folder, name).show()
