"""Command-line entry point. Run with ``python -m gridtide <job> ...`` or ``spark-submit``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from datetime import datetime

from gridtide.plans import merges
from gridtide.plans.bronze import import_history
from gridtide.plans.extraction import extract
from gridtide.plans.processing import process
from gridtide.plans.reporting import report
from gridtide.plans.rollback import roll_back_loads
from gridtide.plans.schedule import catch_up
from gridtide.session import build_session
from gridtide.sources.landing import Landing
from gridtide.sources.saved_bodies import SavedBodies
from gridtide.storage.compaction import compact
from gridtide.storage.lake import Lake
from gridtide.storage.scratch import scratch_scope
from gridtide.streaming import alerts, health, latest, levels, loads, settlement

LANDING_FORMATS = ("parquet", "orc", "json", "bodies")

# Maps each stream name to its input feed and start function.
STREAMS = {
    "bronze": ("interval_responses", loads.start_bronze_stream),
    "silver": ("interval_readings", loads.start_silver_stream),
    "current-intensity": ("interval_readings", latest.start_current_intensity_stream),
    "catalogue": ("factor_responses", latest.start_catalogue_stream),
    "level-counts": ("interval_readings", levels.start_level_counts_stream),
    "settlements": ("interval_readings", settlement.start_settlements_stream),
    "alerts": ("interval_readings", alerts.start_alert_stream),
    "fetch-health": ("interval_responses", health.start_fetch_health_stream),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parse_datetime = datetime.fromisoformat
    lake_args, landing_args, time_args = (
        argparse.ArgumentParser(add_help=False) for _ in range(3)
    )
    lake_args.add_argument("--lake", required=True, help="root folder of the lake")
    lake_args.add_argument(
        "--source", default=Lake.source, help="the source's folder in each layer"
    )
    lake_args.add_argument(
        "--table-format", default=Lake.format, choices=("parquet", "orc")
    )
    lake_args.add_argument(
        "--master", help="Spark master; default: that of spark-submit"
    )
    landing_args.add_argument("--landing", required=True, help="folder of landed feeds")
    landing_args.add_argument(
        "--landing-format", default="parquet", choices=LANDING_FORMATS
    )
    time_args.add_argument(
        "--now", type=parse_datetime, help="ISO time; default: the present"
    )

    parser = argparse.ArgumentParser(
        prog="gridtide", description="Run a job on a lake."
    )
    subparsers = parser.add_subparsers(dest="job", required=True)

    def add_job(
        name: str, summary: str, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        return subparsers.add_parser(
            name, help=summary, description=summary, parents=[lake_args, *parents]
        )

    add_job("import", "add exported history to bronze", landing_args)
    extract_parser = add_job(
        "extract", "load due intervals and the catalogue", landing_args, time_args
    )
    extract_parser.add_argument(
        "--fetched-since", type=parse_datetime, help="skip responses fetched earlier"
    )
    catch_up_parser = add_job(
        "catch-up", "make up for missed incremental loads", landing_args
    )
    catch_up_parser.add_argument(
        "--runs", nargs="+", required=True, type=parse_datetime, help="their ISO times"
    )
    add_job(
        "backfill",
        "add late readings that lie behind the marks",
        landing_args,
        time_args,
    )
    add_job(
        "revise",
        "merge late actuals and corrections into bronze",
        landing_args,
        time_args,
    )
    add_job(
        "replay",
        "add the readable records of responses quarantined for a bad time",
        time_args,
    )
    rollback_parser = add_job(
        "rollback", "withdraw the loads of a period from bronze and silver", time_args
    )
    rollback_parser.add_argument(
        "--loaded-from", required=True, type=parse_datetime, help="its ISO start"
    )
    rollback_parser.add_argument(
        "--loaded-before", required=True, type=parse_datetime, help="its ISO end"
    )
    add_job("process", "rebuild silver from bronze", time_args)
    add_job("report", "write the report datasets").add_argument(
        "--output", required=True
    )
    add_job("compact", "merge the small files of the tables that loads append to")
    stream_parser = add_job(
        "stream", "keep a table current from a landing folder", landing_args
    )
    stream_parser.add_argument("name", choices=STREAMS)
    stream_parser.add_argument(
        "--every", help="such as '5 minutes'; default: stop when caught up"
    )
    stream_parser.add_argument("--files-per-batch", type=int)
    return parser


def run(args: argparse.Namespace, lake: Lake) -> None:
    """Run the job selected by the parsed arguments."""
    now = getattr(args, "now", None) or loads.get_current_time()
    match args.job:
        case "import":
            import_history(lake, _build_landing(args, lake).history())
        case "extract":
            extract(_build_landing(args, lake), lake, now, args.fetched_since).show()
        case "catch-up":
            catch_up(lake, _build_landing(args, lake).responses(), args.runs)
        case "backfill":
            added_df = merges.backfill(lake, _build_landing(args, lake).readings(), now)
            print(f"Added {added_df.count()} intervals")
        case "revise":
            changes_df = merges.apply_revisions(
                lake, _build_landing(args, lake).readings(), now
            )
            changes_df.groupBy("merge_action").count().show()
        case "replay":
            merges.replay_quarantine(lake, now).groupBy("outcome").count().show()
        case "rollback":
            removed_counts_df = roll_back_loads(
                lake, args.loaded_from, args.loaded_before, now
            )
            removed_counts_df.groupBy("date").sum("removed_rows").orderBy("date").show()
        case "process":
            process(lake, now).show(truncate=False)
        case "report":
            datasets = report(lake, args.output)
            for summary_df in (
                datasets.table_sizes,
                datasets.preview,
                datasets.statistics,
            ):
                summary_df.show(truncate=False)
        case "compact":
            _compact_all(lake)
        case "stream":
            feed, start_stream = STREAMS[args.name]
            stream_df = _build_landing(args, lake).stream(feed, args.files_per_batch)
            start_stream(stream_df, lake, args.every).awaitTermination()


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected job."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("gridtide").setLevel(logging.INFO)
    spark = build_session(f"gridtide {args.job}", args.master)
    with scratch_scope(spark):
        run(args, Lake(spark, args.lake, args.source, args.table_format))


def _compact_all(lake: Lake) -> None:
    quarantine_tables = (
        lake.rejected_responses,
        lake.rejected_snapshots,
        lake.rejected_readings,
    )
    event_tables = (alerts.hit_table(lake), health.attempt_table(lake))
    for table in (
        lake.bronze_intensity,
        lake.silver_intensity,
        *quarantine_tables,
        *event_tables,
    ):
        compact(table)
    ledger_factories = (levels.last_words, settlement.settlements)
    log_factories = (
        latest.intensity_log,
        latest.catalogue_log,
        levels.get_level_count_log,
        alerts.alert_log,
    )
    for state_factory in (*ledger_factories, *log_factories):
        state_factory(lake).compact()


def _build_landing(args: argparse.Namespace, lake: Lake) -> Landing:
    if args.landing_format == "bodies":
        return SavedBodies(lake.spark, args.landing)
    return Landing(lake.spark, args.landing, args.landing_format)
