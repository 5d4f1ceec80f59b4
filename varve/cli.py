"""Command-line interface: ``python -m varve <command> --source ... --target ...``."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame

from varve.functions.times import utc_now
from varve.operators.quality import FailedTests, SchemaMismatch
from varve.plans import crawlers, settings
from varve.plans.activity import rekey_facts
from varve.plans.backfill import backfill_parquet_zone
from varve.plans.compaction import CompactionIncomplete, compact_zone
from varve.plans.corrections import repair_history, replay_quarantine
from varve.plans.delivery import deliver_lines
from varve.plans.dimensions import Strategy
from varve.plans.entity import USERS, Entity
from varve.plans.erasure import erase_deleted
from varve.plans.feed import land_feed
from varve.plans.lake import Lake
from varve.plans.landing import open_landing
from varve.plans.models import MODELS, run_from_feed, run_models
from varve.plans.notifications import LANDING_FILTER, Watch, refresh_catalog
from varve.plans.sample_data import USER_IDS, sample_requests, sample_users
from varve.plans.staging import InvalidRows, validate_staging
from varve.plans.write_requests import ITEMS_PER_REQUEST, write_bodies
from varve.session import build_session
from varve.sources.inputs import (
    CHANGE_FEED,
    DELIVERY_LINES,
    OBJECT_EVENTS,
    RECORD_BATCHES,
    SETTING_DOCS,
    USER_ACTIVITY,
    USER_LANDING,
    create_file_stream_reader,
)
from varve.sources.json_exports import parse_change_feed, parse_documents
from varve.sources.locations import Location
from varve.streaming import landing as landing_streams
from varve.streaming import models as model_streams

log = logging.getLogger(__name__)

# Maps each streaming job name to its input source and start function.
STREAMS = {
    "land": (CHANGE_FEED, landing_streams.start_landing),
    "run": (CHANGE_FEED, model_streams.start_models_from_feed),
    "deduplicate": (CHANGE_FEED, landing_streams.start_deduplication),
    "rates": (CHANGE_FEED, landing_streams.start_change_rates),
    "deliver": (DELIVERY_LINES, landing_streams.start_delivery),
    "catalog": (OBJECT_EVENTS, landing_streams.start_catalog_refresh),
    "models": (USER_LANDING, model_streams.start_models),
    "history": (RECORD_BATCHES, model_streams.start_source_history),
    "facts": (USER_ACTIVITY, model_streams.start_facts),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if the data fails a check."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("varve").setLevel(logging.INFO)
    entity = Entity.from_json(args.entity.read_text()) if args.entity else USERS
    lake = Lake(
        Location(build_session(args.master), args.target), entity, args.namespace_prefix
    )
    try:
        args.command(lake, args)
    except (CompactionIncomplete, FailedTests, InvalidRows, SchemaMismatch) as exc:
        log.error("%s", exc)
        return 1
    return 0


def land(lake: Lake, args: argparse.Namespace) -> None:
    """Land change records in the JSON and Parquet zones."""
    land_feed(_read_change_feed(lake, args), lake, args.delivery)


def run(lake: Lake, args: argparse.Namespace) -> None:
    """Land change records and load them into staging and both dimensions."""
    run_from_feed(
        _read_change_feed(lake, args),
        lake,
        args.delivery,
        full_refresh=args.full_refresh,
    )


def models(lake: Lake, args: argparse.Namespace) -> None:
    """Stage new files from a Parquet landing directory, validate the staging table, and build both dimensions."""
    run_models(
        open_landing(Location(lake.spark, args.source), lake.entity),
        lake,
        models=args.select,
        full_refresh=args.full_refresh,
        strict=args.strict,
        strategy=args.strategy,
    )


def replay(lake: Lake, args: argparse.Namespace) -> None:
    """Revalidate a landing zone's quarantined rows with lenient rules, and stage those that pass."""
    landing = open_landing(Location(lake.spark, args.source), lake.entity)
    outcomes_df = replay_quarantine(
        replace(lake, entity=landing.entity), landing.read(), utc_now()
    )
    log.info("replayed: %s", dict(outcomes_df.groupBy("outcome").count().collect()))


def check(lake: Lake, args: argparse.Namespace) -> None:
    """Run the column-level data quality checks on the staging table."""
    validate_staging(lake)


def deliver(lake: Lake, args: argparse.Namespace) -> None:
    """Write envelope lines as JSON, convert them to Parquet, or route them to the error output."""
    deliver_lines(DELIVERY_LINES.read(lake.spark, args.source), lake, args.delivery)


def catalog(lake: Lake, args: argparse.Namespace) -> None:
    """Register landing partitions from storage event notifications."""
    event_filter = Watch(args.event_source, args.bucket, args.key_prefix)
    if not refresh_catalog(
        OBJECT_EVENTS.read(lake.spark, args.source), lake, event_filter
    ):
        log.info("a refresh is running already")


def crawl(lake: Lake, args: argparse.Namespace) -> None:
    """Infer a directory's schema and partitions, and create or update its catalog table."""
    crawler = crawlers.crawl_json if args.json else crawlers.crawl_parquet
    crawler(
        Location(lake.spark, args.source), args.table, lake.root / "crawls" / args.table
    )


def stream(lake: Lake, args: argparse.Namespace) -> None:
    """Run a streaming job on new files under the source path, resuming from its last checkpoint."""
    source, start_query = STREAMS[args.job]
    reader = create_file_stream_reader(lake.spark).option(
        "maxBytesPerTrigger", args.batch_bytes
    )
    if args.json and source is not CHANGE_FEED:
        raise SystemExit("only the change feed can be streamed from JSON files")
    if args.json:
        stream_df = parse_change_feed(reader.text(args.source))
    elif source is USER_LANDING:
        landing = open_landing(Location(lake.spark, args.source), lake.entity)
        stream_df = landing.read(reader)
        lake = replace(lake, entity=landing.entity)
    else:
        stream_df = reader.schema(source.schema).parquet(args.source)
    start_query(stream_df, lake, args.continuous).awaitTermination()


def export(lake: Lake, args: argparse.Namespace) -> None:
    """Export a document collection to gzip CSV."""
    spark, path = lake.spark, args.source
    documents_df = (
        parse_documents(spark.read.text(path))
        if args.json
        else SETTING_DOCS.read(spark, path)
    )
    write = settings.export_fields if args.flat else settings.export_documents
    write(documents_df, lake.root)


def sample(lake: Lake, args: argparse.Namespace) -> None:
    """Write random users as batch write requests."""
    write_bodies(
        sample_requests(sample_users(lake.spark, args.count, args.ids, args.seed)),
        lake.root,
    )


def compact(lake: Lake, args: argparse.Namespace) -> None:
    """Compact small files in the Parquet zone into larger ones."""
    compact_zone(lake.parquet_zone(), before=args.before)


def fold(lake: Lake, args: argparse.Namespace) -> None:
    """Compact the model tables now, removing superseded rows to speed up reads."""
    for table in lake.model_tables:
        table.fold()


def backfill(lake: Lake, args: argparse.Namespace) -> None:
    """Backfill the Parquet zone with records that exist only in the JSON zone."""
    log.info("added %d records", backfill_parquet_zone(lake).count())


def rekey(lake: Lake, args: argparse.Namespace) -> None:
    """Update the fact table's dimension keys after late-arriving changes to the SCD Type 2 table."""
    rekey_facts(lake, args.since)


def repair(lake: Lake, args: argparse.Namespace) -> None:
    """Remove duplicate and incorrectly open versions left in the SCD Type 2 table by appends."""
    repair_history(lake)


def erase(lake: Lake, args: argparse.Namespace) -> None:
    """Permanently erase items deleted before a cutoff time from the Parquet zone and the model tables."""
    erase_deleted(lake, lake.parquet_zone(), args.deleted_before)


def superseded(lake: Lake, args: argparse.Namespace) -> None:
    """Print the data directories and files no longer referenced by the Parquet zone or the model tables."""
    for store in (lake.parquet_zone(), *lake.model_tables):
        for path in store.superseded():
            print(path)


def _read_change_feed(lake: Lake, args: argparse.Namespace) -> DataFrame:
    if args.json:
        return parse_change_feed(
            lake.spark.read.text(args.source, recursiveFileLookup=True)
        )
    return CHANGE_FEED.read(lake.spark, args.source)


_OPTIONS = {
    "job": {"choices": STREAMS},
    "--source": {"required": True, "help": "the file or folder to read"},
    "--target": {"required": True, "help": "the lake's root folder"},
    "--json": {
        "action": "store_true",
        "help": "the source holds JSON lines rather than Parquet",
    },
    "--delivery": {
        "required": True,
        "help": "a name for this input; using it again adds no rows",
    },
    "--select": {
        "nargs": "+",
        "choices": MODELS,
        "default": MODELS,
        "help": "build only these tables",
    },
    "--full-refresh": {
        "action": "store_true",
        "help": "rebuild the tables, which brings in late rows",
    },
    "--strict": {
        "action": "store_true",
        "help": "fail on an invalid row instead of quarantining it",
    },
    "--strategy": {
        "type": Strategy,
        "choices": list(Strategy),
        "default": Strategy.UPSERT,
    },
    "--since": {
        "type": datetime.fromisoformat,
        "default": datetime.min,
        "help": "heed versions loaded from then on",
    },
    "--event-source": {"default": LANDING_FILTER.source},
    "--bucket": {"default": LANDING_FILTER.bucket},
    "--key-prefix": {"default": LANDING_FILTER.prefix},
    "--table": {"required": True, "metavar": "NAMESPACE.TABLE"},
    "--continuous": {
        "action": "store_true",
        "help": "keep running instead of ending when the source is drained",
    },
    "--batch-bytes": {
        "type": int,
        "default": 64 * 1024**3,
        "help": "about the most input that one batch takes",
    },
    "--flat": {
        "action": "store_true",
        "help": "one typed column per field rather than whole documents",
    },
    "--count": {"type": int, "default": ITEMS_PER_REQUEST},
    "--ids": {
        "type": int,
        "nargs": 2,
        "default": USER_IDS,
        "metavar": ("LOWEST", "HIGHEST"),
    },
    "--seed": {"type": int, "default": 0},
    "--before": {
        "metavar": "year=YYYY/month=MM/day=DD",
        "help": "leave this folder and all later ones alone",
    },
    "--deleted-before": {
        "type": datetime.fromisoformat,
        "required": True,
        "help": "the grace period's end, in UTC",
    },
    "--entity": {
        "type": Path,
        "help": "a JSON file that declares what is tracked; users by default",
    },
    "--namespace-prefix": {
        "default": "",
        "help": "put before the lake's catalog namespaces",
    },
    "--master": {"help": "the Spark master, unless spark-submit gives one"},
}

_COMMANDS: dict[Callable[[Lake, argparse.Namespace], None], Sequence[str]] = {
    land: ["--source", "--json", "--delivery"],
    run: ["--source", "--json", "--delivery", "--full-refresh"],
    models: ["--source", "--select", "--full-refresh", "--strict", "--strategy"],
    replay: ["--source"],
    check: [],
    deliver: ["--source", "--delivery"],
    catalog: ["--source", "--event-source", "--bucket", "--key-prefix"],
    crawl: ["--source", "--json", "--table"],
    stream: ["job", "--source", "--json", "--continuous", "--batch-bytes"],
    export: ["--source", "--json", "--flat"],
    sample: ["--count", "--ids", "--seed"],
    compact: ["--before"],
    fold: [],
    backfill: [],
    rekey: ["--since"],
    repair: [],
    erase: ["--deleted-before"],
    superseded: [],
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="varve", description="Land change data and keep dimensional history."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, option_names in _COMMANDS.items():
        subparser = subparsers.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for name in (
            *option_names,
            "--target",
            "--entity",
            "--namespace-prefix",
            "--master",
        ):
            subparser.add_argument(name, **_OPTIONS[name])
    return parser
