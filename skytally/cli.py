"""Run a job: `python -m skytally <command>`. Settings come from CLI options or SKYTALLY_* environment variables."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from skytally import settings
from skytally.jobs import (
    correct,
    daily,
    embed,
    index,
    ingest,
    migrate,
    poll,
    repair,
    setup,
    similar,
    sql,
    sync,
)
from skytally.jobs.dashboard import Dashboard
from skytally.operators import search
from skytally.plans.catalog import PLANS
from skytally.schemas import (
    EMBEDDING_DIMENSION,
    EMBEDDINGS,
    LEGACY_READINGS,
    LOCATIONS,
    PARSED_RECORDS,
    READINGS,
    RESPONSES,
    STAGED_READINGS,
    WAREHOUSE,
)
from skytally.session import build_session
from skytally.sources.database import Database
from skytally.sources.encoders import (
    Encoder,
    HashingEncoder,
    SentenceTransformerEncoder,
)
from skytally.sources.parts import get_days_since
from skytally.sources.service import LiveService, read_poll_points
from skytally.sources.store import Store
from skytally.sources.tables import Table
from skytally.streaming import alerts, loading, summaries
from skytally.streaming.feed import FileStreamSource

_SETTINGS = {
    "store": "folder of the locations, readings and embeddings",
    "source": "the store's folder, or the JDBC URL of a database with the same tables",
    "landing": "folder of the landed responses",
    "warehouse": "folder of the flat warehouse table",
    "results": "folder of the tables that streams keep current",
    "points": "the polling list, as CSV, JSON lines or Parquet",
    "service_url": "address of the weather service",
    "model": "name of a sentence-transformers model, or 'hashing' for the offline encoder",
}
# Maps each summary to the functions that start its streaming query and read its results.
_SUMMARIES = {
    "latest-conditions": (
        summaries.start_latest_conditions,
        summaries.current_conditions,
    ),
    "daily-stats": (summaries.start_daily_stats, summaries.daily_stats),
    "temperature-alerts": (alerts.start_temperature_alerts, alerts.temperature_alerts),
    "sessions": (alerts.start_sessions, alerts.sessions),
}
_COMPACTABLE_TABLES = (
    *(RESPONSES, LOCATIONS, READINGS, WAREHOUSE, EMBEDDINGS, ingest.REJECTED_RESPONSES),
    *(summaries.DAILY_TOTALS, summaries.VALIDATION_COUNTS, summaries.SEEN_RECORDS),
    *(alerts.TEMPERATURE_ALERTS, alerts.READING_LINKS, alerts.SESSIONS),
)

Command = Callable[[SparkSession, Namespace], DataFrame | str]


def main(argv: Sequence[str] | None = None) -> None:
    """Validate the settings, then start Spark and run the command."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("skytally").setLevel(logging.INFO)
    try:
        for name in options.needs:
            setattr(options, name, settings.required(name, getattr(options, name)))
        result = options.run(
            SparkSession.getActiveSession()
            or build_session(f"skytally {options.command}"),
            options,
        )
    except settings.MissingSettingError as error:
        parser.error(str(error))

    if isinstance(result, str):
        print(result)
    elif options.output:
        result.write.save(options.output, options.format, header=True)
    else:
        result.show(options.show, truncate=False)


def _setup(spark: SparkSession, options: Namespace) -> DataFrame:
    """Create the store's tables if they do not exist, and describe them."""
    store = Store(spark, options.store)
    setup.create_tables(store)
    if options.load_from:
        setup.load_tables(store, Store(spark, options.load_from))
    return setup.describe_tables(store)


def _poll(spark: SparkSession, options: Namespace) -> str:
    """Poll the weather service for every listed point in the current hourly run."""
    run_time = datetime.now(UTC).replace(minute=0, second=0, microsecond=0)
    service = LiveService(options.service_url, options.connections)
    n_attempts = poll.poll(
        Store(spark, options.landing),
        read_poll_points(spark, options.points),
        [run_time],
        service,
    )
    return f"landed {n_attempts} attempts"


def _ingest(spark: SparkSession, options: Namespace) -> str:
    """Parse, validate and store the landed responses."""
    return _format_ingest_summary(
        ingest.ingest(Store(spark, options.store), _read_responses(spark, options))
    )


def _ingest_records(spark: SparkSession, options: Namespace) -> str:
    """Validate the parsed records in the landing directory, write them to the source, and report rejected records."""
    landing = Store(spark, options.landing)
    return _format_ingest_summary(
        ingest.ingest_records(
            _source(spark, options), landing.read(PARSED_RECORDS), reports=landing
        )
    )


def _sync(spark: SparkSession, options: Namespace) -> str:
    """Copy new readings to the warehouse."""
    lookback = timedelta(hours=options.lookback_hours)
    return f"copied {sync.sync(_source(spark, options), _get_warehouse_table(spark, options), lookback)} readings"


def _reconcile(spark: SparkSession, options: Namespace) -> DataFrame:
    """List mismatches between the source and the warehouse. With --merge, resolve them."""
    source = _source(spark, options)
    warehouse = _get_warehouse_table(spark, options)
    if options.merge:
        return sync.merge(source, warehouse, Store(spark, options.warehouse))
    return sync.reconcile(source, warehouse)


def _correct(spark: SparkSession, options: Namespace) -> str:
    """Apply the staged rows in the landing directory as corrections to the store and the warehouse."""
    warehouse = Store(spark, options.warehouse).table(
        correct.CORRECTED_WAREHOUSE.named(options.table)
    )
    changes = Store(spark, options.landing).read(STAGED_READINGS)
    return f"corrected {correct.apply_corrections(Store(spark, options.store), warehouse, changes)} readings"


def _dashboard(spark: SparkSession, options: Namespace) -> DataFrame:
    """Show the dashboard page for a country and location: filter options, latest values and three charts."""
    return Dashboard(Store(spark, options.store)).page(
        options.country, options.location
    )


def _sql(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a SQL statement against the store's tables and, if configured, the warehouse."""
    folders = options.store, settings.get_optional("warehouse", options.warehouse)
    return sql.query(
        options.statement, *(Store(spark, folder) for folder in folders if folder)
    )


def _deduplicate(spark: SparkSession, options: Namespace) -> DataFrame:
    """Deduplicate the warehouse, rewriting it with one row per location and time."""
    return sync.deduplicate(
        _get_warehouse_table(spark, options), Store(spark, options.warehouse)
    )


def _daily(spark: SparkSession, options: Namespace) -> DataFrame:
    """Ingest, sync, and report the warehouse's daily means."""
    return daily.ingest_sync_report(
        Store(spark, options.store),
        _get_warehouse_table(spark, options),
        _read_responses(spark, options),
    )


def _migrate(spark: SparkSession, options: Namespace) -> str:
    """Split the legacy table into dimension and fact tables, or add the embedding columns to the fact table."""
    store = Store(spark, options.store)
    if options.step == "locations":
        return f"migrated {migrate.normalize_legacy(store, store.read(LEGACY_READINGS))} readings"
    return f"migrated {migrate.add_embedding_columns(store, store.read(EMBEDDINGS))} readings"


def _repair(spark: SparkSession, options: Namespace) -> str:
    """Backfill location ids or countries, or fix the time zone shift in legacy timestamps."""
    store = Store(spark, options.store)
    if options.what == "location-ids":
        return f"{repair.backfill_location_ids(store)} staged rows still lack a location id"
    if options.what == "time-shift":
        return f"dropped {repair.repair_timezone_shift(store)} readings that were also stored correctly"
    repair.fill_missing_countries(
        store, read_poll_points(spark, settings.required("points", options.points))
    )
    return f"{store.read(LOCATIONS).filter('country IS NULL').count()} locations still lack a country"


def _embed(spark: SparkSession, options: Namespace) -> str:
    """Describe and embed pending readings. With --again, re-embed all stored descriptions after a model change."""
    store = Store(spark, options.store)
    encoder = _build_encoder(options)
    if options.again:
        return f"embedded {embed.reembed_all(store, encoder, options.dimension)} readings again"
    return f"embedded {embed.embed_pending(store, store.read(READINGS), encoder, dimension=options.dimension)} readings"


def _search(spark: SparkSession, options: Namespace) -> DataFrame:
    """Find the readings most similar to a location's latest embedded reading."""
    return similar.find_similar(
        Store(spark, options.store), options.location, options.limit, options.probes
    )


def _search_text(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a semantic search over the readings for each phrase. Offline, word vectors are learnt from the store."""
    encoder = None if options.model == HashingEncoder.name else _build_encoder(options)
    return similar.find_by_phrases(
        Store(spark, options.store), options.phrases, encoder, options.limit
    )


def _index(spark: SparkSession, options: Namespace) -> str:
    """Build the vector index, or with --append add new vectors to it."""
    store = Store(spark, options.store)
    if options.append:
        return f"added {index.VectorIndex.open(store).append(embed.read_stored_vectors(store))} vectors"
    vector_index = index.VectorIndex.build(
        store, embed.read_stored_vectors(store), options.lists
    )
    return f"built {len(vector_index.lists or ())} lists"


def _stream_ingest(spark: SparkSession, options: Namespace) -> str:
    """Ingest responses as they land."""
    loading.start_ingest(
        _build_feed(spark, options.landing, options), Store(spark, options.store)
    ).awaitTermination()
    return "caught up"


def _stream_sync(spark: SparkSession, options: Namespace) -> str:
    """Stream newly stored readings to the warehouse, including late-arriving ones."""
    target = Store(spark, options.warehouse)
    loading.start_sync(
        _build_feed(spark, options.store, options),
        target,
        WAREHOUSE.named(options.table),
    ).awaitTermination()
    return "caught up"


def _stream_embed(spark: SparkSession, options: Namespace) -> str:
    """Describe and embed readings as they are stored."""
    feed = _build_feed(spark, options.store, options)
    loading.start_embedding(
        feed, feed.source, _build_encoder(options), dimension=options.dimension
    ).awaitTermination()
    return "caught up"


def _stream_summary(spark: SparkSession, options: Namespace) -> DataFrame:
    """Incrementally update a summary or alert table from the readings."""
    (start_query, read_summary), results = _SUMMARIES[options.summary], Store(
        spark, options.results
    )
    feed = _build_feed(spark, options.store, options)
    start_query(feed, results).awaitTermination()
    return read_summary(results, feed.source.read(LOCATIONS))


def _stream_validation(spark: SparkSession, options: Namespace) -> DataFrame:
    """Incrementally update the hourly validation failure counts."""
    results = Store(spark, options.results)
    summaries.start_validation_counts(
        _build_feed(spark, options.store, options), results
    ).awaitTermination()
    return summaries.read_validation_counts(results)


def _compact(spark: SparkSession, options: Namespace) -> str:
    """Compact the small loads of a table in the given directory into a single load."""
    store = Store(spark, options.store)
    spec = next(spec for spec in _COMPACTABLE_TABLES if spec.name == options.name)
    table = store.keyed_table(spec) if spec.key else store.table(spec)
    return f"rewrote {table.compact()} rows"


def _plan(spark: SparkSession, options: Namespace) -> DataFrame | str:
    """Run a predefined report or dry run on a directory of tables. If no name is given, list the available plans."""
    if options.name is None:
        return "\n".join(f"{name}: {plan.__doc__}" for name, plan in PLANS.items())
    return PLANS[options.name](spark, settings.required("store", options.store))


def _format_ingest_summary(summary: ingest.IngestSummary) -> str:
    return f"stored {summary.new_readings} readings and {summary.new_locations} locations, rejected {summary.rejected_responses}"


def _read_responses(spark: SparkSession, options: Namespace) -> DataFrame:
    recent_days = (
        None
        if options.days is None
        else get_days_since(datetime.now(UTC) - timedelta(days=options.days))
    )
    return Store(spark, options.landing).read(RESPONSES, recent_days)


def _source(spark: SparkSession, options: Namespace) -> Store | Database:
    is_database = options.source.startswith("jdbc:")
    return (
        Database.from_settings(spark, options.source)
        if is_database
        else Store(spark, options.source)
    )


def _get_warehouse_table(spark: SparkSession, options: Namespace) -> Table:
    return Store(spark, options.warehouse).table(WAREHOUSE.named(options.table))


def _build_encoder(options: Namespace) -> Encoder:
    if options.model == HashingEncoder.name:
        return HashingEncoder(options.dimension)
    return SentenceTransformerEncoder(options.model, options.dimension)


def _build_feed(
    spark: SparkSession, folder: str, options: Namespace
) -> FileStreamSource:
    return FileStreamSource(
        Store(spark, folder),
        timedelta(seconds=options.every) if options.every else None,
        options.max_files,
    )


def _build_parser() -> ArgumentParser:
    output_args, table_args, lookback_args, stream_args, encoder_args = (
        ArgumentParser(add_help=False) for _ in range(5)
    )
    output_args.add_argument(
        "--output",
        help="write the whole result to this new folder instead of showing its first rows",
    )
    output_args.add_argument(
        "--format", default="parquet", choices=["parquet", "csv", "json"]
    )
    output_args.add_argument("--show", type=int, default=40, help="rows to show")
    table_args.add_argument(
        "--table",
        default=settings.get_optional("table") or WAREHOUSE.name,
        help="the warehouse's name",
    )
    lookback_args.add_argument(
        "--days", type=int, help="read only the runs of today and this many days before"
    )
    stream_args.add_argument(
        "--every",
        type=float,
        help="seconds between batches; without it, catch up and end",
    )
    stream_args.add_argument(
        "--max-files", type=int, help="the most files in one batch"
    )
    encoder_args.add_argument(
        "--dimension",
        type=int,
        default=EMBEDDING_DIMENSION,
        help="values in the model's vectors",
    )

    parser = ArgumentParser(prog="skytally", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(
        name: str,
        handler: Command,
        required_settings: Sequence[str],
        *parents: ArgumentParser,
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(run=handler, needs=required_settings)
        for setting in required_settings:
            help_text = (
                f"{_SETTINGS[setting]} (or {settings.get_env_var_name(setting)})"
            )
            subparser.add_argument(f"--{setting.replace('_', '-')}", help=help_text)
        return subparser

    add_command("setup", _setup, ["store"], output_args).add_argument(
        "--load-from", help="folder with the first rows"
    )
    add_command("poll", _poll, ["landing", "points", "service_url"]).add_argument(
        "--connections", type=int
    )
    add_command("ingest", _ingest, ["landing", "store"], lookback_args)
    add_command("ingest-records", _ingest_records, ["landing", "source"])
    add_command("sync", _sync, ["source", "warehouse"], table_args).add_argument(
        "--lookback-hours", type=float, default=0
    )
    add_command(
        "reconcile", _reconcile, ["source", "warehouse"], table_args, output_args
    ).add_argument("--merge", action="store_true")
    add_command("correct", _correct, ["landing", "store", "warehouse"], table_args)
    dashboard_parser = add_command("dashboard", _dashboard, ["store"], output_args)
    dashboard_parser.add_argument(
        "--country", help="list only this country's locations"
    )
    dashboard_parser.add_argument(
        "--location", help="the location to show; without it, the first that is listed"
    )
    sql_parser = add_command("sql", _sql, ["store"], output_args)
    sql_parser.add_argument("statement")
    sql_parser.add_argument("--warehouse", help=_SETTINGS["warehouse"])
    add_command("deduplicate", _deduplicate, ["warehouse"], table_args, output_args)
    add_command(
        "daily",
        _daily,
        ["landing", "store", "warehouse"],
        lookback_args,
        table_args,
        output_args,
    )
    add_command("migrate", _migrate, ["store"]).add_argument(
        "step", choices=["locations", "embeddings"]
    )
    repair_parser = add_command("repair", _repair, ["store"])
    repair_parser.add_argument(
        "what", choices=["location-ids", "countries", "time-shift"]
    )
    repair_parser.add_argument("--points", help=_SETTINGS["points"])
    add_command("embed", _embed, ["store", "model"], encoder_args).add_argument(
        "--again", action="store_true"
    )
    search_parser = add_command("search", _search, ["store"], output_args)
    search_parser.add_argument("location")
    search_parser.add_argument("--limit", type=int, default=search.DEFAULT_TOP_K)
    search_parser.add_argument(
        "--probes", type=int, help="read only this many lists of the index"
    )
    search_text_parser = add_command(
        "search-text", _search_text, ["store", "model"], encoder_args, output_args
    )
    search_text_parser.add_argument("phrases", nargs="+")
    search_text_parser.add_argument("--limit", type=int, default=search.DEFAULT_TOP_K)
    index_parser = add_command("index", _index, ["store"])
    index_parser.add_argument("--append", action="store_true")
    index_parser.add_argument("--lists", type=int, default=100)
    add_command("stream-ingest", _stream_ingest, ["landing", "store"], stream_args)
    add_command(
        "stream-sync", _stream_sync, ["store", "warehouse"], table_args, stream_args
    )
    add_command(
        "stream-embed", _stream_embed, ["store", "model"], encoder_args, stream_args
    )
    summary_parser = add_command(
        "stream-summary",
        _stream_summary,
        ["store", "results"],
        stream_args,
        output_args,
    )
    summary_parser.add_argument("summary", choices=_SUMMARIES)
    add_command(
        "stream-validation",
        _stream_validation,
        ["store", "results"],
        stream_args,
        output_args,
    )
    add_command("compact", _compact, ["store"]).add_argument(
        "name", choices=[spec.name for spec in _COMPACTABLE_TABLES]
    )
    plan_parser = add_command("plan", _plan, [], output_args)
    plan_parser.add_argument("name", nargs="?", choices=PLANS, metavar="name")
    plan_parser.add_argument("--store", help="folder of the tables")
    return parser
