"""Load an airline booking warehouse from daily CSV exports, and report on it."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from tarmac import catalog
from tarmac.history import versions
from tarmac.model import DIMENSIONS, ENTITIES, Entity
from tarmac.operators.keys import union_all
from tarmac.plans import gold, ledger, load_reports, loads, refresh
from tarmac.plans.warehouse import Warehouse
from tarmac.session import run_in_parallel, start_session
from tarmac.sources.export_folder import ExportFolder
from tarmac.streaming import views
from tarmac.streaming.bookings import ingest_bookings
from tarmac.streaming.departures import DepartureAlerts
from tarmac.streaming.passengers import merge_passengers
from tarmac.streaming.withdrawals import WithdrawalAlerts

logger = logging.getLogger(__name__)

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], DataFrame]


def _parse_run_timestamp(text: str) -> datetime:
    run_ts = loads.utc_now() if text == "now" else datetime.fromisoformat(text)
    return run_ts.astimezone(UTC).replace(tzinfo=None) if run_ts.tzinfo else run_ts


_ARGUMENTS = {
    "exports": {"help": "folder with init/FEED.csv and YYYY-MM/FEED_YYYY-MM-DD.csv"},
    "warehouse": {"help": "warehouse folder; it is created if it is missing"},
    "inbox": {"help": "Parquet table of file_id, file_path, delivered_at and content"},
    "tables": {"help": "folder with one Parquet table per feed"},
    "folder": {
        "help": "new folder for the model, its results and its held-out metrics"
    },
    "day": {"type": date.fromisoformat, "help": "YYYY-MM-DD"},
    "statement": {"help": "for example: SELECT count(*) FROM fact_booking"},
    "stream": {"choices": ["bookings", "passengers", "departures", "withdrawals"]},
    "--first": {
        "type": date.fromisoformat,
        "default": date.min,
        "help": "first batch date",
    },
    "--last": {
        "type": date.fromisoformat,
        "default": date.max,
        "help": "last batch date",
    },
    "--only": {
        "nargs": "+",
        "choices": [entity.name for entity in ENTITIES],
        "help": "entities",
    },
    "--strict": {
        "action": "store_true",
        "help": "stop at the first batch with a defect",
    },
    "--rates": {"help": "Parquet table of currency and rate_to_eur to store first"},
    "--late": {"action": "store_true", "help": "accept late bookings and late chunks"},
    "--run-ts": {
        "type": _parse_run_timestamp,
        "help": "audit time: ISO 8601, by default in UTC, or 'now'",
    },
    "--output": {
        "help": "write the result to this new Parquet folder instead of printing it"
    },
}


def _init(spark: SparkSession, args: Arguments) -> DataFrame:
    """Set up a warehouse from the initial batch."""
    folders = args.exports, args.warehouse
    return loads.load_initial(
        spark, *folders, _get_selected_entities(args), args.run_ts
    ).summary()


def _day(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load one day's exports and count keys by entity and action."""
    warehouse = loads.load_day(
        spark, args.exports, args.warehouse, args.day, args.run_ts
    )
    actions = load_reports.get_day_actions(warehouse, args.day, args.run_ts)
    return actions.groupBy("entity", "action").count().orderBy("entity", "action")


def _replay(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load all new and late-arriving files in a date range; also resumes an interrupted load."""
    folders = (args.exports, args.warehouse)
    date_range = (args.first, args.last)
    return loads.replay(
        spark,
        *folders,
        *date_range,
        _get_selected_entities(args),
        args.strict,
        args.run_ts,
    ).summary()


def _land(spark: SparkSession, args: Arguments) -> DataFrame:
    """Copy export files into bronze without loading them, and count files by feed and status."""
    warehouse = Warehouse(spark, args.warehouse)
    loads.land(
        warehouse, args.exports, args.first, args.last, _get_selected_entities(args)
    )
    return ledger.file_statuses(warehouse).groupBy("feed", "status").count()


def _silver(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load the landed files in a date range into silver; the audit timestamp defaults to now."""
    warehouse = Warehouse(spark, args.warehouse)
    loads.run_silver_stage(
        warehouse, args.first, args.last, _get_selected_entities(args), args.run_ts
    )
    return load_reports.get_load_progress(warehouse)


def _gold(spark: SparkSession, args: Arguments) -> DataFrame:
    """Publish gold from silver and stored exchange rates; the audit timestamp defaults to now."""
    warehouse = Warehouse(spark, args.warehouse)
    if args.rates:
        gold.set_rates(warehouse, spark.read.parquet(args.rates))
    loads.run_gold_stage(warehouse, _get_selected_entities(args), args.run_ts)
    return warehouse.summary()


def _files(spark: SparkSession, args: Arguments) -> DataFrame:
    """List the status of each landed file: applied, waiting, or refused with a reason."""
    return ledger.file_statuses(Warehouse(spark, args.warehouse)).orderBy("file_path")


def _inbox(spark: SparkSession, args: Arguments) -> DataFrame:
    """Land and load a table of delivered files."""
    warehouse = Warehouse(spark, args.warehouse)
    loads.load_inbox(warehouse, spark.read.parquet(args.inbox), args.late, args.run_ts)
    return warehouse.summary()


def _rebuild(spark: SparkSession, args: Arguments) -> DataFrame:
    """Rebuild silver and gold from the landed files."""
    warehouse = Warehouse(spark, args.warehouse)
    loads.rebuild(warehouse, _get_selected_entities(args))
    return warehouse.summary()


def _refresh(spark: SparkSession, args: Arguments) -> DataFrame:
    """Incrementally refresh gold from silver bookings and flights, and list changed revenue rows."""
    return refresh.refresh_revenue(Warehouse(spark, args.warehouse), args.run_ts)


def _history(spark: SparkSession, args: Arguments) -> DataFrame:
    """Merge the loaded snapshots into each dimension's history table."""
    warehouse = Warehouse(spark, args.warehouse)

    def update_history(entity: Entity) -> DataFrame:
        table = versions.get_history_table(warehouse, entity)
        landed_calendar = warehouse.bronze.calendar(entity)
        loaded_calendar = landed_calendar.between(
            last=warehouse.loaded_through(entity) or date.min
        )
        versions.merge_history(table, warehouse.bronze, entity, loaded_calendar)
        return table.read().selectExpr(
            f"'{entity.name}' AS entity", "count(*) AS nb_versions"
        )

    return union_all(run_in_parallel(spark, update_history, DIMENSIONS))


def _follow(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a streaming job on the files that arrived since its last run."""
    exports = ExportFolder(spark, args.exports)
    warehouse = Warehouse(spark, args.warehouse)
    if args.stream == "bookings":
        flights = warehouse.gold("dim_flight").read()
        rates = gold.dim_currency(warehouse.gold("dim_currency").read())
        summary_views = [
            views.AirlineRevenue(warehouse, flights, rates),
            views.AirportDemand(warehouse),
            views.BookingSessions(warehouse, rates),
        ]
        ingest_bookings(exports, warehouse, summary_views)
        return load_reports.get_load_progress(warehouse)
    if args.stream == "passengers":
        merge_passengers(exports, warehouse)
        return load_reports.get_load_progress(warehouse)
    alerts = (DepartureAlerts if args.stream == "departures" else WithdrawalAlerts)(
        warehouse
    )
    alerts.run(exports)
    return alerts.read()


def _report(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a report on a warehouse."""
    return catalog.run_warehouse_job(
        Warehouse(spark, args.warehouse), catalog.REPORTS[args.name]
    )


def _train(spark: SparkSession, args: Arguments) -> DataFrame:
    """Train and apply a model on a warehouse."""
    warehouse = Warehouse(spark, args.warehouse)
    return catalog.run_warehouse_job(
        warehouse, catalog.MODELS[args.name], folder=args.folder
    )


def _sql(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a Spark SQL statement on the silver and gold tables of a warehouse."""
    Warehouse(spark, args.warehouse).create_views()
    return spark.sql(args.statement)


def _query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run any job end to end on a folder of feed tables, without a warehouse."""
    return catalog.get_all_queries()[args.name](spark, args.tables)


def _get_selected_entities(args: Arguments) -> list[Entity]:
    return [entity for entity in ENTITIES if not args.only or entity.name in args.only]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tarmac", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Command, *arguments: str, jobs: dict | None = None
    ) -> None:
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            epilog=_format_job_list(jobs or {}),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(run=handler)
        if jobs:
            subparser.add_argument(
                "name", choices=jobs, metavar="name", help="one of those below"
            )
        for argument in (*arguments, "--output"):
            subparser.add_argument(argument, **_ARGUMENTS[argument])

    batch_options = "--first", "--last", "--only"
    add_command("init", _init, "exports", "warehouse", "--only", "--run-ts")
    add_command("day", _day, "exports", "warehouse", "day", "--run-ts")
    add_command(
        "replay",
        _replay,
        "exports",
        "warehouse",
        *batch_options,
        "--strict",
        "--run-ts",
    )
    add_command("land", _land, "exports", "warehouse", *batch_options)
    add_command("silver", _silver, "warehouse", *batch_options, "--run-ts")
    add_command("gold", _gold, "warehouse", "--only", "--rates", "--run-ts")
    add_command("files", _files, "warehouse")
    add_command("inbox", _inbox, "inbox", "warehouse", "--late", "--run-ts")
    add_command("rebuild", _rebuild, "warehouse", "--only")
    add_command("refresh", _refresh, "warehouse", "--run-ts")
    add_command("history", _history, "warehouse")
    add_command("follow", _follow, "stream", "exports", "warehouse")
    add_command("report", _report, "warehouse", jobs=catalog.REPORTS)
    add_command("train", _train, "warehouse", "folder", jobs=catalog.MODELS)
    add_command("sql", _sql, "warehouse", "statement")
    add_command("query", _query, "tables", jobs=catalog.get_all_queries())
    return parser


def _format_job_list(jobs: dict[str, Callable]) -> str:
    summaries = {
        name: inspect.getdoc(job).splitlines()[0] for name, job in jobs.items()
    }
    return "\n".join(f"{name}\n    {summary}" for name, summary in summaries.items())


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tarmac").setLevel(logging.INFO)
    try:
        result = args.run(start_session(), args)
    except (loads.BadBatchError, loads.StaleDayError) as error:
        logger.error("%s", error)
        return 1
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(100, truncate=40)
    return 0
