"""End-to-end warehouse jobs that run on a folder of feed tables.

Each job uses its own temporary warehouse and returns what it stored. For jobs that ingest CSV
files, the feed tables are first exported in the format the source systems deliver.
"""

from collections.abc import Sequence
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit

from tarmac.model import (
    AIRPORTS,
    AUDIT_COLUMNS,
    BOOKING_FEED,
    BOOKINGS,
    ENTITIES,
    FEEDS,
    FLIGHT_FEED,
    FLIGHTS,
    INITIAL_DATE,
    MID_MONTH,
    PASSENGERS,
    Entity,
    Feed,
)
from tarmac.operators.calendar import Calendar
from tarmac.operators.keys import first_per_key, skew_safe_join, union_all
from tarmac.plans import conform, gold, load_reports, loads, quarantine, refresh
from tarmac.plans.arrival_order import load_as_delivered, load_in_arrival_order
from tarmac.plans.star import StarSchema
from tarmac.plans.warehouse import Warehouse
from tarmac.session import run_in_parallel
from tarmac.sources.export_folder import ExportFolder
from tarmac.sources.feed_tables import FeedTables, LoggedFeedTables
from tarmac.sources.scratch import materialize, create_scratch_folder
from tarmac.sources.tables import publish

MID_MONTH_STOP = loads.LoadPoint(MID_MONTH, PASSENGERS)
# Cutoff times for the first of two runs, for the delivery log and the inbox respectively.
FIRST_DELIVERY_RUN = datetime(2025, 10, 2)
FIRST_INBOX_RUN = datetime(2025, 10, 2, 4)
# Gold publish times before and after the exchange rates change.
PUBLISH_TIMES = datetime(2025, 10, 1, 6), datetime(2025, 10, 2, 9, 30)


def month_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Replay all batches from CSV files to gold and return control totals for the ten tables."""
    feeds = FeedTables(spark, folder)
    return loads.replay(
        spark, _export_batches(feeds), _create_temp_warehouse(feeds).folder
    ).summary()


def initial_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load only the initial batch and return control totals for the ten tables."""
    feeds = FeedTables(spark, folder)
    export_path = _export_batches(feeds, day=INITIAL_DATE)
    return loads.load_initial(
        spark, export_path, _create_temp_warehouse(feeds).folder
    ).summary()


def daily_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Load the latest day on top of all earlier days and return the action taken for each key."""
    feeds = FeedTables(spark, folder)
    day = feeds.latest_day()
    warehouse = _create_temp_warehouse(feeds)
    loads.load_silver(warehouse, feeds, last=day - timedelta(days=1))
    loads.load_day(spark, _export_batches(feeds, day=day), warehouse.folder, day)
    return load_reports.get_day_actions(warehouse, day)


def inbox_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the inbox on top of all batches and return the updated daily revenue per airline."""
    feeds = FeedTables(spark, folder)
    warehouse = _create_temp_warehouse(feeds)
    loads.load_silver(warehouse, feeds)
    loads.load_inbox(warehouse, feeds.table("inbox_files"))
    return warehouse.gold("agg_revenue_daily_airline").read().drop(*AUDIT_COLUMNS)


def late_file_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load files in delivery order, stamped with their delivery times, and return all gold keys."""
    feeds = FeedTables(spark, folder)
    warehouse = _create_temp_warehouse(feeds)
    exports = ExportFolder(spark, create_scratch_folder(spark, "exports"))

    def export_deliveries(deliveries: DataFrame, feed: Feed) -> None:
        calendar = Calendar.of(deliveries.filter(col("feed") == feed.name))
        exports.write(feed, feeds.records(feed).filter(calendar.holds()), calendar.days)

    order_by = ["delivered_at", "delivery_id"]
    first_deliveries = materialize(
        first_per_key(feeds.deliveries(), ["feed", "snapshot_date"], order_by)
    )
    in_first_run = _is_delivered_before(FIRST_DELIVERY_RUN)
    for deliveries in (
        first_deliveries.filter(in_first_run),
        first_deliveries.filter(~in_first_run),
    ):
        run_in_parallel(spark, partial(export_deliveries, deliveries), FEEDS)
        load_as_delivered(warehouse, exports.path, deliveries)
    return load_reports.get_published_keys(warehouse)


def late_chunk_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Load the inbox before and after late chunks arrive and return the keys that changed."""
    feeds = FeedTables(spark, folder)
    warehouse = _create_temp_warehouse(feeds)
    inbox = feeds.table("inbox_files")
    loads.load_silver(warehouse, feeds)
    loads.load_inbox(
        warehouse, inbox.filter(_is_delivered_before(FIRST_INBOX_RUN)), accept_late=True
    )
    previous_writes = {entity: warehouse.silver(entity).writes() for entity in ENTITIES}
    loads.load_inbox(warehouse, inbox, accept_late=True)
    return load_reports.get_changes_since(warehouse, previous_writes)


def gold_republish(spark: SparkSession, folder: str) -> DataFrame:
    """Republish gold after a rate change and return the aggregate with its previous revenue."""
    feeds = FeedTables(spark, folder)
    warehouse = Warehouse.temporary(spark)
    entities = (FLIGHTS, BOOKINGS)
    group_keys = ["booking_date", "airline"]
    aggregate = warehouse.gold("agg_revenue_daily_airline")
    loads.land(warehouse, _export_batches(feeds, entities))
    loads.load_silver(warehouse, warehouse.bronze, entities=entities)
    loads.run_gold_stage(warehouse, entities, PUBLISH_TIMES[0])
    previous = aggregate.read().select(
        *group_keys, col("revenue_eur").alias("previous_revenue_eur")
    )
    previous = materialize(previous)

    gold.set_rates(warehouse, feeds.table("stored_rates"))
    loads.run_gold_stage(warehouse, entities, PUBLISH_TIMES[1])
    joined = skew_safe_join(aggregate.read(), previous, group_keys)
    return joined.select(*joined.drop(*AUDIT_COLUMNS).columns, *AUDIT_COLUMNS)


def resume_after_stop(
    spark: SparkSession, folder: str, stop: loads.LoadPoint = MID_MONTH_STOP
) -> DataFrame:
    """Stop a replay partway through a day, resume it, and count silver rows by insert date."""
    feeds = FeedTables(spark, folder)
    export_path = _export_batches(feeds)
    warehouse = _create_temp_warehouse(feeds)
    loads.land(warehouse, export_path, last=stop.day)
    loads.load_silver(warehouse, warehouse.bronze, stop_before=stop)
    return load_reports.count_rows_by_insert_day(
        loads.replay(spark, export_path, warehouse.folder)
    )


def rebuilt_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the flight dimension from bronze after a load skipped the first half of the month."""
    warehouse = Warehouse.temporary(spark)
    export_path = _export_batches(FeedTables(spark, folder), [FLIGHTS])
    loads.replay(
        spark, export_path, warehouse.folder, first=MID_MONTH, entities=[FLIGHTS]
    )
    loads.land(warehouse, export_path)
    loads.rebuild(warehouse, [FLIGHTS])
    return warehouse.gold("dim_flight").read()


def backfill_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Load all dimension snapshots, including empty ones, and return each key's lifecycle."""
    warehouse = Warehouse.temporary(spark)
    loads.backfill(warehouse, LoggedFeedTables(spark, folder))
    return load_reports.get_key_lifecycles(warehouse)


def strict_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Load silver up to the first defective batch and return each entity's load progress."""
    warehouse = Warehouse.temporary(spark)
    try:
        loads.load_silver_strictly(warehouse, FeedTables(spark, folder))
    except loads.BadBatchError as error:
        return load_reports.get_load_progress(warehouse, error.point)
    return load_reports.get_load_progress(warehouse)


def stale_snapshot_guard(spark: SparkSession, folder: str) -> DataFrame:
    """Load flight snapshots in arrival order and return the outcome of each delivery."""
    feeds = FeedTables(spark, folder)
    return load_in_arrival_order(
        Warehouse.temporary(spark), feeds, FLIGHTS, feeds.deliveries()
    )


def incremental_gold_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the revenue aggregate with the latest day and return the rows that changed."""
    feeds = FeedTables(spark, folder)
    entities = (FLIGHTS, BOOKINGS)
    previous_day = feeds.latest_day([FLIGHT_FEED, BOOKING_FEED]) - timedelta(days=1)
    warehouse = _create_temp_warehouse(feeds)
    loads.load_silver(warehouse, feeds, last=previous_day, entities=entities)
    gold.publish(warehouse, entities)
    loads.load_silver(warehouse, feeds, entities=entities)
    return refresh.refresh_revenue(warehouse)


def bronze_land(spark: SparkSession, folder: str) -> DataFrame:
    """Land the inbox and return each landed file's size, digest and delivery count."""
    inbox = FeedTables(spark, folder).table("inbox_files")
    bronze = Warehouse.temporary(spark).bronze
    bronze.land_inbox(inbox)
    delivery_counts = inbox.groupBy("file_path").agg(count("*").alias("nb_deliveries"))
    return bronze.manifest().drop("segment").join(delivery_counts, "file_path")


def csv_file_check(spark: SparkSession, folder: str) -> DataFrame:
    """Land the inbox and report each file's missing columns, extra columns and ragged records."""
    bronze = Warehouse.temporary(spark).bronze
    bronze.land_inbox(FeedTables(spark, folder).table("inbox_files"))
    return bronze.check_files()


def csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Read the inbox's booking records as strings, mapping columns by header name."""
    rows = conform.read_raw_rows(_land_inbox(spark, folder, BOOKINGS).bronze, BOOKINGS)
    return rows.select("file_path", "snapshot_date", *BOOKINGS.columns)


def csv_scan_passengers(spark: SparkSession, folder: str) -> DataFrame:
    """Read the inbox's English and French passenger files into a single typed schema."""
    rows = conform.read_raw_rows(
        _land_inbox(spark, folder, PASSENGERS).bronze, PASSENGERS
    )
    return conform.cast_to_schema(rows, PASSENGERS).select(
        "file_path", "snapshot_date", *PASSENGERS.columns
    )


def conform_passengers(spark: SparkSession, folder: str) -> DataFrame:
    """Conform all rows of both passenger feeds to one typed schema and quarantine invalid dates."""
    feeds = FeedTables(spark, folder)
    defects = quarantine.find_record_defects(feeds, PASSENGERS)
    quarantine.quarantine_defects(Warehouse.temporary(spark), PASSENGERS, defects)
    return conform.cast_to_schema(
        conform.read_raw_rows(feeds, PASSENGERS), PASSENGERS
    ).drop("file_path")


def typed_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write all raw rows with their silver types and return counts of each unparseable value."""
    feeds = FeedTables(spark, folder)
    warehouse = Warehouse.temporary(spark)

    def write_typed_rows(entity: Entity) -> DataFrame:
        rows = conform.cast_to_schema(
            conform.read_raw_rows(feeds, entity), entity
        ).drop("file_path")
        publish(rows, f"{warehouse.folder}/typed/{entity.name}")
        quarantine.quarantine_defects(
            warehouse, entity, quarantine.find_record_defects(feeds, entity)
        )
        return warehouse.quarantine(entity).read()

    return (
        union_all(
            run_in_parallel(spark, write_typed_rows, (FLIGHTS, PASSENGERS, BOOKINGS))
        )
        .filter(col("reason") == "unreadable_value")
        .groupBy("feed", "snapshot_date", "column_name", "raw_value")
        .agg(count("*").alias("nb_rows"))
    )


def silver_airports(spark: SparkSession, folder: str) -> DataFrame:
    """Return one current row per airport ever seen, with soft deletes and audit timestamps."""
    return _load_silver_table(spark, folder, AIRPORTS)


def silver_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Return one typed current row per flight ever seen, with soft deletes and audit timestamps."""
    return _load_silver_table(spark, folder, FLIGHTS)


def silver_passengers(spark: SparkSession, folder: str) -> DataFrame:
    """Return one current row per passenger, soft-deleted only when both systems drop the id."""
    return _load_silver_table(spark, folder, PASSENGERS)


def silver_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Return one typed row per booking, keeping the first version received."""
    return _load_silver_table(spark, folder, BOOKINGS)


def dim_currency(spark: SparkSession, folder: str) -> DataFrame:
    """Seed the default rates and return the stored euro exchange rates."""
    warehouse = _create_temp_warehouse(FeedTables(spark, folder))
    gold.seed_rates(warehouse)
    return warehouse.gold("dim_currency").read()


def dim_airport(spark: SparkSession, folder: str) -> DataFrame:
    """Build the airport dimension from CSV files, including closed airports."""
    return _publish_gold_table(spark, folder, AIRPORTS)


def dim_flight(spark: SparkSession, folder: str) -> DataFrame:
    """Build the flight dimension from CSV files, with durations and overnight flags."""
    return _publish_gold_table(spark, folder, FLIGHTS)


def dim_passenger(spark: SparkSession, folder: str) -> DataFrame:
    """Build the passenger dimension from CSV files, with ages and age brackets."""
    return _publish_gold_table(spark, folder, PASSENGERS)


def fact_booking(spark: SparkSession, folder: str) -> DataFrame:
    """Build the booking fact table from CSV files, with amounts converted to euros."""
    return _publish_gold_table(spark, folder, BOOKINGS)


def agg_revenue_daily_airline(spark: SparkSession, folder: str) -> DataFrame:
    """Return the published booking count, euro revenue and average fare per date and airline."""
    return StarSchema(spark, folder).stored_aggregate()


def _is_delivered_before(cutoff: datetime) -> Column:
    return expr(f"delivered_at < TIMESTAMP_NTZ '{cutoff}'")


def _create_temp_warehouse(feeds: FeedTables) -> Warehouse:
    """Create a temporary warehouse containing only the stored exchange rates."""
    warehouse = Warehouse.temporary(feeds.spark)
    warehouse.gold("dim_currency").replace(feeds.table("stored_rates"))
    return warehouse


def _export_batches(
    feeds: FeedTables, entities: Sequence[Entity] = ENTITIES, day: date | None = None
) -> str:
    """Write the batches for `day` (default: all) to a new export folder and return its path."""
    exports = ExportFolder(feeds.spark, create_scratch_folder(feeds.spark, "exports"))
    date_filter = col("snapshot_date") == day if day else lit(True)
    run_in_parallel(
        feeds.spark,
        lambda feed: exports.write(feed, feeds.records(feed).filter(date_filter)),
        [feed for entity in entities for feed in entity.feeds],
    )
    return exports.path


def _land_inbox(spark: SparkSession, folder: str, entity: Entity) -> Warehouse:
    """Return a new warehouse with an entity's inbox files landed and their defects quarantined."""
    warehouse = Warehouse.temporary(spark)
    bronze = warehouse.bronze
    bronze.land_inbox(FeedTables(spark, folder).table("inbox_files"), entity.feeds)
    defects = quarantine.find_record_defects(bronze, entity).unionByName(
        quarantine.find_file_defects(bronze, entity), allowMissingColumns=True
    )
    quarantine.quarantine_defects(warehouse, entity, defects)
    return warehouse


def _load_silver_table(spark: SparkSession, folder: str, entity: Entity) -> DataFrame:
    warehouse = Warehouse.temporary(spark)
    loads.load_silver(warehouse, FeedTables(spark, folder), entities=[entity])
    return warehouse.silver(entity).read()


def _publish_gold_table(spark: SparkSession, folder: str, entity: Entity) -> DataFrame:
    feeds = FeedTables(spark, folder)
    warehouse = (
        _create_temp_warehouse(feeds)
        if entity is BOOKINGS
        else Warehouse.temporary(spark)
    )
    loads.replay(
        spark, _export_batches(feeds, [entity]), warehouse.folder, entities=[entity]
    )
    return warehouse.gold(gold.GOLD_NAMES[entity]).read()
