"""Loads files in arrival order, without letting stale files overwrite newer data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, hour, struct, to_date, unix_date, when

from tarmac.model import Entity
from tarmac.operators import periods, running
from tarmac.operators.calendar import Calendar
from tarmac.operators.keys import skew_safe_join
from tarmac.plans import conform, ledger, loads, silver
from tarmac.plans.warehouse import Warehouse
from tarmac.sources.feed_source import FeedSource
from tarmac.sources.scratch import materialize
from tarmac.sources.tables import publish


def load_as_delivered(
    warehouse: Warehouse, source_folder: str, deliveries: DataFrame
) -> DataFrame:
    """Load export files through gold as if each delivery triggered a run, and return file statuses.

    `deliveries` logs each file's `feed`, `snapshot_date`, `delivered_at` and `delivery_id`. Only a
    file's first delivery is used, and its timestamp is the run time. All files load in one pass.
    """
    first_delivery = F.min(struct("delivered_at", "delivery_id")).alias("first")
    files = (
        deliveries.dropna(subset=["delivered_at"])
        .groupBy("feed", "snapshot_date")
        .agg(first_delivery)
    )
    arrival_times = {
        (feed, day): delivery.delivered_at
        for feed, day, delivery in files.orderBy("first").collect()
    }
    loads.land(warehouse, source_folder)
    loads.load_silver(warehouse, warehouse.bronze, run_ts=arrival_times)
    loads.run_gold_stage(warehouse, run_ts=max(arrival_times.values(), default=None))
    return publish(
        ledger.file_statuses(warehouse), f"{warehouse.folder}/control/file_statuses"
    )


def classify_deliveries(deliveries: DataFrame) -> DataFrame:
    """Add each delivery's `outcome` and `newest_date`, the feed's high-water mark after it.

    A delivery is `applied` if its snapshot date advances the high-water mark, `repeated` if it
    equals the mark, and otherwise `refused`.
    """
    order_cols = ["delivered_at", "delivery_id"]
    # The running minimum of this key identifies the first delivery of the latest snapshot date.
    sort_key = struct(
        (-unix_date("snapshot_date")).alias("age"), *order_cols, "snapshot_date"
    )
    running_min_df = running.add_running_aggregates(
        deliveries.withColumn("claim", sort_key),
        ["feed"],
        struct(to_date("delivered_at"), hour("delivered_at")),
        order_cols,
        {"leader": running.running_min("claim")},
    )
    outcome = (
        when(col("leader.delivery_id") == col("delivery_id"), "applied")
        .when(col("leader.snapshot_date") == col("snapshot_date"), "repeated")
        .otherwise("refused")
    )
    return running_min_df.select(
        *deliveries.columns,
        outcome.alias("outcome"),
        col("leader.snapshot_date").alias("newest_date"),
    )


def load_in_arrival_order(
    warehouse: Warehouse, source: FeedSource, entity: Entity, deliveries: DataFrame
) -> DataFrame:
    """Replay the arrival log of a single-feed entity into its empty silver table.

    Rejected deliveries are recorded and skipped. Returns each delivery with its outcome and the
    table's resulting `nb_rows` and `nb_active`.
    """
    (feed,) = entity.feeds
    classified_df = materialize(
        classify_deliveries(deliveries.filter(col("feed") == feed.name))
    )
    calendar = Calendar.of(classified_df.filter(col("outcome") == "applied"))

    rejected_df = classified_df.filter(col("outcome") == "refused")
    publish(rejected_df, f"{warehouse.folder}/control/refused_deliveries/{feed.name}")
    silver.apply_batches(warehouse, source, entity, calendar)

    snapshots = conform.read_keyed_rows(source, entity, calendar)
    row_counts = periods.compute_key_churn(snapshots, entity.key, calendar).select(
        col("snapshot_date").alias("newest_date"),
        col("nb_seen").alias("nb_rows"),
        col("nb_held").alias("nb_active"),
    )
    return skew_safe_join(classified_df, row_counts, ["newest_date"]).select(
        "delivery_id", "snapshot_date", "outcome", "nb_rows", "nb_active"
    )
