"""SCD Type 2 history: every version of a dimension row with its validity period.

A version is a maximal run of consecutive snapshots in which a key has the same typed attributes.
Formatting-only changes do not create a version. A key missing from a snapshot closes its version,
even if it later reappears unchanged.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, greatest, lit, max_by, when

from tarmac.model import Entity
from tarmac.operators import periods
from tarmac.operators.calendar import Calendar
from tarmac.operators.keys import skew_safe_join
from tarmac.plans import conform
from tarmac.plans.warehouse import Warehouse
from tarmac.sources.feed_source import FeedSource
from tarmac.sources.scratch import materialize
from tarmac.sources.tables import Table

VERSION_COLUMNS = {
    "version": "int",
    "valid_from": "date",
    "valid_to": "date",
    "is_current": "boolean",
}


def build_scd2_history(
    source: FeedSource,
    entity: Entity,
    calendar: Calendar,
    existing_history: DataFrame | None = None,
) -> DataFrame:
    """Build versions from the snapshots in `calendar`, extending `existing_history` if given."""
    snapshots = conform.read_keyed_rows(source, entity, calendar)
    partial_periods = periods.build_partial_periods(
        snapshots, entity.key, conform.text_attributes(entity), calendar
    )
    partial_periods = conform.cast_to_schema(partial_periods, entity)
    if existing_history is not None:
        partial_periods = periods.append_periods(
            existing_history, partial_periods, calendar
        )
    history = periods.merge_adjacent_periods(
        partial_periods, entity.key, entity.attributes
    )
    return history.withColumn("is_current", col("valid_to").isNull())


def get_history_table(warehouse: Warehouse, entity: Entity) -> Table:
    """Return an entity's history table, whose high-water mark is the last merged snapshot date."""
    path = f"{warehouse.folder}/history/{entity.name}"
    return Table(warehouse.spark, path, entity.columns | VERSION_COLUMNS)


def merge_history(
    table: Table, source: FeedSource, entity: Entity, calendar: Calendar
) -> None:
    """Merge the snapshots in `calendar` that are newer than the history table's high-water mark."""
    if new_days := calendar.after(table.marked_day()):
        table.replace(
            build_scd2_history(source, entity, new_days, table.read()), new_days.last
        )


def as_of(history: DataFrame, as_of_date: date) -> DataFrame:
    """Return the dimension rows that were valid on `as_of_date`."""
    return history.filter(periods.valid_on(lit(as_of_date))).drop(
        "valid_to", "is_current"
    )


def aircraft_at_booking(
    bookings: DataFrame, history: DataFrame, calendar: Calendar
) -> DataFrame:
    """Join each booking to its flight version as of the booking date and flag aircraft changes.

    Bookings that predate the first snapshot of `calendar` use that snapshot's version.
    """
    latest_aircraft = max_by("aircraft_type", "version").over(
        Window.partitionBy("flight_id")
    )
    schedule_columns = ["version", "aircraft_type", "flight_date", "departure_time"]
    flight_versions = history.select(
        "flight_id",
        "valid_from",
        "valid_to",
        *schedule_columns,
        (~col("aircraft_type").eqNullSafe(latest_aircraft)).alias("aircraft_changed"),
    )
    booking_date = col("booking_date")
    as_of_date = when(
        booking_date.isNotNull(), greatest(booking_date, calendar.day_at(0))
    )
    in_period = periods.valid_on(as_of_date)
    return skew_safe_join(
        bookings, materialize(flight_versions), ["flight_id"], where=in_period
    ).select(
        "booking_id", "flight_id", "booking_date", *schedule_columns, "aircraft_changed"
    )
