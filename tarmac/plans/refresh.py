"""Incrementally refreshes the booking-related gold tables.

New bookings are appended to the fact table. The revenue aggregate is updated only for booking
dates that have a new booking or a booking on a flight whose airline changed. These dates are
recomputed rather than incremented, so a repeated or interrupted refresh never double counts.
The fact table is sorted by booking date, so the Parquet pages of all other dates are skipped.
After an exchange rate change, use `gold.publish` instead.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, inline, isnull, struct, when

from tarmac.model import BOOKINGS, FLIGHTS
from tarmac.operators.calendar import Calendar
from tarmac.operators.keys import skew_safe_join
from tarmac.plans import gold
from tarmac.plans.warehouse import Warehouse
from tarmac.sources.scratch import materialize
from tarmac.sources.tables import Table

_GROUP_KEYS = ["booking_date", "airline"]
_METRIC_COLUMNS = ["nb_bookings", "revenue_eur", "avg_amount_eur"]


def refresh_revenue(warehouse: Warehouse, run_ts: datetime | None = None) -> DataFrame:
    """Propagate new silver data to the fact, flight and revenue tables.

    Returns the aggregate rows that were `inserted`, `updated` or `deleted`, with their new metrics.
    """
    facts = warehouse.gold("fact_booking")
    aggregate = warehouse.gold("agg_revenue_daily_airline")
    bookings = warehouse.silver(BOOKINGS)
    flights = warehouse.silver(FLIGHTS).read()

    pending_writes = bookings.writes_missing_from(facts)
    if any(write.mode != "append" for write in pending_writes):
        raise RuntimeError(
            "the silver bookings were rebuilt, so gold must be published in full"
        )
    rates = gold.dim_currency(warehouse.gold("dim_currency").read())
    new_facts = gold.fact_booking(bookings.read(pending_writes), rates)

    reassigned = _find_reassigned_flights(warehouse.gold("dim_flight").read(), flights)
    restated_dates = skew_safe_join(
        _update_booking_date_index(warehouse), reassigned, ["flight_id"], "left_semi"
    )
    affected_dates = new_facts.select("booking_date").union(
        restated_dates.select(inline("days"))
    )
    is_affected = _build_booking_date_filter(affected_dates)

    affected_facts = facts.read().filter(is_affected).unionByName(new_facts)
    recomputed = materialize(gold.daily_airline_revenue(affected_facts, flights))
    changes = materialize(
        _diff_aggregates(aggregate.read().filter(is_affected), recomputed)
    )

    # Write the aggregate before the fact and flight tables so that a retry finds the same dates.
    if not changes.isEmpty():
        is_changed = _build_booking_date_filter(changes)
        unchanged = aggregate.read().filter(~is_changed.eqNullSafe(True))
        updated = gold.add_audit_columns(
            recomputed.filter(is_changed), run_ts, new_facts, flights
        )
        aggregate.replace(unchanged.unionByName(updated))
    if pending_writes:
        facts.append(new_facts, pending_writes[-1].number)
    gold.publish_entity(warehouse, FLIGHTS)
    return changes


def _update_booking_date_index(warehouse: Warehouse) -> DataFrame:
    """Update and return the index of booking dates per flight, reading only new bookings."""
    columns = {"flight_id": "string", "days": "array<struct<booking_date date>>"}
    index = Table(warehouse.spark, f"{warehouse.folder}/control/booked_days", columns)
    bookings = warehouse.silver(BOOKINGS)
    if writes := bookings.writes_missing_from(index):
        days = collect_set(struct("booking_date")).alias("days")
        index.append(
            bookings.read(writes).groupBy("flight_id").agg(days), writes[-1].number
        )
    return index.read()


def _find_reassigned_flights(published: DataFrame, current: DataFrame) -> DataFrame:
    """Return flights whose airline changed. An unpublished flight's previous airline is null."""
    previous = published.select("flight_id", col("airline").alias("published_airline"))
    return (
        current.join(previous, "flight_id", "left")
        .filter(~col("airline").eqNullSafe(col("published_airline")))
        .select("flight_id")
    )


def _build_booking_date_filter(df: DataFrame) -> Column:
    """Build a filter on the booking dates in `df`, as literals for Parquet predicate pushdown."""
    days = [day for (day,) in df.select("booking_date").distinct().collect()]
    date_filter = Calendar(filter(None, days)).holds("booking_date")
    return date_filter | isnull("booking_date") if None in days else date_filter


def _diff_aggregates(old: DataFrame, new: DataFrame) -> DataFrame:
    def to_structs(df: DataFrame, side: str) -> DataFrame:
        return df.select(
            struct(*_GROUP_KEYS).alias("group"), struct(*_METRIC_COLUMNS).alias(side)
        )

    change_type = (
        when(col("old").isNull(), "inserted")
        .when(col("new").isNull(), "deleted")
        .otherwise("updated")
    )
    return (
        to_structs(old, "old")
        .join(to_structs(new, "new"), "group", "full")
        .filter(~col("old").eqNullSafe(col("new")))
        .select("group.*", change_type.alias("change_type"), "new.*")
    )
