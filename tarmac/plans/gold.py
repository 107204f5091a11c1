"""The gold layer: a star schema around the booking fact, and daily revenue per airline."""

from collections.abc import Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, expr, lit

from tarmac.functions import dates, money
from tarmac.model import (
    AIRPORTS,
    AUDIT_COLUMNS,
    BOOKINGS,
    ENTITIES,
    FLIGHTS,
    MONTH_END,
    PASSENGERS,
    Entity,
)
from tarmac.operators.keys import insert_if_absent, skew_safe_join, union_all
from tarmac.plans.warehouse import Warehouse
from tarmac.session import run_in_parallel
from tarmac.sources.literals import create_literal_df

# Fallback exchange rates (EUR per unit) for currencies with no stored rate.
DEFAULT_RATES = {"EUR": 1.0, "USD": 0.92, "GBP": 1.16}

# Ages are computed as of a fixed date, so that a rebuild does not move passengers between brackets.
AGE_DATE = MONTH_END

GOLD_NAMES = {
    AIRPORTS: "dim_airport",
    FLIGHTS: "dim_flight",
    PASSENGERS: "dim_passenger",
    BOOKINGS: "fact_booking",
}


def dim_currency(
    stored_rates: DataFrame, defaults: Mapping[str, float] = DEFAULT_RATES
) -> DataFrame:
    """Return the stored exchange rates, plus defaults for any missing currencies."""
    defaults_df = create_literal_df(
        stored_rates.sparkSession, ["currency", "rate_to_eur"], defaults.items()
    )
    return insert_if_absent(stored_rates, defaults_df, ["currency"])


def dim_flight(silver_flights: DataFrame) -> DataFrame:
    """Add duration and an overnight flag. An arrival time before departure means the next day."""
    departure = col("departure_time")
    arrival = col("arrival_time")
    return silver_flights.withColumns(
        {
            "flight_duration_min": dates.duration_minutes(departure, arrival),
            "is_overnight": dates.is_overnight(departure, arrival),
        }
    )


def dim_passenger(silver_passengers: DataFrame, age_date: date = AGE_DATE) -> DataFrame:
    """Add each passenger's age and age bracket. A null birth date maps to the oldest bracket."""
    with_age_df = silver_passengers.withColumn(
        "age", dates.completed_years("birth_date", lit(age_date))
    )
    return with_age_df.withColumn("age_bracket", dates.age_bracket(col("age")))


def dimension(entity: Entity, silver_df: DataFrame) -> DataFrame:
    """Build a snapshot entity's dimension. Inactive rows are kept so old bookings still join."""
    enrich = {FLIGHTS: dim_flight, PASSENGERS: dim_passenger}.get(entity)
    return enrich(silver_df) if enrich else silver_df


def fact_booking(silver_bookings: DataFrame, rates: DataFrame) -> DataFrame:
    """Add `amount_eur` to every booking. It is null if there is no amount or no usable rate."""
    return (
        skew_safe_join(silver_bookings, rates, ["currency"])
        .withColumn("amount_eur", money.convert(col("amount"), col("rate_to_eur")))
        .drop("rate_to_eur")
    )


def join_flights(
    bookings: DataFrame, flights: DataFrame, *columns: str, how: str = "left"
) -> DataFrame:
    """Enrich bookings with flight `columns`. An inner join drops bookings with no matching flight."""
    return skew_safe_join(
        bookings, flights.select("flight_id", *columns), ["flight_id"], how
    )


def aggregate_revenue_totals(facts: DataFrame, flights: DataFrame) -> DataFrame:
    """Compute the additive `nb_bookings`, `nb_priced` and `cents` per booking date and airline."""
    return (
        join_flights(facts, flights, "airline")
        .groupBy("booking_date", "airline")
        .agg(*money.additive_totals())
    )


def daily_airline_revenue(facts: DataFrame, flights: DataFrame) -> DataFrame:
    """Compute the booking count, revenue and average fare per booking date and airline.

    Each booking is attributed to its flight's latest airline, or to null if that is unknown.
    """
    totals = aggregate_revenue_totals(facts, flights)
    return totals.select("booking_date", "airline", *money.revenue_metrics())


def add_audit_columns(
    df: DataFrame, run_ts: datetime | None, *inputs: DataFrame
) -> DataFrame:
    """Add audit columns set to `run_ts`, defaulting to the latest `update_timestamp` in `inputs`."""
    if run_ts:
        run_time = expr(f"TIMESTAMP_NTZ '{run_ts}'")
    else:
        update_times = union_all(
            input_df.select("update_timestamp") for input_df in inputs
        )
        run_time = update_times.agg(F.max("update_timestamp")).scalar()
    return df.withColumns(dict.fromkeys(AUDIT_COLUMNS, run_time))


def seed_rates(warehouse: Warehouse) -> None:
    """Create the exchange rate table if needed, and insert any missing default rates."""
    table = warehouse.gold("dim_currency")
    table.replace(dim_currency(table.read()))


def set_rates(warehouse: Warehouse, rates: DataFrame) -> None:
    """Upsert exchange rates by currency, including nulls. They take effect on the next publish."""
    table = warehouse.gold("dim_currency")
    table.replace(
        insert_if_absent(rates.select(*table.columns), table.read(), ["currency"])
    )


def publish_entity(warehouse: Warehouse, entity: Entity) -> None:
    """Overwrite an entity's gold table from silver, recording the silver write number it reflects."""
    silver_table = warehouse.silver(entity)
    writes = silver_table.writes()
    if entity.is_snapshot:
        gold_df = dimension(entity, silver_table.read(writes))
    else:
        seed_rates(warehouse)
        gold_df = fact_booking(
            silver_table.read(writes), warehouse.gold("dim_currency").read()
        )
    warehouse.gold(GOLD_NAMES[entity]).replace(
        gold_df, writes[-1].number if writes else None
    )


def publish_aggregate(warehouse: Warehouse, run_ts: datetime | None = None) -> None:
    """Overwrite the revenue aggregate from the stored fact and flight tables."""
    facts = warehouse.gold("fact_booking").read()
    flights = warehouse.gold("dim_flight").read()
    revenue = add_audit_columns(
        daily_airline_revenue(facts, flights), run_ts, facts, flights
    )
    sorted_df = revenue.orderBy(
        asc_nulls_last("booking_date"), asc_nulls_last("airline")
    )
    warehouse.gold("agg_revenue_daily_airline").replace(sorted_df)


def publish(
    warehouse: Warehouse,
    entities: Sequence[Entity] = ENTITIES,
    run_ts: datetime | None = None,
) -> None:
    """Overwrite the gold tables of `entities`, then the aggregate if it depends on any of them."""
    run_in_parallel(
        warehouse.spark, lambda entity: publish_entity(warehouse, entity), entities
    )
    has_facts = warehouse.gold("fact_booking").writes()
    if has_facts and (BOOKINGS in entities or FLIGHTS in entities):
        publish_aggregate(warehouse, run_ts)
