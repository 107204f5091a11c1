"""The airline data model: five daily feeds, four entities and the gold tables built from them."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column

from tarmac.functions.parsing import (
    parse_amount,
    parse_clock,
    parse_day_first_date,
    parse_iso_date,
)

# Batch date assigned to the initial load, whose files are undated.
INITIAL_DATE = date(2025, 8, 31)
# Default reporting period.
MONTH_START = date(2025, 9, 1)
MID_MONTH = date(2025, 9, 15)
MONTH_END = date(2025, 9, 30)

ROUTE = ("origin_airport_id", "destination_airport_id")
PREMIUM_CABINS = ("Business", "First")
ONLINE_CHANNELS = ("Web", "Mobile")

AUDIT_COLUMNS = {
    "insert_timestamp": "timestamp_ntz",
    "update_timestamp": "timestamp_ntz",
}
LIFECYCLE_COLUMNS = {"is_active": "boolean", "deleted_date": "date", **AUDIT_COLUMNS}


@dataclass(frozen=True, eq=False)
class Feed:
    """A daily CSV export.

    `columns` lists the header names, key first and in the same order as the entity's columns.
    `parsers` convert columns that are not plain text, and `recodes` replace values by exact match.
    """

    name: str
    columns: tuple[str, ...]
    parsers: Mapping[str, Callable[[Column], Column]] = field(default_factory=dict)
    recodes: Mapping[str, Mapping[str, str]] = field(default_factory=dict)
    source_system: str | None = None

    @property
    def key(self) -> str:
        return self.columns[0]


@dataclass(frozen=True, eq=False)
class Entity:
    """A business entity and its source feeds, in order of precedence.

    For snapshot entities, each batch contains every active key, so a missing key is a delete.
    Other entities are append-only: each batch contains only new, immutable rows.
    """

    name: str
    feeds: tuple[Feed, ...]
    exported: Mapping[str, str]
    is_snapshot: bool = True

    @property
    def key(self) -> str:
        return next(iter(self.exported))

    @property
    def columns(self) -> dict[str, str]:
        """Column names and types for the key and all attributes."""
        source_column = {"source_system": "string"} if len(self.feeds) > 1 else {}
        return {**self.exported, **source_column}

    @property
    def attributes(self) -> list[str]:
        return list(self.columns)[1:]

    @property
    def silver_columns(self) -> dict[str, str]:
        return self.columns | (LIFECYCLE_COLUMNS if self.is_snapshot else AUDIT_COLUMNS)


_AIRPORT_COLUMNS = {
    "airport_id": "string",
    "iata_code": "string",
    "airport_name": "string",
    "city": "string",
    "country": "string",
}
# Spark has no time-of-day type by default, so times are stored as HH:mm:ss strings.
_FLIGHT_COLUMNS = {
    "flight_id": "string",
    "flight_number": "string",
    "airline": "string",
    "origin_airport_id": "string",
    "destination_airport_id": "string",
    "flight_date": "date",
    "departure_time": "string",
    "arrival_time": "string",
    "aircraft_type": "string",
}
_PASSENGER_COLUMNS = {
    "passenger_id": "string",
    "first_name": "string",
    "last_name": "string",
    "gender": "string",
    "nationality": "string",
    "email": "string",
    "birth_date": "date",
    "signup_date": "date",
}
_BOOKING_COLUMNS = {
    "booking_id": "string",
    "passenger_id": "string",
    "flight_id": "string",
    "airport_id": "string",
    "seat_class": "string",
    "amount": "double",
    "currency": "string",
    "booking_date": "date",
    "booking_channel": "string",
}

AIRPORT_FEED = Feed("airports", tuple(_AIRPORT_COLUMNS))
FLIGHT_FEED = Feed(
    "flights",
    tuple(_FLIGHT_COLUMNS),
    parsers={
        "flight_date": parse_iso_date,
        "departure_time": parse_clock,
        "arrival_time": parse_clock,
    },
)
ENGLISH_PASSENGER_FEED = Feed(
    "passengers_en",
    tuple(_PASSENGER_COLUMNS),
    parsers={"birth_date": parse_iso_date, "signup_date": parse_iso_date},
    source_system="EN",
)
# Header names and gender labels as the French system exports them.
FRENCH_PASSENGER_FEED = Feed(
    "passengers_fr",
    (
        "id_passager",
        "prenom",
        "nom",
        "genre",
        "nationalite",
        "email",
        "date_naissance",
        "date_inscription",
    ),
    parsers={
        "date_naissance": parse_day_first_date,
        "date_inscription": parse_day_first_date,
    },
    recodes={"genre": {"Homme": "Male", "Femme": "Female"}},
    source_system="FR",
)
BOOKING_FEED = Feed(
    "bookings",
    tuple(_BOOKING_COLUMNS),
    parsers={"amount": parse_amount, "booking_date": parse_iso_date},
)

AIRPORTS = Entity("airports", (AIRPORT_FEED,), _AIRPORT_COLUMNS)
FLIGHTS = Entity("flights", (FLIGHT_FEED,), _FLIGHT_COLUMNS)
PASSENGERS = Entity(
    "passengers", (ENGLISH_PASSENGER_FEED, FRENCH_PASSENGER_FEED), _PASSENGER_COLUMNS
)
BOOKINGS = Entity("bookings", (BOOKING_FEED,), _BOOKING_COLUMNS, is_snapshot=False)

DIMENSIONS = (AIRPORTS, FLIGHTS, PASSENGERS)
# Logical load order for batches with the same date.
ENTITIES = (*DIMENSIONS, BOOKINGS)
FEEDS = tuple(feed for entity in ENTITIES for feed in entity.feeds)

GOLD_COLUMNS = {
    "dim_currency": {"currency": "string", "rate_to_eur": "double"},
    "dim_airport": AIRPORTS.silver_columns,
    "dim_flight": {
        **FLIGHTS.silver_columns,
        "flight_duration_min": "bigint",
        "is_overnight": "boolean",
    },
    "dim_passenger": {
        **PASSENGERS.silver_columns,
        "age": "int",
        "age_bracket": "string",
    },
    "fact_booking": {
        "booking_id": "string",
        "booking_date": "date",
        "passenger_id": "string",
        "flight_id": "string",
        "airport_id": "string",
        "currency": "string",
        "seat_class": "string",
        "booking_channel": "string",
        "amount": "double",
        "amount_eur": "double",
        **AUDIT_COLUMNS,
    },
    "agg_revenue_daily_airline": {
        "booking_date": "date",
        "airline": "string",
        "nb_bookings": "bigint",
        "revenue_eur": "double",
        "avg_amount_eur": "double",
        **AUDIT_COLUMNS,
    },
}
