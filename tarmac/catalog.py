"""Registry of jobs that can be run by name."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from tarmac.identity import names, persons
from tarmac.model import GOLD_COLUMNS
from tarmac.models import (
    demand,
    fares,
    propensity,
    recommendations,
    segments,
    withdrawals,
)
from tarmac.network import journeys, timetable, traffic
from tarmac.plans.warehouse import Warehouse
from tarmac.quality import bookings, feeds, integrity, outliers
from tarmac.reports import airlines, estimates, export, passengers, sales

Query = Callable[[SparkSession, str], DataFrame]

# Jobs that run on a warehouse. Arguments are injected by parameter name: either a gold table name
# or `source` for the bronze layer.
REPORTS = {
    "revenue_by_month_currency": sales.revenue_by_month_currency,
    "top_airlines_by_revenue": sales.top_airlines_by_revenue,
    "seat_class_share": sales.seat_class_share,
    "bookings_by_weekday": sales.bookings_by_weekday,
    "top_departure_airports": sales.top_departure_airports,
    "daily_booking_trend": sales.daily_booking_trend,
    "revenue_currency_rollup": sales.revenue_currency_rollup,
    "avg_duration_by_airline": sales.avg_duration_by_airline,
    "revenue_by_age_bracket": sales.revenue_by_age_bracket,
    "top_routes_per_airline": airlines.top_routes_per_airline,
    "rolling_airline_revenue": airlines.rolling_airline_revenue,
    "booking_curve": airlines.booking_curve,
    "bookings_on_inactive_flights": airlines.bookings_on_inactive_flights,
    "revenue_cube": airlines.revenue_cube,
    "passenger_value": passengers.passenger_value,
    "age_at_booking_revenue": passengers.age_at_booking_revenue,
    "signup_cohort_activity": passengers.signup_cohort_activity,
    "booking_star_export": export.wide_bookings,
    "approx_distinct_passengers": estimates.distinct_passengers,
    "approx_fare_quantiles": estimates.fare_quantiles,
    "feed_profile": feeds.profile,
    "defect_rates": feeds.defect_rates,
    "orphan_references": integrity.orphans,
    "rate_coverage": integrity.rate_coverage,
    "late_bookings": bookings.arrival_delays,
    "fare_outliers": outliers.fare_outliers,
    "flight_connections": timetable.flight_connections,
    "overlapping_bookings": timetable.overlapping_bookings,
    "fewest_legs": journeys.fewest_legs,
    "earliest_arrival": journeys.earliest_arrival,
    "airport_rank": traffic.airport_rank,
    "similar_passengers": names.similar_passengers,
    "passenger_identity_clusters": persons.identity_clusters,
}

# Same as REPORTS, with an extra `folder` parameter for saving the model and its holdout metrics.
MODELS = {
    "fare_model": fares.price_bookings,
    "premium_cabin_propensity": propensity.premium_propensity,
    "flight_withdrawal_risk": withdrawals.withdrawal_risk,
    "demand_forecast": demand.forecast_demand,
    "passenger_segments": segments.segment_passengers,
    "destination_recommendations": recommendations.recommend_destinations,
}

# Every public function in these modules takes a SparkSession and a folder of feed tables.
QUERY_MODULES = (
    "plans.queries",
    "reports.queries",
    "quality.queries",
    "history.queries",
    "streaming.queries",
    "network.queries",
    "identity.queries",
    "models.queries",
    "extracts.bookings",
    "extracts.dry_runs",
    "extracts.flights",
    "extracts.passengers",
)


def run_warehouse_job(
    warehouse: Warehouse, job: Callable[..., DataFrame], **kwargs: object
) -> DataFrame:
    """Run a job from `REPORTS` or `MODELS` on the warehouse's current tables."""
    for name in inspect.signature(job).parameters:
        if name in GOLD_COLUMNS:
            kwargs[name] = warehouse.gold(name).read()
        elif name == "source":
            kwargs[name] = warehouse.bronze
    return job(**kwargs)


def get_all_queries() -> dict[str, Query]:
    """Return all jobs that run on a folder of feed tables, keyed by name."""
    modules = [import_module(f"tarmac.{name}") for name in QUERY_MODULES]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
