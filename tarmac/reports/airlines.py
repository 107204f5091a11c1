"""Airline revenue and booking reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_get,
    bit_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    dense_rank,
    desc,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    trunc,
    try_divide,
    unix_date,
    when,
    xxhash64,
)

from tarmac.functions import dates, money
from tarmac.model import ROUTE
from tarmac.plans.gold import join_flights
from tarmac.session import estimate_task_count
from tarmac.sources.scratch import materialize

_CUBE_DIMENSIONS = ["month", "airline", "seat_class", "booking_channel"]
# Target number of (passenger, cube cell) rows per task, before expansion to all grouping sets.
CUBE_ROWS_PER_TASK = 200_000


def top_routes_per_airline(
    fact_booking: DataFrame, dim_flight: DataFrame, top: int = 3
) -> DataFrame:
    """Return each airline's top routes by euro revenue, with their share of its revenue."""
    flights = dim_flight.select("flight_id", "airline", *ROUTE).dropna()
    route_totals = materialize(
        fact_booking.filter(col("amount_eur").isNotNull())
        .groupBy("flight_id")
        .agg(*money.additive_totals())
        .join(flights, "flight_id")
        .groupBy("airline", *ROUTE)
        .agg(*money.rollup_totals())
    )
    rank_window = Window.partitionBy("airline").orderBy(desc("cents"), *ROUTE)
    airline_totals = route_totals.groupBy("airline").agg(
        F.sum("cents").alias("airline_cents")
    )
    return (
        route_totals.withColumn("route_rank", row_number().over(rank_window))
        .filter(col("route_rank") <= top)
        .join(airline_totals, "airline")
        .select(
            "airline",
            "route_rank",
            *ROUTE,
            "nb_bookings",
            money.to_euros(col("cents")).alias("revenue_eur"),
            try_divide("cents", "airline_cents").alias("revenue_share"),
        )
    )


def rolling_airline_revenue(agg_revenue_daily_airline: DataFrame) -> DataFrame:
    """Return daily revenue with seven-day and month-to-date totals and week-over-week change.

    The windows contain one row per day and span calendar days, including days without bookings.
    """
    daily_revenue = agg_revenue_daily_airline.filter(
        col("booking_date").isNotNull()
    ).withColumns(
        {
            "cents": coalesce(money.to_cents("revenue_eur"), lit(0)),
            "day": unix_date("booking_date"),
        }
    )
    daily_window = Window.partitionBy("airline").orderBy("day")
    mtd_window = Window.partitionBy("airline", trunc("booking_date", "month")).orderBy(
        "day"
    )
    total_cents = F.sum("cents")
    cents_7d_ago = total_cents.over(daily_window.rangeBetween(-7, -7))
    return daily_revenue.select(
        "airline",
        "booking_date",
        money.to_euros(col("cents")).alias("revenue_eur"),
        money.to_euros(total_cents.over(daily_window.rangeBetween(-6, 0))).alias(
            "revenue_7d_eur"
        ),
        money.to_euros(total_cents.over(mtd_window)).alias("revenue_mtd_eur"),
        when(cents_7d_ago > 0, col("cents") / cents_7d_ago - 1).alias("week_change"),
    )


def booking_curve(fact_booking: DataFrame, dim_flight: DataFrame) -> DataFrame:
    """Compute bookings, average fare and cumulative share sold by airline and days to departure."""
    lead_days = datediff("flight_date", "booking_date")
    lead_time_totals = (
        join_flights(fact_booking, dim_flight, "airline", "flight_date", how="inner")
        .filter(lead_days.isNotNull())
        .groupBy("airline", lead_days.alias("lead_days"))
        .agg(*money.additive_totals())
    )
    airline_window = Window.partitionBy("airline")
    nb_sold = F.sum("nb_bookings")
    share_sold = nb_sold.over(airline_window.orderBy(desc("lead_days"))) / nb_sold.over(
        airline_window
    )
    return lead_time_totals.select(
        "airline",
        "lead_days",
        "nb_bookings",
        money.to_euros(try_divide("cents", "nb_priced")).alias("avg_amount_eur"),
        share_sold.alias("share_sold"),
    )


def bookings_on_inactive_flights(
    fact_booking: DataFrame, dim_flight: DataFrame
) -> DataFrame:
    """Aggregate bookings, passengers, revenue and bookings since deletion per inactive flight."""
    inactive_flights = dim_flight.filter("NOT is_active").select(
        "flight_id", "airline", "deleted_date"
    )
    flight_totals = (
        join_flights(fact_booking, inactive_flights, "deleted_date", how="inner")
        .groupBy("flight_id")
        .agg(
            count("*").alias("nb_bookings"),
            count_distinct("passenger_id").alias("nb_passengers"),
            money.sum_euros().alias("revenue_eur"),
            count_if(col("booking_date") >= col("deleted_date")).alias(
                "nb_booked_after"
            ),
        )
    )
    count_cols = ["nb_bookings", "nb_passengers", "nb_booked_after"]
    return inactive_flights.join(flight_totals, "flight_id", "left").fillna(
        0, count_cols
    )


def revenue_cube(fact_booking: DataFrame, dim_flight: DataFrame) -> DataFrame:
    """Cube bookings, distinct passengers and revenue by month, airline, seat class and channel.

    `total_level` has one bit per rolled-up column, from 8 for the month to 1 for the channel.

    `cube` with a distinct count would shuffle sixteen copies of every booking. Instead, each cell's
    passengers are encoded as bitmaps, which roll up with bitwise OR and give exact distinct counts.
    Bitmaps are expanded to the sixteen grouping sets and merged within their partition, so only
    the totals are shuffled again.
    """
    bookings = join_flights(fact_booking, dim_flight, "airline")
    bitmaps = _build_passenger_bitmaps(
        bookings.withColumn("month", trunc("booking_date", "month"))
    )
    nb_grouping_sets = 2 ** len(_CUBE_DIMENSIONS)

    def null_if_rolled_up(index: int, dimension: str) -> Column:
        in_grouping_set = (
            bit_get("total_level", lit(len(_CUBE_DIMENSIONS) - 1 - index)) == 0
        )
        return when(in_grouping_set, col(dimension)).alias(dimension)

    group_cols = [
        null_if_rolled_up(index, dimension)
        for index, dimension in enumerate(_CUBE_DIMENSIONS)
    ]
    return (
        bitmaps.withColumn("total_level", explode(lit(list(range(nb_grouping_sets)))))
        .groupBy("shard", "word", "total_level", *group_cols)
        .agg(bit_or("passengers").alias("passengers"), *money.rollup_totals())
        .groupBy("total_level", *_CUBE_DIMENSIONS)
        .agg(
            F.sum("nb_bookings").alias("nb_bookings"),
            F.sum(bit_count("passengers")).alias("nb_passengers"),
            money.to_euros(F.sum("cents")).alias("revenue_eur"),
        )
        .withColumn("month", dates.year_month("month"))
    )


def _build_passenger_bitmaps(bookings: DataFrame) -> DataFrame:
    """Aggregate totals and a `passengers` bitmap per cube cell and block of 64 passengers.

    Passengers are hashed into shards and indexed within each shard. A block is one `word` of one
    `shard`, with a bit set for each passenger who booked. Pre-aggregating by passenger and cell
    prevents high-volume passengers from skewing their shard. The aggregates are materialized and
    counted so that the number of tasks grows with the data while task size stays bounded.
    """
    passenger_totals = materialize(
        bookings.groupBy("passenger_id", *_CUBE_DIMENSIONS).agg(
            *money.additive_totals()
        )
    )
    nb_tasks = estimate_task_count(
        bookings.sparkSession, passenger_totals.count(), CUBE_ROWS_PER_TASK
    )
    passenger_index = dense_rank().over(
        Window.partitionBy("shard").orderBy("passenger_id")
    )
    bitmask = expr("if(passenger_id IS NULL, 0, shiftleft(1L, number % 64))")
    return (
        passenger_totals.withColumn(
            "shard", pmod(xxhash64("passenger_id"), 16 * nb_tasks)
        )
        .repartition(nb_tasks, "shard")
        .withColumn("number", passenger_index)
        .groupBy("shard", expr("number DIV 64").alias("word"), *_CUBE_DIMENSIONS)
        .agg(bit_or(bitmask).alias("passengers"), *money.rollup_totals())
    )
