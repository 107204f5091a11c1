"""Builds the star schema directly from feed tables, for ad hoc runs without a warehouse."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tarmac.model import BOOKINGS, FLIGHTS, PASSENGERS, Entity
from tarmac.plans import gold, silver
from tarmac.plans.warehouse import Warehouse
from tarmac.session import run_in_parallel
from tarmac.sources.feed_tables import FeedTables
from tarmac.sources.scratch import materialize


class StarSchema:
    """The tables that a full load of the feeds in `folder` would publish.

    The table properties are lazy DataFrames, intended for jobs that read a table once. Use `stored`
    to materialize a table that is read multiple times.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.feeds = FeedTables(spark, folder)

    @cached_property
    def warehouse(self) -> Warehouse:
        """The temporary warehouse that holds the tables written by `stored`."""
        return Warehouse.temporary(self.spark)

    @property
    def dim_currency(self) -> DataFrame:
        return gold.dim_currency(self.feeds.table("stored_rates"))

    @property
    def dim_flight(self) -> DataFrame:
        return self.dimension(FLIGHTS)

    @property
    def dim_passenger(self) -> DataFrame:
        return self.dimension(PASSENGERS)

    @property
    def silver_bookings(self) -> DataFrame:
        """The deduplicated bookings, before conversion to euros."""
        return silver.first_sightings(self.feeds, BOOKINGS)

    @property
    def fact_booking(self) -> DataFrame:
        return gold.fact_booking(self.silver_bookings, self.dim_currency)

    def dimension(self, entity: Entity) -> DataFrame:
        """Return a lazy dimension that allows column pruning on the feed scan."""
        calendar = self.feeds.calendar(entity)
        rows = silver.current_dimension(
            self.feeds, entity, calendar, repeats_are_copies=True
        )
        return gold.dimension(entity, rows)

    def lookup_table(self, entity: Entity, *columns: str) -> DataFrame:
        """Materialize a dimension's key and `columns` for a join with all bookings.

        This gives Spark accurate size statistics, so it can broadcast a small lookup table.
        """
        return materialize(self.dimension(entity).select(entity.key, *columns))

    def stored(self, *entities: Entity) -> list[DataFrame]:
        """Publish the gold tables for `entities` in parallel and read them back."""
        warehouse = self.warehouse

        def publish_table(entity: Entity) -> DataFrame:
            table = warehouse.gold(gold.GOLD_NAMES[entity])
            if entity.is_snapshot:
                rows = silver.build_pruned_dimension(
                    self.feeds, entity, self.feeds.calendar(entity)
                )
                table.replace(gold.dimension(entity, rows))
            else:
                rows = silver.deduplicate_new_records(self.feeds, entity)
                table.replace(gold.fact_booking(rows, self.dim_currency))
            return table.read()

        return run_in_parallel(self.spark, publish_table, entities)

    def stored_aggregate(self) -> DataFrame:
        """Publish the fact and flight tables, then publish and return the revenue aggregate."""
        self.stored(BOOKINGS, FLIGHTS)
        gold.publish_aggregate(self.warehouse)
        return self.warehouse.gold("agg_revenue_daily_airline").read()
