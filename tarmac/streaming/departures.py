"""Emits an alert whenever a new snapshot changes a flight's departure time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lit, row_number

from tarmac.functions.dates import epoch_minute, from_epoch_minute
from tarmac.model import FLIGHT_FEED, FLIGHTS
from tarmac.plans import conform
from tarmac.plans.warehouse import Warehouse
from tarmac.sources.export_folder import ExportFolder
from tarmac.sources.feed_source import DataFrameFeedSource
from tarmac.sources.tables import Table
from tarmac.streaming.runs import process_available

_LOG_COLUMNS = {
    "flight_id": "string",
    "snapshot_date": "date",
    "departs": "bigint",
    "departed_before": "bigint",
    "alert_number": "int",
}


class DepartureAlerts:
    """Maintains a change log per flight: the first known departure, then one row per change.

    The log is both the state and the output, so one atomic append per micro-batch updates both.
    """

    def __init__(self, warehouse: Warehouse):
        self._folder = f"{warehouse.folder}/streams/departures"
        self._log = Table(warehouse.spark, f"{self._folder}/log", _LOG_COLUMNS)

    def run(self, exports: ExportFolder) -> None:
        process_available(
            exports.stream(FLIGHT_FEED),
            f"{self._folder}/checkpoint",
            self._append_changes,
        )

    def read(self) -> DataFrame:
        """Return all alerts emitted so far, numbered per flight."""
        alerts = self._log.read().filter("alert_number > 0")
        return alerts.select(
            "flight_id",
            "snapshot_date",
            from_epoch_minute("departed_before").alias("old_departure"),
            from_epoch_minute("departs").alias("new_departure"),
            (col("departs") - col("departed_before")).alias("shift_min"),
            "alert_number",
        )

    def _append_changes(self, records: DataFrame, batch_id: int) -> None:
        if self._log.mark() == str(batch_id):
            return
        flights = conform.read_keyed_rows(
            DataFrameFeedSource({FLIGHT_FEED: records}), FLIGHTS
        )
        # Drop rows without a parseable departure, so the last known value stays in effect.
        departures = (
            conform.cast_to_schema(flights, FLIGHTS)
            .groupBy("flight_id", "snapshot_date")
            .agg(F.min(epoch_minute("flight_date", "departure_time")).alias("departs"))
            .dropna()
        )
        history = self._log.read().select(
            *departures.columns, lit(False).alias("is_new")
        )
        flight_window = Window.partitionBy("flight_id").orderBy(
            "is_new", "snapshot_date"
        )
        changes = (
            history.unionByName(departures.withColumn("is_new", lit(True)))
            .withColumn("departed_before", lag("departs").over(flight_window))
            .filter(~col("departs").eqNullSafe(col("departed_before")))
            .withColumn("alert_number", row_number().over(flight_window) - 1)
            .filter("is_new")
        )
        self._log.append(changes, batch_id)
