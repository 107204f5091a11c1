"""The layout of a warehouse folder."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from tarmac.functions.money import sum_euros
from tarmac.model import ENTITIES, GOLD_COLUMNS, Entity
from tarmac.operators.keys import union_all
from tarmac.sources.bronze import Bronze
from tarmac.sources.scratch import create_scratch_folder
from tarmac.sources.tables import Table

QUARANTINE_COLUMNS = {
    "feed": "string",
    "snapshot_date": "date",
    "file_path": "string",
    "row_key": "string",
    "reason": "string",
    "column_name": "string",
    "raw_value": "string",
    "raw_row": "string",
}
REFUSAL_COLUMNS = {"entity": "string", "snapshot_date": "date", "reason": "string"}

_REVENUE_COLUMNS = {
    "fact_booking": "amount_eur",
    "agg_revenue_daily_airline": "revenue_eur",
}


class Warehouse:
    """A stateless handle to the tables under one folder. All state is stored in the folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder)
        self.bronze = Bronze(spark, f"{folder}/bronze")
        self.refusals = Table(
            spark, f"{folder}/control/refused_batches", REFUSAL_COLUMNS
        )

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse on shared scratch storage."""
        return cls(spark, create_scratch_folder(spark, "warehouse"))

    def silver(self, entity: Entity) -> Table:
        """Return an entity's silver table. Its watermark starts with the latest batch's date."""
        path = f"{self.folder}/silver/silver_{entity.name}"
        return Table(self.spark, path, entity.silver_columns)

    def quarantine(self, entity: Entity) -> Table:
        """Return the table of defects found in an entity's raw records."""
        return Table(
            self.spark, f"{self.folder}/quarantine/{entity.name}", QUARANTINE_COLUMNS
        )

    def gold(self, name: str) -> Table:
        """Return a table listed in `GOLD_COLUMNS`. Its folder contains only the current rows."""
        return Table(
            self.spark,
            f"{self.folder}/gold/{name}",
            GOLD_COLUMNS[name],
            sort_by=["booking_date"] if name == "fact_booking" else [],
            archive=f"{self.folder}/archive/{name}",
        )

    def loaded_through(self, entity: Entity) -> date | None:
        """Return the date of the entity's latest loaded batch."""
        return self.silver(entity).marked_day()

    def tables(self) -> dict[str, Table]:
        """Return the four silver and six gold tables, keyed by name."""
        silver = {f"silver_{entity.name}": self.silver(entity) for entity in ENTITIES}
        return silver | {name: self.gold(name) for name in GOLD_COLUMNS}

    def create_views(self) -> None:
        """Register each table's current version as a temporary view of the same name."""
        for name, table in self.tables().items():
            table.read().createOrReplaceTempView(name)

    def summary(self) -> DataFrame:
        """Return control totals (rows, inactive rows, euro revenue) per silver and gold table."""
        return union_all(
            _compute_control_totals(name, table)
            for name, table in self.tables().items()
        )


def _compute_control_totals(name: str, table: Table) -> DataFrame:
    inactive_count = (
        count_if(~col("is_active")) if "is_active" in table.columns else lit(None)
    )
    revenue = (
        sum_euros(_REVENUE_COLUMNS[name]) if name in _REVENUE_COLUMNS else lit(None)
    )
    return table.read().select(
        lit(name).alias("table_name"),
        count("*").alias("nb_rows"),
        inactive_count.cast("bigint").alias("nb_inactive"),
        revenue.cast("double").alias("revenue_eur"),
    )
