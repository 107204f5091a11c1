"""Tracks which landed files are in silver, so late-arriving files are never mistaken as loaded.

A load writes a file manifest before writing silver, and references it in the silver write's mark.
A manifest only takes effect once referenced, so files and rows are committed atomically.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, when

from tarmac.model import ENTITIES, Entity
from tarmac.operators.calendar import Calendar
from tarmac.operators.keys import skew_safe_join, union_all, filter_new_keys
from tarmac.plans.warehouse import Warehouse
from tarmac.sources.bronze import Bronze
from tarmac.sources.tables import Table


def enter(
    warehouse: Warehouse,
    bronze: Bronze,
    entity: Entity,
    calendar: Calendar,
    through: date,
) -> str:
    """Write the file manifest for `calendar` and return the mark for the silver write.

    The mark combines `through`, the latest loaded date, with the manifest's write number.
    """
    files = bronze.listing(entity).filter(calendar.holds())
    run_ts = calendar.run_time(col("snapshot_date"))
    write = _get_ledger_table(warehouse, entity).append(
        files.withColumn("run_ts", run_ts).hint("rebalance")
    )
    return f"{through}@{write.number}"


def applied(warehouse: Warehouse, entity: Entity) -> DataFrame:
    """Return each loaded `file_path` and its `run_ts`, with one row per run that loaded its batch."""
    committed_ids = {
        write.mark.partition("@")[2] for write in warehouse.silver(entity).writes()
    }
    table = _get_ledger_table(warehouse, entity)
    return table.read(
        [write for write in table.writes() if str(write.number) in committed_ids]
    )


def get_pending_files(
    warehouse: Warehouse, bronze: Bronze, entity: Entity
) -> DataFrame:
    """Return the files that have landed in bronze but are not yet loaded into silver."""
    return filter_new_keys(
        bronze.listing(entity), applied(warehouse, entity), ["file_path"]
    )


def file_statuses(warehouse: Warehouse) -> DataFrame:
    """Classify each landed file as `applied` (with run time), `refused` (with reason) or `waiting`."""
    bronze = warehouse.bronze.frozen()
    # A missing feed is not a permanent rejection, as the batch can still be completed.
    rejections = warehouse.refusals.read().filter("reason != 'missing_feed'")
    batch_keys = ["entity", "snapshot_date"]
    reasons = rejections.groupBy(*batch_keys).agg(F.min("reason").alias("reason"))

    def list_files(entity: Entity) -> DataFrame:
        first_runs = (
            applied(warehouse, entity)
            .groupBy("file_path")
            .agg(F.min("run_ts").alias("run_ts"))
        )
        landed_files = bronze.listing(entity).withColumn("entity", lit(entity.name))
        return skew_safe_join(landed_files, first_runs, ["file_path"])

    is_pending = isnull("run_ts")
    files_df = skew_safe_join(
        union_all(map(list_files, ENTITIES)), reasons, batch_keys, where=is_pending
    )
    status = (
        when(~is_pending, "applied")
        .when(isnull("reason"), "waiting")
        .otherwise("refused")
    )
    return files_df.select(
        "file_path", "feed", "snapshot_date", status.alias("status"), "reason", "run_ts"
    )


def _get_ledger_table(warehouse: Warehouse, entity: Entity) -> Table:
    path = f"{warehouse.folder}/control/applied_files/{entity.name}"
    return Table(
        warehouse.spark, path, {"file_path": "string", "run_ts": "timestamp_ntz"}
    )
