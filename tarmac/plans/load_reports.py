"""Load audit reports, derived from the warehouse tables."""

from collections.abc import Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    lit,
    struct,
    to_date,
    when,
)

from tarmac.model import AUDIT_COLUMNS, DIMENSIONS, ENTITIES, LIFECYCLE_COLUMNS, Entity
from tarmac.operators.calendar import Calendar
from tarmac.operators.key_filter import KeyBloomFilter
from tarmac.operators.keys import union_all
from tarmac.plans import conform
from tarmac.plans.gold import GOLD_NAMES
from tarmac.plans.loads import LoadPoint
from tarmac.plans.warehouse import Warehouse
from tarmac.sources.scratch import materialize
from tarmac.sources.tables import Write


def get_day_actions(
    warehouse: Warehouse, day: date, run_ts: datetime | None = None
) -> DataFrame:
    """Return the action for each key received or deactivated by the load of `day` at `run_ts`.

    `day` must be the latest loaded day. `action` is `inserted`, `updated`, `reactivated`,
    `deactivated` or, for a booking that already existed, `ignored`.
    """
    run_time = Calendar.at([day], run_ts).run_time(lit(day))
    when_inserted = when(col("insert_timestamp") == run_time, "inserted")

    def get_entity_actions(entity: Entity) -> DataFrame:
        table = warehouse.silver(entity)
        if entity.is_snapshot:
            previous_df = table.read(
                [write for write in table.writes() if write.mark < str(day)]
            )
            inactive_keys = previous_df.filter("NOT is_active").selectExpr(
                entity.key, "true AS was_gone"
            )
            df = table.read().filter(col("update_timestamp") == run_time)
            df = df.join(inactive_keys, entity.key, "left")
            action = (
                when_inserted.when(~col("is_active"), "deactivated")
                .when(col("was_gone"), "reactivated")
                .otherwise("updated")
            )
        else:
            calendar = Calendar([day] if table.marked_day() == day else [])
            source_keys = conform.read_keyed_rows(
                warehouse.bronze, entity, calendar
            ).select(entity.key)
            source_keys = materialize(source_keys.distinct())
            df = (
                KeyBloomFilter(source_keys, entity.key)
                .matches(table.read())
                .join(source_keys, entity.key, "semi")
            )
            action = when_inserted.otherwise("ignored")
        return df.select(
            *_entity_id_columns(entity), action.alias("action"), *AUDIT_COLUMNS
        )

    return union_all(map(get_entity_actions, ENTITIES))


def get_changes_since(
    warehouse: Warehouse, baseline_writes: Mapping[Entity, Sequence[Write]]
) -> DataFrame:
    """Return each key whose silver row differs from the table version given by `baseline_writes`.

    `action` is `inserted`, `reactivated`, `deactivated` or `updated`.
    """

    def get_entity_changes(entity: Entity, writes: Sequence[Write]) -> DataFrame:
        table = warehouse.silver(entity)
        if not entity.is_snapshot:
            appended_df = table.read(
                [write for write in table.writes() if write not in writes]
            )
            df = appended_df.withColumn("deleted_date", lit(None).cast("date"))
            action = lit("inserted")
        else:
            row_struct = struct(*table.columns)
            previous_df = table.read(writes).select(
                entity.key, row_struct.alias("before")
            )
            df = table.read().join(previous_df, entity.key, "left")
            df = df.filter(~row_struct.eqNullSafe(col("before")))
            action = (
                when(isnull("before"), "inserted")
                .when(col("is_active") == col("before.is_active"), "updated")
                .when(col("is_active"), "reactivated")
                .otherwise("deactivated")
            )
        df = df.withColumn("action", action)
        return df.select(
            *_entity_id_columns(entity), "action", "deleted_date", *AUDIT_COLUMNS
        )

    return union_all(
        get_entity_changes(entity, writes) for entity, writes in baseline_writes.items()
    )


def get_published_keys(warehouse: Warehouse) -> DataFrame:
    """Return every dimension and fact key with its state or EUR amount, and its audit timestamps."""
    column_types = {
        "is_active": "boolean",
        "deleted_date": "date",
        "amount_eur": "double",
    }

    def get_entity_keys(entity: Entity) -> DataFrame:
        table = warehouse.gold(GOLD_NAMES[entity])
        value_cols = [
            name if name in table.columns else lit(None).cast(data_type).alias(name)
            for name, data_type in column_types.items()
        ]
        return table.read().select(
            *_entity_id_columns(entity), *value_cols, *AUDIT_COLUMNS
        )

    return union_all(map(get_entity_keys, ENTITIES))


def get_key_lifecycles(warehouse: Warehouse) -> DataFrame:
    """Return the state and audit timestamps of every airport, flight and passenger."""
    return union_all(
        warehouse.silver(entity)
        .read()
        .select(*_entity_id_columns(entity), *LIFECYCLE_COLUMNS)
        for entity in DIMENSIONS
    )


def count_rows_by_insert_day(warehouse: Warehouse) -> DataFrame:
    """Return total and inactive row counts and the last update time per entity and insert date."""
    return union_all(
        warehouse.silver(entity)
        .read()
        .groupBy(
            lit(entity.name).alias("entity"),
            to_date("insert_timestamp").alias("inserted_on"),
        )
        .agg(*_row_counts(entity), F.max("update_timestamp").alias("last_update"))
        for entity in ENTITIES
    )


def get_load_progress(
    warehouse: Warehouse, failure: LoadPoint | None = None
) -> DataFrame:
    """Return one row per entity with its last loaded date, row counts and failure date, if any."""

    def get_entity_progress(entity: Entity) -> DataFrame:
        failed_date = failure.day if failure and failure.entity is entity else None
        df = warehouse.silver(entity).read()
        return df.select(
            lit(entity.name).alias("entity"),
            lit(warehouse.loaded_through(entity))
            .cast("date")
            .alias("last_loaded_date"),
            *_row_counts(entity),
            lit(failed_date).cast("date").alias("failed_date"),
        )

    return union_all(map(get_entity_progress, ENTITIES))


def _entity_id_columns(entity: Entity) -> list[Column]:
    return [lit(entity.name).alias("entity"), col(entity.key).alias("entity_id")]


def _row_counts(entity: Entity) -> list[Column]:
    is_inactive = ~col("is_active") if entity.is_snapshot else lit(False)
    return [count("*").alias("nb_rows"), count_if(is_inactive).alias("nb_inactive")]
