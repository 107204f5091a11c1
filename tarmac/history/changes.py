"""Change data capture and load metrics across consecutive snapshots of a dimension."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    inline,
    lag,
    lead,
    lit,
    struct,
    when,
)

from tarmac.functions.text import concat_matching_names
from tarmac.model import Entity
from tarmac.operators import periods
from tarmac.operators.calendar import Calendar
from tarmac.plans import conform
from tarmac.sources.feed_source import FeedSource


def build_change_feed(
    history: DataFrame, entity: Entity, calendar: Calendar
) -> DataFrame:
    """Return the keys `added`, `changed` or `removed` in each snapshot after the first.

    Changes are derived from the version boundaries in `history`, which avoids joining snapshots.
    """
    version_window = Window.partitionBy(entity.key).orderBy("version")
    with_adjacent_versions = history.withColumns(
        {
            "previous": lag(struct("valid_to", *entity.attributes)).over(
                version_window
            ),
            "next_from": lead("valid_from").over(version_window),
        }
    )
    changed_columns = concat_matching_names(
        {
            name: ~col(name).eqNullSafe(col(f"previous.{name}"))
            for name in sorted(entity.attributes)
        }
    )
    start = col("valid_from")
    end = col("valid_to")
    start_event = when(
        col("previous.valid_to") == start,
        _build_change_struct(start, "changed", changed_columns),
    ).when(start > calendar.day_at(0), _build_change_struct(start, "added"))
    end_event = when(
        ~end.eqNullSafe(col("next_from")), _build_change_struct(end, "removed")
    )
    return with_adjacent_versions.select(
        col(entity.key).alias("entity_id"),
        inline(array_compact(array(start_event, end_event))),
    ).select("snapshot_date", "entity_id", "change_type", "changed_columns")


def find_deletion_periods(presence_periods: DataFrame, key: str) -> DataFrame:
    """Return one row per key deletion, with `deleted_date` and, if reactivated, `returned_date`."""
    returned_date = lead("valid_from").over(
        Window.partitionBy(key).orderBy("valid_from")
    )
    return presence_periods.select(
        key, col("valid_to").alias("deleted_date"), returned_date.alias("returned_date")
    ).filter(col("deleted_date").isNotNull())


def absence_spells(source: FeedSource, entity: Entity, calendar: Calendar) -> DataFrame:
    """Return every soft delete of an entity's keys, with the number of snapshots missed."""
    presence_periods = periods.build_presence_periods(
        conform.read_keyed_rows(source, entity, calendar), entity.key, calendar
    )
    end_position = coalesce(calendar.position(col("returned_date")), lit(len(calendar)))
    nb_missed = end_position - calendar.position(col("deleted_date"))
    return (
        find_deletion_periods(presence_periods, entity.key)
        .withColumnRenamed(entity.key, "entity_id")
        .withColumn("nb_snapshots_missed", nb_missed.cast("bigint"))
    )


def load_counts(source: FeedSource, entity: Entity, calendar: Calendar) -> DataFrame:
    """Compute silver table load metrics per snapshot, to help detect truncated snapshots."""
    snapshots = conform.read_keyed_rows(source, entity, calendar)
    return periods.compute_key_churn(snapshots, entity.key, calendar).selectExpr(
        "snapshot_date",
        "nb_first AS nb_inserted",
        "nb_held - nb_came AS nb_updated",
        "nb_came - nb_first AS nb_reactivated",
        "nb_went AS nb_deactivated",
        "nb_held AS nb_active",
        "nb_seen AS nb_rows",
    )


def _build_change_struct(
    snapshot_date: Column, change_type: str, changed_columns: Column | None = None
) -> Column:
    return struct(
        snapshot_date.alias("snapshot_date"),
        lit(change_type).alias("change_type"),
        lit(changed_columns).cast("string").alias("changed_columns"),
    )
