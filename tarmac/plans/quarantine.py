"""Detects defects in raw records and quarantines them for review.

reason                 load behavior
missing_column         rejects the file's entire batch
ragged_record          drops the record
missing_key            drops the record
unreadable_value       keeps the record and sets the value to null
key_in_several_feeds   keeps the record from the feed that takes precedence
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    get,
    inline,
    lit,
    struct,
    to_json,
    when,
)

from tarmac.functions.parsing import empty_to_null
from tarmac.model import Entity, Feed
from tarmac.operators.calendar import Calendar
from tarmac.operators.keys import union_all, filter_new_keys
from tarmac.plans import conform
from tarmac.plans.warehouse import Warehouse
from tarmac.sources.bronze import Bronze
from tarmac.sources.feed_source import FeedSource


def find_record_defects(source: FeedSource, entity: Entity) -> DataFrame:
    """Return one row per record-level defect, with the record's key and raw text."""
    return union_all(
        _find_feed_defects(source.records(feed), feed) for feed in entity.feeds
    )


def find_file_defects(bronze: Bronze, entity: Entity) -> DataFrame:
    """Return one row per column missing from a landed file."""
    return union_all(bronze.layouts(feed) for feed in entity.feeds).select(
        "feed",
        "snapshot_date",
        "file_path",
        lit("missing_column").alias("reason"),
        explode("missing").alias("column_name"),
    )


def find_key_conflicts(
    source: FeedSource, entity: Entity, calendar: Calendar
) -> DataFrame:
    """Return keys found in multiple feeds on the same day, under the lowest-precedence feed."""
    feed_names = lit([feed.name for feed in entity.feeds])
    return (
        conform.read_keyed_rows(source, entity, calendar)
        .groupBy("snapshot_date", col(entity.key).alias("row_key"))
        .agg(F.min("feed_rank").alias("winner"), F.max("feed_rank").alias("loser"))
        .filter("winner < loser")
        .select(
            get(feed_names, "loser").alias("feed"),
            "snapshot_date",
            "row_key",
            lit("key_in_several_feeds").alias("reason"),
        )
    )


def defects(source: FeedSource, entity: Entity, calendar: Calendar) -> DataFrame:
    """Return the record defects and key conflicts in an entity's batches for `calendar`."""
    defects_df = find_record_defects(source, entity).filter(calendar.holds())
    if len(entity.feeds) > 1:
        defects_df = defects_df.unionByName(
            find_key_conflicts(source, entity, calendar), allowMissingColumns=True
        )
    return defects_df


def quarantine_defects(
    warehouse: Warehouse, entity: Entity, defects_df: DataFrame
) -> None:
    """Append defects to the quarantine table, skipping files already in it (e.g. on a retry)."""
    table = warehouse.quarantine(entity)
    file_keys = ["feed", "snapshot_date", "file_path"]
    null_columns = {
        name: lit(None) for name in table.columns if name not in defects_df.columns
    }
    new_defects = filter_new_keys(
        defects_df, table.read().select(*file_keys).distinct(), file_keys
    )
    table.append(new_defects.withColumns(null_columns))


def outline(records: DataFrame, feed: Feed) -> DataFrame:
    """Null out the non-key feed columns of valid records, leaving defective records intact."""
    flagged = records.withColumn(
        "has_defect", coalesce(*_build_defect_checks(feed)).isNotNull()
    )
    masked_columns = {
        name: when(col("has_defect"), col(name)) for name in feed.columns[1:]
    }
    return flagged.withColumns(masked_columns).drop("has_defect")


def _build_defect_checks(feed: Feed) -> list[Column]:
    key = empty_to_null(col(feed.key))
    is_ragged = col("ragged_record").isNotNull()
    return [
        when(is_ragged, _defect_struct("ragged_record")).when(
            key.isNull(), _defect_struct("missing_key")
        ),
        *(
            when(
                (col(name) != "") & parse(col(name)).isNull(),
                _defect_struct("unreadable_value", name),
            )
            for name, parse in feed.parsers.items()
        ),
    ]


def _find_feed_defects(records: DataFrame, feed: Feed) -> DataFrame:
    key = empty_to_null(col(feed.key))
    checks = _build_defect_checks(feed)
    return records.filter(coalesce(*checks).isNotNull()).select(
        lit(feed.name).alias("feed"),
        "snapshot_date",
        "file_path",
        key.alias("row_key"),
        inline(array_compact(array(*checks))),
        coalesce("ragged_record", to_json(struct(*feed.columns))).alias("raw_row"),
    )


def _defect_struct(reason: str, column: str | None = None) -> Column:
    return struct(
        lit(reason).alias("reason"),
        lit(column).cast("string").alias("column_name"),
        (col(column) if column else lit(None).cast("string")).alias("raw_value"),
    )
