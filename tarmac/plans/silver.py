"""The silver layer: one typed current row per key.

Snapshot entities are merged with soft deletes, and bookings are appended on first occurrence.
Audit timestamps are the calendar's run times. These default to midnight on each batch date, so
replays are deterministic.
"""

from functools import partial
from operator import call

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tarmac.model import AUDIT_COLUMNS, Entity, Feed
from tarmac.operators.calendar import Calendar
from tarmac.operators.key_filter import KeyBloomFilter
from tarmac.operators.keys import first_per_key
from tarmac.operators.snapshots import (
    build_current_rows,
    prune_snapshots,
    merge_current,
)
from tarmac.plans import conform, ledger, quarantine
from tarmac.plans.warehouse import Warehouse
from tarmac.session import run_in_parallel
from tarmac.sources.bronze import Bronze
from tarmac.sources.feed_source import DataFrameFeedSource, FeedSource
from tarmac.sources.scratch import materialize
from tarmac.sources.tables import COMPRESSION


def current_dimension(
    source: FeedSource,
    entity: Entity,
    calendar: Calendar,
    repeats_are_copies: bool = False,
) -> DataFrame:
    """Build a dimension's silver rows from the snapshots in `calendar`, assuming an empty table.

    Conflicting records for the same key and day are resolved by feed precedence, then by raw text.
    Set `repeats_are_copies` if duplicates within a feed are identical. This skips the text
    tie-breaker, so unused columns are pruned from the scan.
    """
    tie_break = conform.precedence if repeats_are_copies else conform.text_attributes
    snapshots = conform.read_keyed_rows(source, entity, calendar)
    return conform.cast_to_schema(
        build_current_rows(snapshots, entity.key, calendar, tie_break(entity)), entity
    )


def build_pruned_dimension(
    source: FeedSource,
    entity: Entity,
    calendar: Calendar,
    key_source: FeedSource | None = None,
) -> DataFrame:
    """Build the `current_dimension`, pruning superseded rows first to avoid shuffling them.

    Pruning eagerly scans the keys. Pass `key_source` if they are cheaper to read from there.
    """
    snapshots = conform.read_keyed_rows(source, entity, calendar)
    snapshot_keys = (
        conform.read_keyed_rows(key_source, entity, calendar)
        if key_source
        else snapshots
    )
    pruned = prune_snapshots(snapshots, snapshot_keys, entity.key, calendar)
    current = build_current_rows(
        pruned, entity.key, calendar, conform.text_attributes(entity)
    )
    return conform.cast_to_schema(current, entity)


def first_sightings(
    source: FeedSource, entity: Entity, calendar: Calendar | None = None
) -> DataFrame:
    """Deduplicate an append-only entity by key, keeping the first row by load order, then text."""
    incoming = conform.read_keyed_rows(source, entity, calendar)
    run_calendar = calendar or Calendar([])
    return _cast_with_audit_columns(
        _get_earliest_records(incoming, entity, run_calendar), entity, run_calendar
    )


def deduplicate_new_records(
    source: FeedSource,
    entity: Entity,
    calendar: Calendar | None = None,
    existing: DataFrame | None = None,
) -> DataFrame:
    """Return the `first_sightings` rows whose key is not in `existing`.

    An eager scan of the keys finds those that are duplicated or already stored. Only rows that
    match a Bloom filter of these keys are shuffled; all others bypass deduplication.
    """
    incoming = conform.read_keyed_rows(source, entity, calendar)
    run_calendar = calendar or Calendar([])
    key = entity.key
    ids = incoming.select(key)
    if existing is not None:
        ids = ids.union(KeyBloomFilter(incoming, key).matches(existing.select(key)))
    duplicate_filter = KeyBloomFilter(ids.groupBy(key).count().filter("count > 1"), key)
    deduplicated = _get_earliest_records(
        duplicate_filter.matches(incoming), entity, run_calendar
    )
    if existing is not None:
        deduplicated = deduplicated.join(
            duplicate_filter.matches(existing), key, "left_anti"
        )
    return _cast_with_audit_columns(
        duplicate_filter.misses(incoming).unionByName(deduplicated),
        entity,
        run_calendar,
    )


def build_silver_rows(
    source: FeedSource, entity: Entity, calendar: Calendar
) -> DataFrame:
    """Build any entity's silver rows from the batches in `calendar`, assuming an empty table."""
    return (current_dimension if entity.is_snapshot else first_sightings)(
        source, entity, calendar
    )


def apply_batches(
    warehouse: Warehouse, source: FeedSource, entity: Entity, calendar: Calendar
) -> None:
    """Atomically load the batches in `calendar` into the silver table.

    Snapshots must not be older than the stored state. The latest may be redelivered with more rows,
    which reactivates the keys it was missing. Bookings may be of any date. Existing booking ids are
    scanned through a Bloom filter of the incoming ids, so only likely duplicates are shuffled.
    """
    table = warehouse.silver(entity)
    if not calendar:
        table.create_if_missing()
        return
    loaded_through = warehouse.loaded_through(entity)
    if entity.is_snapshot and loaded_through and calendar.first < loaded_through:
        raise ValueError(
            f"{entity.name} of {calendar.first} would overwrite {loaded_through}"
        )

    batches, key_source, watermark = _stage_batches(warehouse, source, entity, calendar)
    if entity.is_snapshot:
        incoming = build_pruned_dimension(batches, entity, calendar, key_source)
        table.replace(
            merge_current(table.read(), incoming, entity.key, calendar), watermark
        )
        return
    existing = table.read() if table.writes() else None
    table.append(
        deduplicate_new_records(batches, entity, calendar, existing), watermark
    )


def rebuild(warehouse: Warehouse, source: FeedSource, entity: Entity) -> None:
    """Overwrite the silver table with a full load of all batches in `source`."""
    calendar = source.calendar(entity)
    loaded_through = warehouse.loaded_through(entity)
    if loaded_through and loaded_through not in calendar.days:
        raise ValueError(f"a rebuild would lose the {entity.name} of {loaded_through}")
    batches, key_source, watermark = _stage_batches(warehouse, source, entity, calendar)
    if entity.is_snapshot:
        rows = build_pruned_dimension(batches, entity, calendar, key_source)
    else:
        rows = deduplicate_new_records(batches, entity, calendar)
    warehouse.silver(entity).replace(rows, watermark)


def _stage_batches(
    warehouse: Warehouse, source: FeedSource, entity: Entity, calendar: Calendar
) -> tuple[FeedSource, FeedSource, object]:
    """Quarantine defects and return the record source, the key source and the watermark to commit.

    Landed files are recorded in the ledger and parsed into a staging copy. For multiple snapshots,
    that copy holds only keys and defects, since nearly all of their records are superseded.
    """
    key_source = source
    watermark = max(
        filter(None, (calendar.last, warehouse.loaded_through(entity))), default=None
    )
    if isinstance(source, Bronze) and calendar:
        bronze = source.frozen()
        keys_only = entity.is_snapshot and len(calendar) > 1

        def stage_feed(feed: Feed) -> DataFrame:
            rows = bronze.records(feed).filter(calendar.holds())
            return materialize(
                quarantine.outline(rows, feed) if keys_only else rows, COMPRESSION
            )

        jobs = [partial(ledger.enter, warehouse, bronze, entity, calendar, watermark)]
        jobs += [partial(stage_feed, feed) for feed in entity.feeds]
        watermark, *records = run_in_parallel(warehouse.spark, call, jobs)
        key_source = DataFrameFeedSource(dict(zip(entity.feeds, records)))
        source = bronze if keys_only else key_source
    quarantine.quarantine_defects(
        warehouse, entity, quarantine.defects(key_source, entity, calendar)
    )
    return source, key_source, watermark


def _get_earliest_records(
    df: DataFrame, entity: Entity, run_calendar: Calendar
) -> DataFrame:
    load_order = run_calendar.turn(col("snapshot_date"))
    return first_per_key(
        df, [entity.key], [load_order, *conform.text_attributes(entity)]
    )


def _cast_with_audit_columns(
    df: DataFrame, entity: Entity, run_calendar: Calendar
) -> DataFrame:
    audit_columns = dict.fromkeys(
        AUDIT_COLUMNS, run_calendar.run_time(col("snapshot_date"))
    )
    return conform.cast_to_schema(
        df.withColumns(audit_columns).drop("snapshot_date"), entity
    )
