"""Warehouse load jobs.

Each layer reads only the persisted output of the previous layer, and each silver table tracks its
latest batch and loaded files. Every job is therefore idempotent and can be restarted after a crash
at any point: completed batches are skipped and uncommitted writes are invisible.
"""

import logging
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, date, datetime, timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tarmac.model import DIMENSIONS, ENTITIES, INITIAL_DATE, Entity
from tarmac.operators.calendar import Calendar
from tarmac.operators.keys import filter_new_keys
from tarmac.plans import gold, ledger, quarantine, silver
from tarmac.plans.warehouse import REFUSAL_COLUMNS, Warehouse
from tarmac.session import run_in_parallel
from tarmac.sources.bronze import Bronze
from tarmac.sources.export_folder import ExportFolder
from tarmac.sources.feed_source import Batch, FeedSource
from tarmac.sources.literals import create_literal_df
from tarmac.sources.scratch import materialize

logger = logging.getLogger(__name__)

# Batch load time: one timestamp for all batches, midnight of each batch's date (None), or a mapping
# from (feed name, day) to the file's arrival time, in arrival order.
RunTime = datetime | Mapping[tuple[str, date], datetime] | None


class LoadPoint(NamedTuple):
    """A position in the load order, identified by batch date and entity."""

    day: date
    entity: Entity

    def sort_key(self) -> tuple[date, int]:
        return self.day, ENTITIES.index(self.entity)


class Refusal(NamedTuple):
    entity: str
    day: date
    reason: str


class StaleDayError(Exception):
    """Raised when the requested day is older than the warehouse's latest loaded day."""


class BadBatchError(Exception):
    """Raised when a strict load hits an invalid batch. Everything before `point` has been loaded."""

    def __init__(self, point: LoadPoint):
        super().__init__(f"the {point.entity.name} batch of {point.day} has defects")
        self.point = point


def land(
    warehouse: Warehouse,
    source_folder: str,
    first: date = date.min,
    last: date = date.max,
    entities: Sequence[Entity] = ENTITIES,
) -> None:
    """Ingest the export files for a date range into bronze, skipping those already landed."""
    feeds = [feed for entity in entities for feed in entity.feeds]
    warehouse.bronze.land(
        ExportFolder(warehouse.spark, source_folder), first, last, feeds
    )


def load_silver(
    warehouse: Warehouse,
    source: FeedSource,
    first: date = date.min,
    last: date = date.max,
    entities: Sequence[Entity] = ENTITIES,
    run_ts: RunTime = None,
    stop_before: LoadPoint | None = None,
    accept_late: bool = True,
) -> None:
    """Load the pending batches in a date range into silver, up to `stop_before` if given.

    Invalid records are quarantined. A batch with a missing feed or column is rejected entirely.

    A batch becomes pending again when a late file lands in bronze. Its new bookings are appended,
    and a snapshot is reapplied if it is still the latest; an older one is rejected as stale. If
    `accept_late` is false, every batch that is not newer than the stored state is rejected as stale.
    """
    source = source.frozen()

    def load_entity(entity: Entity) -> list[Refusal]:
        batches, run_calendar = _find_pending_batches(
            warehouse, source, entity, first, last, run_ts, accept_late
        )
        if stop_before:
            stop_key = stop_before.sort_key()
            batches = [
                batch
                for batch in batches
                if LoadPoint(batch.day, entity).sort_key() < stop_key
            ]
        calendar = run_calendar.only(_get_days_with_problem(batches))
        silver.apply_batches(warehouse, source, entity, calendar)
        if malformed_days := Calendar(
            _get_days_with_problem(batches, "missing_columns")
        ):
            file_defects = quarantine.find_file_defects(warehouse.bronze, entity)
            quarantine.quarantine_defects(
                warehouse, entity, file_defects.filter(malformed_days.holds())
            )
        logger.info("%s: applied %d batches", entity.name, len(calendar))
        return [Refusal(entity.name, *batch) for batch in batches if batch.problem]

    rejections_by_entity = run_in_parallel(warehouse.spark, load_entity, entities)
    _record_refusals(
        warehouse,
        [rejection for rejections in rejections_by_entity for rejection in rejections],
    )


def load_silver_strictly(
    warehouse: Warehouse,
    source: FeedSource,
    first: date = date.min,
    last: date = date.max,
    entities: Sequence[Entity] = ENTITIES,
    run_ts: RunTime = None,
) -> None:
    """Like `load_silver`, but stop at the first batch with any defect and raise `BadBatchError`.

    Earlier batches are loaded, and the failing batch's defects are quarantined.
    """
    source = source.frozen()

    def validate_entity(entity: Entity) -> tuple[list[LoadPoint], DataFrame]:
        batches, _ = _find_pending_batches(
            warehouse, source, entity, first, last, run_ts
        )
        defects_df = materialize(
            quarantine.defects(
                source, entity, Calendar(_get_days_with_problem(batches))
            )
        )
        invalid_days = Calendar.of(defects_df).days + _get_days_with_problem(
            batches, "missing_columns"
        )
        return [LoadPoint(day, entity) for day in invalid_days], defects_df

    validation_results = dict(
        zip(entities, run_in_parallel(warehouse.spark, validate_entity, entities))
    )
    failures = [point for points, _ in validation_results.values() for point in points]
    first_failure = min(failures, key=LoadPoint.sort_key, default=None)
    load_silver(
        warehouse, source, first, last, entities, run_ts, stop_before=first_failure
    )
    if first_failure:
        _, defects_df = validation_results[first_failure.entity]
        quarantine.quarantine_defects(
            warehouse,
            first_failure.entity,
            defects_df.filter(Calendar([first_failure.day]).holds()),
        )
        _record_refusals(
            warehouse,
            [Refusal(first_failure.entity.name, first_failure.day, "defects")],
        )
        raise BadBatchError(first_failure)


def replay(
    spark: SparkSession,
    source_folder: str,
    warehouse_folder: str,
    first: date = date.min,
    last: date = date.max,
    entities: Sequence[Entity] = ENTITIES,
    strict: bool = False,
    run_ts: datetime | None = None,
) -> Warehouse:
    """Load a date range of export files through bronze, silver and gold, including late arrivals.

    Audit timestamps are set to `run_ts`, defaulting to midnight of each batch's date.
    """
    warehouse = Warehouse(spark, warehouse_folder)
    land(warehouse, source_folder, first, last, entities)
    load_fn = load_silver_strictly if strict else load_silver
    load_fn(warehouse, warehouse.bronze, first, last, entities, run_ts)
    gold.publish(warehouse, entities, run_ts)
    return warehouse


def run_silver_stage(
    warehouse: Warehouse,
    first: date = date.min,
    last: date = date.max,
    entities: Sequence[Entity] = ENTITIES,
    run_ts: datetime | None = None,
) -> None:
    """Load pending bronze batches into silver. `run_ts` defaults to the current time."""
    load_silver(warehouse, warehouse.bronze, first, last, entities, run_ts or utc_now())


def run_gold_stage(
    warehouse: Warehouse,
    entities: Sequence[Entity] = ENTITIES,
    run_ts: datetime | None = None,
) -> None:
    """Publish gold from silver and the stored rates. `run_ts` defaults to the current time."""
    gold.publish(warehouse, entities, run_ts or utc_now())


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, to match the audit columns."""
    return datetime.now(UTC).replace(tzinfo=None)


def load_initial(
    spark: SparkSession,
    source_folder: str,
    warehouse_folder: str,
    entities: Sequence[Entity] = ENTITIES,
    run_ts: datetime | None = None,
) -> Warehouse:
    """Initialize a warehouse from the undated files under `init/`."""
    day = INITIAL_DATE
    return replay(
        spark, source_folder, warehouse_folder, day, day, entities, run_ts=run_ts
    )


def load_day(
    spark: SparkSession,
    source_folder: str,
    warehouse_folder: str,
    day: date,
    run_ts: datetime | None = None,
) -> Warehouse:
    """Load one day's exports.

    The latest loaded day may be rerun or completed; an older day raises `StaleDayError`.
    """
    warehouse = Warehouse(spark, warehouse_folder)
    high_water_mark = max(
        filter(None, map(warehouse.loaded_through, ENTITIES)), default=day
    )
    if day < high_water_mark:
        raise StaleDayError(
            f"{day} is older than the stored state of {high_water_mark}"
        )
    return replay(spark, source_folder, warehouse_folder, day, day, run_ts=run_ts)


def load_inbox(
    warehouse: Warehouse,
    inbox: DataFrame,
    accept_late: bool = False,
    run_ts: datetime | None = None,
) -> None:
    """Load delivered files through gold, rejecting already loaded days unless `accept_late` is set.

    `inbox` has one row per delivery: `file_id`, `file_path`, `delivered_at` and `content`.
    """
    warehouse.bronze.land_inbox(inbox)
    load_silver(warehouse, warehouse.bronze, run_ts=run_ts, accept_late=accept_late)
    gold.publish(warehouse, run_ts=run_ts)


def backfill(
    warehouse: Warehouse,
    source: FeedSource,
    first: date = date.min,
    last: date = date.max,
) -> None:
    """Backfill the dimension snapshots for a date range in one pass, and publish them."""
    load_silver(warehouse, source, first, last, DIMENSIONS)
    gold.publish(warehouse, DIMENSIONS)


def rebuild(warehouse: Warehouse, entities: Sequence[Entity] = ENTITIES) -> None:
    """Rebuild silver and gold from bronze alone, including files previously rejected as stale.

    Audit timestamps are set to midnight of each batch's date. Streaming loads bypass bronze, so
    `land` their files first.
    """
    bronze = warehouse.bronze.frozen()
    run_in_parallel(
        warehouse.spark, partial(silver.rebuild, warehouse, bronze), entities
    )
    gold.publish(warehouse, entities)


def _find_pending_batches(
    warehouse: Warehouse,
    source: FeedSource,
    entity: Entity,
    first: date,
    last: date,
    run_ts: RunTime,
    accept_late: bool = True,
) -> tuple[list[Batch], Calendar]:
    """Return the batches that are new or have late files, in load order, and their run calendar."""
    high_water_mark = warehouse.loaded_through(entity) or date.min
    first_new_day, late_days = max(first, high_water_mark + timedelta(days=1)), []
    if isinstance(source, Bronze) and high_water_mark > date.min:
        pending_calendar = Calendar.of(
            ledger.get_pending_files(warehouse, source, entity)
        )
        late_days = pending_calendar.between(first, min(last, high_water_mark)).days
    problems_by_day = dict(
        source.batches(entity, min([first_new_day, *late_days]), last)
    )
    days = [day for day in problems_by_day if day >= first_new_day or day in late_days]

    run_calendar = _build_run_calendar(entity, days, run_ts)
    batches = []
    for day in run_calendar.load_order:
        is_stale = (
            (entity.is_snapshot and day < high_water_mark)
            if accept_late
            else day <= high_water_mark
        )
        batches.append(
            Batch(day, problems_by_day[day] or ("stale" if is_stale else None))
        )
        if not batches[-1].problem:
            high_water_mark = max(high_water_mark, day)
    return batches, run_calendar


def _build_run_calendar(
    entity: Entity, days: Sequence[date], run_ts: RunTime
) -> Calendar:
    if not isinstance(run_ts, Mapping):
        return Calendar.at(days, run_ts)
    feed_names = {feed.name for feed in entity.feeds}
    run_times = {}
    for (feed, day), arrival_time in run_ts.items():
        if feed in feed_names and day in days:
            # A multi-feed batch takes its load order and run time from the last feed to arrive.
            run_times.pop(day, None)
            run_times[day] = arrival_time
    return Calendar(run_times, run_times)


def _get_days_with_problem(
    batches: Iterable[Batch], problem: str | None = None
) -> list[date]:
    return [batch.day for batch in batches if batch.problem == problem]


def _record_refusals(warehouse: Warehouse, rejections: Sequence[Refusal]) -> None:
    if not rejections:
        return
    for rejection in rejections:
        logger.warning("refused the %s batch of %s: %s", *rejection)
    columns = list(REFUSAL_COLUMNS)
    rejections_df = create_literal_df(warehouse.spark, columns, rejections)
    warehouse.refusals.append(
        filter_new_keys(rejections_df, warehouse.refusals.read(), columns)
    )
