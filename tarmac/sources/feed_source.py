"""The interface that loads use to read raw feeds, whether stored as files or as rows."""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tarmac.model import Entity, Feed
from tarmac.operators.calendar import Calendar
from tarmac.operators.keys import union_all


class Batch(NamedTuple):
    """One day's deliveries for an entity, with the reason they cannot be loaded, if any."""

    day: date
    problem: str | None


class FeedSource(ABC):
    """Provides the raw records of each feed and the batches they belong to."""

    @abstractmethod
    def records(self, feed: Feed) -> DataFrame:
        """Return raw records: `file_path`, `snapshot_date`, the feed's columns, `ragged_record`.

        The feed's columns are strings. `ragged_record` is null unless the record has the wrong
        number of fields, in which case it holds the raw text and the feed's columns are null.
        """

    def frozen(self) -> "FeedSource":
        """Return a snapshot of this source, for jobs that read it more than once."""
        return self

    def arrivals(self, feed: Feed) -> DataFrame:
        """Return one or more rows per delivered `snapshot_date` of a feed, with `lacks_columns`."""
        return self.records(feed).select(
            "snapshot_date", lit(False).alias("lacks_columns")
        )

    def batches(
        self, entity: Entity, first: date = date.min, last: date = date.max
    ) -> list[Batch]:
        """Return an entity's batches from `first` to `last` in date order, at most one per day."""
        arrivals = union_all(
            self.arrivals(feed).withColumn("feed", lit(feed.name))
            for feed in entity.feeds
        )
        in_range = col("snapshot_date").between(str(first), str(last))
        arrival_rows = arrivals.filter(in_range).distinct().collect()
        delivered = {(row.snapshot_date, row.feed) for row in arrival_rows}
        malformed_days = {
            row.snapshot_date for row in arrival_rows if row.lacks_columns
        }

        def get_rejection_reason(day: date) -> str | None:
            if day in malformed_days:
                return "missing_columns"
            if any((day, feed.name) not in delivered for feed in entity.feeds):
                return "missing_feed"
            return None

        return [
            Batch(day, get_rejection_reason(day))
            for day in sorted({day for day, _ in delivered})
        ]

    def calendar(self, entity: Entity) -> Calendar:
        """Return the days on which an entity has a loadable batch."""
        return Calendar(
            batch.day for batch in self.batches(entity) if not batch.problem
        )


class DataFrameFeedSource(FeedSource):
    """A feed source backed by existing DataFrames, such as those of one micro-batch."""

    def __init__(self, frames: Mapping[Feed, DataFrame]):
        self._frames = frames

    def records(self, feed: Feed) -> DataFrame:
        return self._frames[feed]
