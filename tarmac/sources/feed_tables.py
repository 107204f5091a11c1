"""Feeds that have already been ingested as rows, one Parquet table per feed."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tarmac.model import FEEDS, INITIAL_DATE, Feed
from tarmac.operators.keys import union_all
from tarmac.sources.export_paths import identify_exports
from tarmac.sources.feed_source import FeedSource

SCHEMAS = {
    **{
        feed.name: ", ".join(
            [*(f"{name} string" for name in feed.columns), "snapshot_date date"]
        )
        for feed in FEEDS
    },
    "inbox_files": "file_id bigint, file_path string, delivered_at timestamp_ntz, content string",
    "deliveries": "delivery_id bigint, file_path string, delivered_at timestamp_ntz",
    "stored_rates": "currency string, rate_to_eur double",
    "daily_rates": (
        "currency string, rate_date date, rate_to_eur double, published_at timestamp_ntz"
    ),
}


class FeedTables(FeedSource):
    """A feed source backed by a folder with one `NAME.parquet` table per entry in `SCHEMAS`.

    A day is considered delivered if it has rows. In the four snapshot feeds, rows with the same key
    and date must be exact duplicates.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def records(self, feed: Feed) -> DataFrame:
        null_string = lit(None).cast("string")
        return self.table(feed.name).select(
            null_string.alias("file_path"),
            "snapshot_date",
            *feed.columns,
            null_string.alias("ragged_record"),
        )

    def latest_day(self, feeds: Iterable[Feed] = FEEDS) -> date:
        """Return the latest snapshot date across `feeds`, or the initial date if all are empty."""
        records = union_all(
            self.records(feed).select("snapshot_date") for feed in feeds
        )
        return records.agg(F.max("snapshot_date")).first()[0] or INITIAL_DATE

    def deliveries(self) -> DataFrame:
        """Return the delivery log with `feed` and `snapshot_date`, excluding unrecognized files."""
        return identify_exports(self.table("deliveries"), chunks=False)


class LoggedFeedTables(FeedTables):
    """Feed tables combined with their delivery log.

    A day is also considered delivered if the log lists its file. This distinguishes an empty
    snapshot, which deactivates every key, from a missing file, which changes nothing.
    """

    def arrivals(self, feed: Feed) -> DataFrame:
        logged_deliveries = self.deliveries().filter(col("feed") == feed.name)
        record_arrivals = super().arrivals(feed)
        return record_arrivals.union(
            logged_deliveries.select("snapshot_date", lit(False))
        )
