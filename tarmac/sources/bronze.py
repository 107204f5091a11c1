"""The bronze layer: stores each export file once, byte for byte, so that loads can be replayed.

Files are stored as rows of a Parquet table partitioned by feed and date, with one row per segment
for large files. This allows partition pruning by feed and day, avoids the small files problem for
millions of chunks, and lets file names and headers be read without scanning the content.
"""

from collections.abc import Sequence
from copy import copy
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    array_join,
    col,
    count,
    count_if,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    when,
)

from tarmac.model import FEEDS, Entity, Feed
from tarmac.operators.calendar import Calendar
from tarmac.operators.keys import first_per_key, union_all, filter_new_keys
from tarmac.sources import csv_text, segments
from tarmac.sources.export_folder import ExportFolder
from tarmac.sources.export_paths import identify_exports, find_unrecognized_files
from tarmac.sources.feed_source import FeedSource
from tarmac.sources.scratch import materialize
from tarmac.sources.tables import Table, publish

_FILE_COLUMNS = {
    "file_path": "string",
    "feed": "string",
    "snapshot_date": "date",
    "file_id": "bigint",
    "delivered_at": "timestamp_ntz",
    "header": "array<string>",
    "segment": "int",
    "content": "binary",
}
_UNRECOGNIZED_FILE_COLUMNS = {
    "file_id": "bigint",
    "file_path": "string",
    "delivered_at": "timestamp_ntz",
}

# Rows are megabytes in size. Parquet must check the row group size every few rows instead of every
# few thousand, or a row group could exceed the memory of the task that reads it.
_LARGE_ROW_OPTIONS = {
    "parquet.block.size": str(8 * 1024 * 1024),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "8",
    "parquet.enable.dictionary": "false",
}
# Bronze is the largest layer and is written once, so a higher compression level is worth the cost.
_ARCHIVE_OPTIONS = {"parquet.compression.codec.zstd.level": "7"}


class Bronze(FeedSource):
    """Stores ingested files under one folder and exposes their records."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.files = Table(
            spark,
            f"{folder}/files",
            _FILE_COLUMNS,
            partition_by=("feed", "snapshot_date"),
            write_options=_LARGE_ROW_OPTIONS | _ARCHIVE_OPTIONS,
        )
        self.strays = Table(spark, f"{folder}/strays", _UNRECOGNIZED_FILE_COLUMNS)
        self._snapshot: DataFrame | None = None

    def frozen(self) -> "Bronze":
        """Return a snapshot of the files ingested so far, unaffected by later ingestion."""
        view = copy(self)
        view._snapshot = self._segments()
        return view

    def land(
        self,
        exports: ExportFolder,
        first: date = date.min,
        last: date = date.max,
        feeds: Sequence[Feed] = FEEDS,
    ) -> None:
        """Ingest the export files in a date range that are not yet in bronze.

        An ingested file is never refreshed, even if its source changes. Days without new files are
        not read.
        """
        files = _filter_feed_exports(exports.files(first, last), feeds)
        new_files = new_days = None
        if self.files.writes():
            new_files = _list_new_files(
                files, self.files.read().filter(Calendar.of(files).holds())
            )
            new_days = Calendar.of(new_files)

        def filter_new(df: DataFrame) -> DataFrame:
            return (
                df
                if new_files is None
                else df.filter(new_days.holds()).join(new_files, "file_path", "semi")
            )

        is_large = col("file_size") > segments.SEGMENT_BYTES
        segments_df = segments.as_single_segments(filter_new(files.filter(~is_large)))
        if not filter_new(files.filter(is_large)).isEmpty():
            lines = filter_new(
                _filter_feed_exports(exports.lines(first, last), feeds).filter(is_large)
            )
            segments_df = segments_df.unionByName(
                segments.split_into_segments(lines), allowMissingColumns=True
            )
        self.files.append(segments_df.withColumn("file_id", lit(None)))

    def land_inbox(self, inbox: DataFrame, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
        """Like `land`, but for deliveries with a `file_id`, keeping the earliest per path.

        Returns the newly ingested files. Deliveries with unrecognized paths are logged in `strays`.
        """
        deliveries = inbox.drop("content")
        self.strays.append(
            filter_new_keys(
                find_unrecognized_files(deliveries), self.strays.read(), ["file_id"]
            )
        )
        first_deliveries = first_per_key(
            deliveries, ["file_path"], ["delivered_at", "file_id"]
        )
        new_files = inbox.join(
            _list_new_files(first_deliveries, self.files.read()), "file_id", "left_semi"
        )
        return self.files.read(
            [
                self.files.append(
                    segments.as_single_segments(_filter_feed_exports(new_files, feeds))
                )
            ]
        )

    def store_rows(self, feed: Feed, df: DataFrame) -> DataFrame:
        """Store a feed delivered as rows instead of files, partitioned by day, and read it back."""
        return publish(
            df, f"{self.folder}/rows/{feed.name}", partition_by=["snapshot_date"]
        )

    def records(self, feed: Feed) -> DataFrame:
        segments_df = self._segments(feed).drop("feed", "file_id", "delivered_at")
        return csv_text.bind_columns(segments_df, feed.columns)

    def listing(self, entity: Entity) -> DataFrame:
        """Return the `file_path`, `feed` and `snapshot_date` of each of an entity's files."""
        files = self._segments(*entity.feeds).filter("segment = 0")
        return files.select("file_path", "feed", "snapshot_date")

    def arrivals(self, feed: Feed) -> DataFrame:
        has_missing_columns = size("missing") > 0
        return self.layouts(feed).select(
            "snapshot_date", has_missing_columns.alias("lacks_columns")
        )

    def layouts(self, feed: Feed) -> DataFrame:
        """Return a feed's files with sorted arrays of their `missing` and `extra` columns."""
        expected = lit(list(feed.columns))
        files = self._segments(feed).filter("segment = 0")
        return files.select(
            "file_path",
            "feed",
            "snapshot_date",
            sort_array(array_except(expected, "header")).alias("missing"),
            sort_array(array_except("header", expected)).alias("extra"),
        )

    def manifest(self) -> DataFrame:
        """Return one row per ingested file segment, with its size in bytes and SHA-256 checksum."""
        return self.files.read().select(
            "file_path",
            "feed",
            "snapshot_date",
            "file_id",
            "segment",
            octet_length("content").cast("bigint").alias("nb_bytes"),
            sha2("content", 256).alias("sha256"),
        )

    def check_files(self) -> DataFrame:
        """Write and return a report of each ingested file's schema drift and ragged records."""
        counts = (
            csv_text.split_records(self.files.read())
            .groupBy("file_path")
            .agg(
                count("*").alias("nb_records"), count_if("is_ragged").alias("nb_ragged")
            )
        )
        status = (
            when(size("missing") > 0, "missing_columns")
            .when(col("nb_records") == 0, "empty")
            .when(col("nb_ragged") > 0, "ragged")
            .otherwise("ok")
        )
        report = (
            union_all(map(self.layouts, FEEDS))
            .join(counts, "file_path", "left")
            .fillna(0, ["nb_records", "nb_ragged"])
            .select(
                "file_path",
                "feed",
                status.alias("status"),
                *(
                    when(size(column) > 0, array_join(column, ",")).alias(
                        f"{column}_columns"
                    )
                    for column in ("missing", "extra")
                ),
                "nb_records",
                "nb_ragged",
            )
        )
        return publish(report, f"{self.folder}/file_report")

    def _segments(self, *feeds: Feed) -> DataFrame:
        df = self.files.read() if self._snapshot is None else self._snapshot
        return (
            df.filter(col("feed").isin([feed.name for feed in feeds])) if feeds else df
        )


def _list_new_files(files: DataFrame, ingested_files: DataFrame) -> DataFrame:
    """List the files not yet ingested, materialized without `content` to avoid shuffling it."""
    return materialize(
        filter_new_keys(files.drop("content"), ingested_files, ["file_path"])
    )


def _filter_feed_exports(files: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    return identify_exports(files).filter(
        col("feed").isin([feed.name for feed in feeds])
    )
