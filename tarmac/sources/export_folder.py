"""A folder of CSV exports in the directory layout used by the source systems."""

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tarmac.model import INITIAL_DATE, Feed
from tarmac.sources.export_paths import (
    MONTH_GLOB,
    export_date,
    export_glob,
    export_stem,
    export_date_from_glob,
    parse_date_from_stem,
    relative_path,
)
from tarmac.sources.files import Folder, TemporaryFolder

# Chunks of a few megabytes can be ingested without a shuffle and read in parallel by streams.
ROWS_PER_CHUNK = 100_000


class ExportFolder:
    """Reads and writes `init/FEED.csv` and `YYYY-MM/FEED_YYYY-MM-DD.csv`, whole or in chunks."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = Folder(spark, path)
        self.path = self._folder.path

    def files(self, first: date = date.min, last: date = date.max) -> DataFrame:
        """Read the files in a date range as `file_path`, `delivered_at`, `file_size`, `content`.

        The date range and any size filter are pushed down to the file listing and open no files.
        """
        return self._read("binaryFile", first, last, col("content"))

    def lines(self, first: date = date.min, last: date = date.max) -> DataFrame:
        """Like `files`, but return one row per `line`, ordered within each input `split`."""
        split = col("_metadata.file_block_start").alias("split")
        return self._read("text", first, last, col("value").alias("line"), split)

    def stream(self, feed: Feed, max_bytes: int | None = None) -> DataFrame:
        """Stream a feed's records as its files arrive, with the schema of `FeedSource.records`.

        `max_bytes` limits the total file size per micro-batch, regardless of file dates; by default
        there is no limit. The schema is fixed: a file with a different header fails the stream.
        """
        limits = {"maxBytesPerTrigger": max_bytes} if max_bytes else {}
        schema = ", ".join(
            f"{name} string" for name in (*feed.columns, "ragged_record")
        )
        reader = self.spark.readStream.schema(schema).options(**limits)
        records = reader.csv(
            f"{self.path}/{export_glob(feed)}",
            header=True,
            enforceSchema=False,
            multiLine=True,
            escape='"',
            columnNameOfCorruptRecord="ragged_record",
        )
        is_well_formed = col("ragged_record").isNull()
        return records.select(
            col("_metadata.file_name").alias("file_path"),
            export_date_from_glob(feed, col("_metadata.file_path")).alias(
                "snapshot_date"
            ),
            *(when(is_well_formed, col(name)).alias(name) for name in feed.columns),
            "ragged_record",
        ).filter("snapshot_date IS NOT NULL")

    def write(self, feed: Feed, df: DataFrame, days: Iterable[date] = ()) -> None:
        """Export a feed's rows as CSV files, one folder of chunks per `snapshot_date`.

        All days are staged in one job and then renamed in date order, so that each batch becomes
        visible atomically. Any date in `days` without rows gets a header-only file.
        """
        staging = TemporaryFolder(self.spark, self._folder.path, "_writing").name
        (
            df.select(*feed.columns, "snapshot_date")
            .write.partitionBy("snapshot_date")
            .option("maxRecordsPerFile", ROWS_PER_CHUNK)
            .csv(
                f"{self.path}/{staging}/chunks",
                header=True,
                escape='"',
                ignoreLeadingWhiteSpace=False,
                ignoreTrailingWhiteSpace=False,
                emptyValue="",
            )
        )
        for partition_path in self._folder.glob(f"{staging}/chunks/snapshot_date=*"):
            day = date.fromisoformat(partition_path.rpartition("=")[2])
            self._folder.move(partition_path, f"{export_stem(feed, day)}.csv")
        for day in days:
            self._folder.touch(f"{export_stem(feed, day)}.csv", ",".join(feed.columns))

    def declare_complete(self, feed: Feed, day: date) -> None:
        """Write a `.done` marker: no more files of `feed` dated `day` or earlier will arrive."""
        self._folder.touch(f"{export_stem(feed, day)}.done")

    def complete_through(self, feed: Feed) -> date:
        """Return the date through which a feed's batches are complete, or `date.min` if none is.

        Batches arrive in date order, so any file implies that all earlier days are complete. Its
        own day is complete if the file is not a chunk, or once that day has a `.done` marker.
        """

        def list_days(suffix: str) -> list[date]:
            daily_paths = self._folder.glob(
                f"{MONTH_GLOB}/{feed.name}_????-??-??{suffix}"
            )
            initial_paths = self._folder.glob(f"init/{feed.name}{suffix}")
            parsed_days = (parse_date_from_stem(feed, path) for path in daily_paths)
            return [*filter(None, parsed_days), *[INITIAL_DATE] * bool(initial_paths)]

        in_progress = list_days(".csv/_temporary")
        complete = (
            set(list_days(".csv")).difference(in_progress).union(list_days(".done"))
        )
        implied_complete = (
            day - timedelta(days=1) for day in in_progress + list_days(".[0-9]*.csv")
        )
        return max([*complete, *implied_complete], default=date.min)

    def _read(
        self, file_format: str, first: date, last: date, *columns: Column
    ) -> DataFrame:
        folders = self._folder.glob(f"{{init,{MONTH_GLOB}}}")
        paths = [f"{self.path}/{name}" for name in folders] or [self.path]
        df = self.spark.read.load(
            paths, file_format, recursiveFileLookup=any(folders), lineSep="\n"
        )
        path = relative_path(col("_metadata.file_path"))
        return df.filter(export_date(path).between(str(first), str(last))).select(
            path.alias("file_path"),
            col("_metadata.file_modification_time")
            .cast("timestamp_ntz")
            .alias("delivered_at"),
            "_metadata.file_size",
            *columns,
        )
