"""Helpers for running file streams until all available data is processed."""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tarmac.model import Feed
from tarmac.session import run_in_parallel
from tarmac.sources.export_folder import ExportFolder
from tarmac.sources.feed_source import FeedSource

# A backlog is split into micro-batches of this size, so a crash replays at most one of them.
MICRO_BATCH_BYTES = 64 << 30


def process_available(
    stream: DataFrame, checkpoint: str, process_batch: Callable[[DataFrame, int], None]
) -> None:
    """Pass all new data in `stream` to `process_batch`. A crash may replay a micro-batch."""
    _run_to_completion(stream.writeStream.foreachBatch(process_batch), checkpoint)


class SnapshotBuffer(FeedSource):
    """Buffers streamed rows until their snapshot date is complete.

    Detecting a missing key requires a complete snapshot, and a stream may stop partway through
    one. Rows are therefore written exactly once, partitioned by date, and read only through the
    date returned by `ExportFolder.complete_through`.
    """

    def __init__(self, exports: ExportFolder, folder: str):
        self.exports = exports
        self.folder = folder

    def take_in(self, feeds: Sequence[Feed]) -> date:
        """Buffer new files from `feeds` and return the date through which all are complete."""
        # Read this before the streams list files, so the listings include every file it covers.
        complete_through = min(map(self.exports.complete_through, feeds))

        def buffer_feed(feed: Feed) -> None:
            sink = self.exports.stream(feed, MICRO_BATCH_BYTES).writeStream.format(
                "parquet"
            )
            _run_to_completion(
                sink.partitionBy("snapshot_date").option("path", self._path(feed)),
                f"{self.folder}/checkpoints/{feed.name}",
            )

        run_in_parallel(self.exports.spark, buffer_feed, feeds)
        return complete_through

    def records(self, feed: Feed) -> DataFrame:
        columns = ("file_path", *feed.columns, "ragged_record")
        string_fields = ", ".join(f"{name} string" for name in columns)
        reader = self.exports.spark.read.schema(f"{string_fields}, snapshot_date date")
        return reader.parquet(self._path(feed))

    def _path(self, feed: Feed) -> str:
        return f"{self.folder}/held/{feed.name}"


def _run_to_completion(writer: DataStreamWriter, checkpoint: str) -> None:
    query = (
        writer.option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
