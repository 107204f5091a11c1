"""Parquet tables with atomic writes.

Plain Parquet has no MERGE, and Spark cannot overwrite a folder that it is reading. Every write
therefore goes to a new subfolder, which is committed once Spark writes its `_SUCCESS` file:

    silver_flights/write=000001_replace_2025-08-31_5c0e41d7/
    silver_flights/write=000002_replace_2025-09-01_b93a77f2/

The folder name also includes the write's `mark`, the high-water mark of the input processed so far.
Data and progress are thus committed together, and recovery only needs the folder listing. A table
supports one writer at a time. Nothing is ever deleted; see `Table.superseded_folders`.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from tarmac.sources.files import Folder

COMPRESSION = "zstd"
# Cap the rows per row group: readers cannot split one, and compressible data could fit millions.
_WRITE_OPTIONS = {"compression": COMPRESSION, "parquet.block.row.count.limit": "500000"}

_COMMITTED_WRITE = re.compile(r"(write=(\d+)_(replace|append)_(.*)_[0-9a-f]+)/_SUCCESS")


class Write(NamedTuple):
    number: int
    mode: str
    mark: str
    folder: str


@dataclass(frozen=True)
class Table:
    """An initially empty table with a fixed schema. `columns` maps column names to SQL types.

    `sort_by` sorts the rows within each file, so that filters on those columns skip most pages.
    If `archive` is set, `replace` moves earlier writes there so that any tool can read `path`.
    """

    spark: SparkSession
    path: str
    columns: Mapping[str, str]
    partition_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()
    upsert_key: Sequence[str] = ()
    write_options: Mapping[str, str] = field(default_factory=dict)
    archive: str | None = None

    def writes(self) -> list[Write]:
        """Return the committed writes, oldest first, ignoring partial output from failed jobs."""
        success_files = Folder(self.spark, self.path).glob("write=*/_SUCCESS")
        matches = filter(None, map(_COMMITTED_WRITE.fullmatch, success_files))
        return sorted(
            Write(int(match[2]), match[3], match[4], match[1]) for match in matches
        )

    def mark(self) -> str | None:
        """Return the high-water mark of the latest write, if it has one."""
        writes = self.writes()
        return (writes[-1].mark or None) if writes else None

    def marked_day(self) -> date | None:
        """Return the high-water mark as a date, for tables that track progress by batch date."""
        mark = self.mark()
        return date.fromisoformat(mark[:10]) if mark else None

    def writes_missing_from(self, downstream: "Table") -> list[Write]:
        """Return the writes that `downstream` has not processed yet.

        The high-water mark of `downstream` must be the number of the last write it processed.
        """
        last_processed = int(downstream.mark() or 0)
        return [write for write in self.writes() if write.number > last_processed]

    def read(self, writes: Sequence[Write] | None = None) -> DataFrame:
        """Read the current table, or only the rows that result from the given `writes`.

        The result is a snapshot: later writes do not change it.
        """
        active_writes = _since_last_replace(self.writes() if writes is None else writes)
        schema = ", ".join(f"`{name}` {dtype}" for name, dtype in self.columns.items())
        if not active_writes:
            # limit(0) tells the planner that the relation is empty, so it can eliminate joins on it.
            return self.spark.createDataFrame([], schema).limit(0)
        reader = self.spark.read.schema(f"{schema}, write string").option(
            "basePath", self.path
        )
        df = reader.parquet(*(f"{self.path}/{write.folder}" for write in active_writes))
        return df.select(*self.columns)

    def create_if_missing(self) -> None:
        """Write an empty table if none exists, so that other tools can discover its schema."""
        if not self.writes():
            self.append(self.read())

    def replace(self, df: DataFrame, mark: object = None) -> Write:
        """Overwrite the table with `df`."""
        write = self._write(df, "replace", mark)
        for old_write in self.writes()[:-1] if self.archive else ():
            Folder(self.spark, self.path).move(
                old_write.folder, old_write.folder, into=self.archive
            )
        return write

    def append(self, df: DataFrame, mark: object = None) -> Write:
        """Append `df` without modifying existing files."""
        return self._write(df, "append", mark)

    def upsert(self, df: DataFrame, mark: object = None) -> Write:
        """Upsert `df` by `upsert_key`, replacing all rows with a matching key and keeping others."""
        if not self.upsert_key:
            raise ValueError(f"{self.path} has no upsert key")
        key = struct(*self.upsert_key)
        incoming_keys = df.select(key.alias("upserted"))
        unmatched_df = self.read().join(
            incoming_keys, key == col("upserted"), "left_anti"
        )
        return self.replace(unmatched_df.unionByName(df.select(*self.columns)), mark)

    def superseded_folders(self, keep: int = 1) -> list[str]:
        """Return the superseded folders a retention job may delete, excluding the newest `keep`."""
        writes = self.writes()
        removable_count = max(len(writes) - len(_since_last_replace(writes)) - keep, 0)
        return [f"{self.path}/{write.folder}" for write in writes[:removable_count]]

    def _write(self, df: DataFrame, mode: str, mark: object) -> Write:
        number = max((write.number for write in self.writes()), default=0) + 1
        label = "" if mark is None else str(mark)
        write = Write(
            number, mode, label, f"write={number:06d}_{mode}_{label}_{uuid4().hex[:8]}"
        )
        casts = [
            f"CAST(`{name}` AS {dtype}) AS `{name}`"
            for name, dtype in self.columns.items()
        ]
        typed_df = df.selectExpr(*casts)
        sorted_df = (
            typed_df.sortWithinPartitions(*self.sort_by) if self.sort_by else typed_df
        )
        (
            sorted_df.write.options(**{**_WRITE_OPTIONS, **self.write_options})
            .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
            .partitionBy(*self.partition_by)
            .parquet(f"{self.path}/{write.folder}")
        )
        return write


def publish(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Overwrite the table at `path` with `df` and read it back."""
    table = Table(
        df.sparkSession, path, dict(df.dtypes), partition_by, archive=f"{path}/_old"
    )
    table.replace(df)
    return table.read()


def _since_last_replace(writes: Sequence[Write]) -> Sequence[Write]:
    replace_indices = [
        index for index, write in enumerate(writes) if write.mode == "replace"
    ]
    return writes[max(replace_indices, default=0) :]
