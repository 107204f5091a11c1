"""Naming conventions for export files.

The initial batch is `init/FEED.csv` and daily batches are `YYYY-MM/FEED_YYYY-MM-DD.csv`. A large
export is split into numbered chunks, each with a header: `2025-10/flights_2025-10-01.000017.csv`.

A batch exported by a Spark job is a folder with the same name containing `part-` files, which are
treated as its chunks.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    format_string,
    lit,
    regexp_extract,
    regexp_replace,
    substring,
    substring_index,
    when,
)

from tarmac.functions.dates import year_month
from tarmac.functions.parsing import parse_iso_date
from tarmac.model import FEEDS, INITIAL_DATE, Feed

MONTH_GLOB = "[0-9][0-9][0-9][0-9]-[0-9][0-9]"

_FEED = "(" + "|".join(feed.name for feed in FEEDS) + ")"
_INITIAL_STEM = rf"\Ainit/{_FEED}"
_DAILY_STEM = rf"\A([0-9]{{4}}-[0-9]{{2}})/{_FEED}_(\1-[0-9]{{2}})"
_PART_FILE = r"\.csv/part-([0-9]+)-[^/]*[.-]c([0-9]+)\.csv\z"


def export_stem(feed: Feed, day: date) -> str:
    """Return the path of a feed's batch, without the chunk number or extension."""
    if day == INITIAL_DATE:
        return f"init/{feed.name}"
    return f"{day.year:04d}-{day.month:02d}/{feed.name}_{day}"


def parse_date_from_stem(feed: Feed, path: str) -> date | None:
    """Parse the batch date from `path`, or return None if it does not start with a daily stem."""
    try:
        day = date.fromisoformat(path.partition(f"/{feed.name}_")[2][:10])
    except ValueError:
        return None
    return day if path.startswith(f"{day:%Y-%m}/") else None


def export_path(feed: Column, day: Column) -> Column:
    """Return the path of a batch that is delivered as a single file."""
    daily_path = format_string(
        "%s/%s_%s.csv", year_month(day), feed, day.cast("string")
    )
    return when(day == INITIAL_DATE, format_string("init/%s.csv", feed)).otherwise(
        daily_path
    )


def relative_path(full_path: Column) -> Column:
    """Convert a file's full path to its relative export path."""
    return substring_index(regexp_replace(full_path, _PART_FILE, ".$1$2.csv"), "/", -2)


def export_date(path: Column, chunks: bool = True) -> Column:
    """Return the logical date of an export path, or null if it is not a valid export path."""
    suffix = r"(?:\.[0-9]+)?\.csv\z" if chunks else r"\.csv\z"
    daily_date = parse_iso_date(regexp_extract(path, _DAILY_STEM + suffix, 3))
    return when(path.rlike(_INITIAL_STEM + suffix), lit(INITIAL_DATE)).otherwise(
        daily_date
    )


def export_glob(feed: Feed) -> str:
    """Return a glob pattern that matches a feed's batches, whole or in chunks."""
    return f"{{init/{feed.name},{MONTH_GLOB}/{feed.name}_{MONTH_GLOB}-[0-9][0-9]}}{{,.[0-9]*}}.csv"


def export_date_from_glob(feed: Feed, full_path: Column) -> Column:
    """Return the `export_date` of a file matched by `export_glob`. Cheap enough to run per row."""
    suffix = substring_index(full_path, f"/{feed.name}", -1)
    month = substring(suffix, 2, 7)
    day = substring(suffix, 2, 10)
    matches_month_folder = full_path.endswith(
        concat(month, lit(f"/{feed.name}"), suffix)
    )
    initial_date = when(suffix.startswith("."), lit(INITIAL_DATE))
    return initial_date.when(matches_month_folder, day.try_cast("date"))


def identify_exports(files: DataFrame, chunks: bool = True) -> DataFrame:
    """Keep the rows whose `file_path` is a valid export path, adding `feed` and `snapshot_date`."""
    return files.select(
        "*",
        regexp_extract("file_path", f"/{_FEED}", 1).alias("feed"),
        export_date(col("file_path"), chunks).alias("snapshot_date"),
    ).filter(col("snapshot_date").isNotNull())


def find_unrecognized_files(files: DataFrame) -> DataFrame:
    """Return the rows whose `file_path` is not an export path, e.g. temporary or misnamed files."""
    return files.filter(export_date(col("file_path")).isNull())
