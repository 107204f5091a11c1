"""Conforms an entity's feeds to a common schema.

This takes two steps. `read_raw_rows` aligns column names, which is cheap, and `cast_to_schema`
parses and recodes the values. Loads reduce the rows in between, so only retained rows are parsed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from tarmac.functions.text import recode
from tarmac.model import Entity, Feed
from tarmac.operators.calendar import Calendar
from tarmac.operators.keys import union_all
from tarmac.sources.feed_source import FeedSource


def read_raw_rows(source: FeedSource, entity: Entity) -> DataFrame:
    """Read the entity's feeds using its column names, converting empty strings to null.

    Ragged records are excluded. For multi-feed entities, `feed_rank` identifies each row's feed;
    the lowest rank takes precedence.
    """

    def read_feed(rank: int, feed: Feed) -> DataFrame:
        records = source.records(feed).filter("ragged_record IS NULL")
        return records.selectExpr(
            *(f"{rank} AS {name}" for name in precedence(entity)),
            *(
                f"nullif({source_col}, '') AS {target_col}"
                for source_col, target_col in zip(feed.columns, entity.exported)
            ),
            "snapshot_date",
            "file_path",
        )

    return union_all(read_feed(rank, feed) for rank, feed in enumerate(entity.feeds))


def read_keyed_rows(
    source: FeedSource, entity: Entity, calendar: Calendar | None = None
) -> DataFrame:
    """Read raw rows with a non-null key, filtered to the dates in `calendar` if given."""
    df = (
        read_raw_rows(source, entity)
        .filter(col(entity.key).isNotNull())
        .drop("file_path")
    )
    return df if calendar is None else df.filter(calendar.holds())


def precedence(entity: Entity) -> list[str]:
    """Return the feed precedence column of `read_raw_rows`, or an empty list for a single feed."""
    return ["feed_rank"] if len(entity.feeds) > 1 else []


def text_attributes(entity: Entity) -> list[str]:
    """Return the raw attribute columns, in tie-break order for rows with the same key and date."""
    return [*precedence(entity), *list(entity.exported)[1:]]


def cast_to_schema(df: DataFrame, entity: Entity) -> DataFrame:
    """Parse each raw row using the rules of its feed. Unparseable values become null.

    The entity's columns come first, followed by any extra columns in `df`.
    """
    exprs_by_feed = [_build_parse_expressions(entity, feed) for feed in entity.feeds]

    def parse_column(name: str) -> Column | str:
        if not any(name in exprs for exprs in exprs_by_feed):
            return name
        result, *other_exprs = (exprs.get(name, col(name)) for exprs in exprs_by_feed)
        for rank, expr in enumerate(other_exprs, start=1):
            result = when(col("feed_rank") == rank, expr).otherwise(result)
        return result.alias(name)

    extra_cols = [
        name for name in df.columns if name not in (*entity.columns, "feed_rank")
    ]
    return df.select(*map(parse_column, entity.columns), *extra_cols)


def _build_parse_expressions(entity: Entity, feed: Feed) -> dict[str, Column]:
    """Build an expression for each `entity` column that is not passed through from `feed` as is."""
    column_mapping = dict(zip(feed.columns, entity.exported))
    exprs = {}
    for header, parse in feed.parsers.items():
        exprs[column_mapping[header]] = parse(col(column_mapping[header]))
    for header, replacements in feed.recodes.items():
        exprs[column_mapping[header]] = recode(
            col(column_mapping[header]), replacements
        )
    if feed.source_system:
        exprs["source_system"] = lit(feed.source_system)
    return exprs
