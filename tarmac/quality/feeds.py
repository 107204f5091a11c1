"""Data quality checks on the raw feeds: column profiles, key constraints and batch delivery."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    length,
    lit,
    posexplode,
    sequence,
    when,
    xxhash64,
)

from tarmac.functions.aggregates import deterministic_max_by, sum_where
from tarmac.functions.parsing import empty_to_null
from tarmac.model import ENTITIES, FEEDS, Entity, Feed
from tarmac.operators import periods
from tarmac.operators.calendar import Calendar
from tarmac.operators.keys import union_all
from tarmac.plans import conform, quarantine
from tarmac.sources.export_paths import export_path
from tarmac.sources.feed_source import FeedSource
from tarmac.sources.literals import create_literal_df


def profile(source: FeedSource, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Profile each feed column: missing and distinct counts, max length and most frequent value.

    All columns are profiled in one scan, keyed by index instead of name to reduce shuffle size.
    """
    feed_columns = [(feed.name, name) for feed in feeds for name in feed.columns]
    unpivoted = union_all(
        source.records(feed)
        .select(posexplode(array(*feed.columns)).alias("index", "value"))
        .withColumn("index", col("index") + feed_columns.index((feed.name, feed.key)))
        for feed in feeds
    )
    value, count = col("value"), col("count")
    column_stats = (
        unpivoted.groupBy("index", empty_to_null(value).alias("value"))
        .count()
        .groupBy("index")
        .agg(
            F.sum(count).alias("nb_rows"),
            sum_where(value.isNull(), count).alias("nb_missing"),
            F.count(value).alias("nb_distinct"),
            F.max(length(value)).alias("max_length"),
            deterministic_max_by(value, count).alias("top_value"),
            F.max(when(value.isNotNull(), count)).alias("top_count"),
        )
    )
    indexed_columns = [
        (index, *feed_column) for index, feed_column in enumerate(feed_columns)
    ]
    column_lookup = create_literal_df(
        unpivoted.sparkSession, ["index", "feed", "column_name"], indexed_columns
    )
    count_cols = ["nb_rows", "nb_missing", "nb_distinct", "top_count"]
    return (
        column_lookup.join(column_stats, "index", "left")
        .fillna(0, count_cols)
        .drop("index")
    )


def key_violations(source: FeedSource, entity: Entity) -> DataFrame:
    """Find null and duplicate keys within each batch.

    Rows are compared by a 64-bit hash to avoid shuffling full rows.
    """
    fingerprint = xxhash64(*(coalesce(name, lit("")) for name in entity.exported))
    feed_rank = col("feed_rank") if conform.precedence(entity) else lit(0)
    hashed_rows = conform.read_raw_rows(source, entity).select(
        "snapshot_date",
        col(entity.key).alias("entity_id"),
        feed_rank.alias("feed_rank"),
        fingerprint.alias("fingerprint"),
    )
    violation = (
        when(col("entity_id").isNull(), "null_key")
        .when(F.min("feed_rank") < F.max("feed_rank"), "both_feeds")
        .when(F.min("fingerprint") < F.max("fingerprint"), "conflict")
        .when(F.count("*") > 1, "repeat")
    )
    return (
        hashed_rows.groupBy(
            lit(entity.name).alias("entity"), "snapshot_date", "entity_id"
        )
        .agg(violation.alias("violation"), F.count("*").alias("nb_rows"))
        .filter(col("violation").isNotNull())
    )


def defect_rates(
    source: FeedSource, entities: Sequence[Entity] = ENTITIES
) -> DataFrame:
    """Count the defects a load would quarantine per 1,000 records, by feed, day and reason."""
    batch_keys = ["feed", "snapshot_date"]
    batch_sizes = union_all(
        source.records(feed)
        .groupBy(lit(feed.name).alias("feed"), "snapshot_date")
        .count()
        for entity in entities
        for feed in entity.feeds
    )
    return (
        union_all(quarantine.find_record_defects(source, entity) for entity in entities)
        .groupBy(*batch_keys, "reason")
        .agg(F.count("*").alias("nb_defects"))
        .join(batch_sizes.withColumnRenamed("count", "nb_records"), batch_keys)
        .withColumn("per_thousand", 1000 * col("nb_defects") / col("nb_records"))
    )


def day_overlap(source: FeedSource, feed: Feed) -> DataFrame:
    """Classify each batch as a snapshot or events by its key overlap with the previous batch."""
    records = source.records(feed)
    calendar = Calendar.of(records)
    key_churn = periods.compute_key_churn(
        records.filter(col(feed.key) != ""), feed.key, calendar
    )
    snapshot_date = col("snapshot_date")
    nb_retained = col("nb_held") - col("nb_came")
    return key_churn.filter(snapshot_date > calendar.day_at(0)).select(
        lit(feed.name).alias("feed"),
        snapshot_date,
        calendar.day_at(calendar.position(snapshot_date) - 1).alias("previous_date"),
        nb_retained.alias("nb_kept"),
        col("nb_came").alias("nb_new"),
        col("nb_went").alias("nb_gone"),
        when(nb_retained > col("nb_went"), "snapshot")
        .otherwise("events")
        .alias("looks_like"),
    )


def get_batch_status(
    records_by_feed: Mapping[Feed, DataFrame],
    deliveries: DataFrame,
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Return the status of each feed's daily batch: `ready`, `empty` or `missing`.

    Covers every day from `start_date` to `end_date`, and any other day on which the feed has rows.
    """
    batch_keys = ["feed", "snapshot_date"]
    batch_sizes = union_all(
        df.groupBy(lit(feed.name).alias("feed"), "snapshot_date").count()
        for feed, df in records_by_feed.items()
    )
    expected_batches = (
        deliveries.sparkSession.range(1)
        .select(explode(lit([feed.name for feed in records_by_feed])).alias("feed"))
        .withColumn("snapshot_date", explode(sequence(lit(start_date), lit(end_date))))
    )
    first_deliveries = deliveries.groupBy("file_path").agg(
        F.min("delivered_at").alias("first_delivered_at")
    )
    status = (
        when(col("count") > 0, "ready")
        .when(col("first_delivered_at").isNotNull(), "empty")
        .otherwise("missing")
    )
    return (
        expected_batches.join(batch_sizes, batch_keys, "full")
        .withColumn("file_path", export_path(col("feed"), col("snapshot_date")))
        .join(first_deliveries, "file_path", "left")
        .select(
            *batch_keys,
            "file_path",
            coalesce("count", lit(0)).alias("nb_rows"),
            "first_delivered_at",
            status.alias("status"),
        )
    )
