"""Duplicate, reconciliation and arrival latency checks for bookings."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, datediff, lit, struct, to_date, when

from tarmac.functions import money
from tarmac.functions.aggregates import sum_where
from tarmac.functions.text import concat_matching_names
from tarmac.model import BOOKINGS, INITIAL_DATE, Entity
from tarmac.operators.keys import skew_safe_join, union_all
from tarmac.sources.scratch import materialize


def ignored_resends(raw_bookings: DataFrame) -> DataFrame:
    """Report duplicate bookings and the columns in which the ignored rows differ.

    `raw_bookings` holds the keyed, untyped booking rows. Duplicate ids are rare, so they are
    identified from the key column alone before full rows are compared.
    """
    columns = BOOKINGS.attributes
    duplicate_ids = materialize(
        raw_bookings.groupBy("booking_id").count().filter("count > 1").drop("count")
    )
    variants = (
        skew_safe_join(raw_bookings, duplicate_ids, ["booking_id"], "left_semi")
        .fillna("", columns)
        .groupBy("booking_id", *columns)
        .agg(
            F.min("snapshot_date").alias("first_batch"),
            F.max("snapshot_date").alias("last_batch"),
            F.count("*").alias("nb_copies"),
        )
    )
    first_variant = F.min(struct("first_batch", *columns, "nb_copies"))
    differing_columns = concat_matching_names(
        {name: F.min(name) < F.max(name) for name in columns}
    )
    return variants.groupBy("booking_id").agg(
        F.min("first_batch").alias("first_batch"),
        F.max("last_batch").alias("last_batch"),
        (F.sum("nb_copies") - 1).alias("nb_ignored"),
        (F.sum("nb_copies") - first_variant["nb_copies"]).alias("nb_differing"),
        differing_columns.alias("differing_columns"),
    )


def reconcile_bookings(raw_bookings: DataFrame, facts: DataFrame) -> DataFrame:
    """Count each batch's raw rows as keyless, resent, in-batch duplicates or loaded into `facts`.

    The counts are independent, so they do not sum to the raw total if `facts` is missing a booking.
    """
    raw_counts = raw_bookings.groupBy("booking_id", "snapshot_date").agg(
        F.count("*").alias("nb_rows")
    )
    loaded = facts.select("booking_id", _batch_date().alias("loaded_on"), "amount_eur")
    nb_rows = col("nb_rows")
    snapshot_date = col("snapshot_date")
    is_loaded = snapshot_date == col("loaded_on")
    return (
        skew_safe_join(raw_counts, loaded, ["booking_id"])
        .withColumn("loaded_eur", when(is_loaded, col("amount_eur")))
        .groupBy("snapshot_date")
        .agg(
            F.sum(nb_rows).alias("nb_raw"),
            sum_where(col("booking_id").isNull(), nb_rows).alias("nb_keyless"),
            sum_where(snapshot_date > col("loaded_on"), nb_rows).alias("nb_resent"),
            sum_where(is_loaded, nb_rows - 1).alias("nb_repeated"),
            count_if(is_loaded).alias("nb_loaded"),
            count_if(is_loaded & col("amount_eur").isNull()).alias("nb_unpriced"),
            money.sum_euros("loaded_eur").alias("revenue_eur"),
        )
    )


def arrival_delays(fact_booking: DataFrame) -> DataFrame:
    """Return the distribution of days from booking to load, excluding the initial batch."""
    delay = datediff(_batch_date(), "booking_date")
    delays = (
        fact_booking.filter((_batch_date() > INITIAL_DATE) & delay.isNotNull())
        .groupBy(delay.alias("delay_days"))
        .agg(F.count("*").alias("nb_bookings"), money.sum_euros().alias("revenue_eur"))
    )
    # Unpartitioned windows are safe here because there is only one row per distinct delay.
    cumulative_window = Window.orderBy("delay_days")
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    booking_count = F.sum("nb_bookings")
    return delays.withColumn(
        "share_arrived",
        booking_count.over(cumulative_window) / booking_count.over(total_window),
    )


def early_bookings(
    bookings: DataFrame, dimensions: Mapping[Entity, DataFrame]
) -> DataFrame:
    """Count bookings loaded before their dimension key, with max wait, per dimension and batch."""
    foreign_keys = [col(entity.key).alias(entity.name) for entity in dimensions]
    reference_counts = (
        bookings.unpivot(
            _batch_date().alias("snapshot_date"), foreign_keys, "entity", "key"
        )
        .groupBy("entity", "key", "snapshot_date")
        .count()
    )
    key_arrivals = union_all(
        df.select(lit(entity.name), entity.key, _batch_date()).toDF(
            "entity", "key", "arrived"
        )
        for entity, df in dimensions.items()
    )
    wait_days = datediff("arrived", "snapshot_date")
    count = col("count")
    return (
        reference_counts.join(key_arrivals, ["entity", "key"], "left")
        .groupBy("entity", "snapshot_date")
        .agg(
            F.sum(count).alias("nb_bookings"),
            sum_where(wait_days > 0, count).alias("nb_early"),
            sum_where(wait_days.isNull(), count).alias("nb_unresolved"),
            F.max(when(wait_days > 0, wait_days)).alias("max_wait_days"),
        )
    )


def _batch_date() -> Column:
    """Return the date of the batch that first inserted a row."""
    return to_date("insert_timestamp")
