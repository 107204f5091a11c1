"""Test the physical plan properties needed to handle large and skewed inputs."""

import re
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from tarmac.model import BOOKINGS, FLIGHTS
from tarmac.operators.calendar import Calendar
from tarmac.operators.keys import skew_safe_join
from tarmac.plans import conform, gold, loads, quarantine, refresh
from tarmac.plans.star import StarSchema
from tarmac.reports import airlines, sales
from tarmac.sources.feed_tables import FeedTables
from tarmac.sources.tables import Table
from tests.feeds import day, row, write_export, write_tables

# Methods above this bytecode size are interpreted by the JVM instead of JIT-compiled.
JIT_LIMIT = 8000


@pytest.fixture
def plan_of(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})

    def explain(df, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture(scope="module")
def gold_tables(spark, messy_folder):
    return StarSchema(spark, messy_folder).stored(BOOKINGS, FLIGHTS)


@pytest.fixture
def bronze(warehouse, tmp_path):
    for day_offset in (1, 2):
        write_export(
            tmp_path / "exports",
            "flights",
            day_offset,
            [row("flights", "F1", day_offset)],
        )
    loads.land(warehouse, str(tmp_path / "exports"))
    return warehouse.bronze


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_skew_join_splits_hot_key_between_aggregations(spark, configure, plan_of, how):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50KB",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50KB",
        }
    )
    df = spark.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 'hot', nullif(string(id % 1000), '1')) AS key",
        "rand(1) AS weight",
    )
    joined_df = skew_safe_join(
        df, df.groupBy("key").agg(F.max("weight").alias("top")), ["key"], how
    )
    totals_df = joined_df.groupBy("key").sum()
    totals_df.collect()
    assert "skew=true" in plan_of(totals_df)


def test_bookings_are_partially_deduplicated_before_single_shuffle(
    spark, messy_folder, plan_of
):
    plan = plan_of(StarSchema(spark, messy_folder).silver_bookings)
    assert plan.count("Exchange") == 1
    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan)


def test_lazy_dimension_prunes_unused_columns(spark, messy_folder, plan_of):
    plan = plan_of(
        StarSchema(spark, messy_folder).dim_flight.select("flight_id", "airline")
    )
    assert (
        "ReadSchema: struct<flight_id:string,airline:string,snapshot_date:date>" in plan
    )


def test_date_filter_is_pushed_down_to_fact_scan(gold_tables, plan_of):
    plan = plan_of(sales.daily_booking_trend(gold_tables[0]))
    assert "GreaterThanOrEqual(booking_date,2025-09-01)" in plan
    assert "ReadSchema: struct<booking_date:date>" in plan


def test_cube_shuffles_only_aggregates_after_explode(gold_tables, plan_of):
    plan_after_explode, _ = plan_of(airlines.revenue_cube(*gold_tables)).split(
        "Generate explode"
    )
    assert plan_after_explode.count("Exchange") == 1


def test_cube_parallelism_scales_with_passenger_count(spark, plan_of, monkeypatch):
    monkeypatch.setattr(airlines, "CUBE_ROWS_PER_TASK", 100)
    nb_tasks = 2 * spark.sparkContext.defaultParallelism
    nb_passengers = 100 * nb_tasks
    bookings_df = spark.range(2 * nb_passengers).selectExpr(
        "string(id DIV 2) AS passenger_id",
        "'F1' AS flight_id",
        "DATE '2025-09-01' AS booking_date",
        "'First' AS seat_class",
        "'Web' AS booking_channel",
        "1.5D AS amount_eur",
    )
    cube_df = airlines.revenue_cube(
        bookings_df, spark.sql("SELECT 'F1' AS flight_id, 'A' AS airline")
    )
    assert re.search(
        rf"\(shard#\w+, {nb_tasks}\), REPARTITION_BY_NUM", plan_of(cube_df)
    )
    totals = (2 * nb_passengers, nb_passengers, 3.0 * nb_passengers)
    assert [level[-3:] for level in cube_df.collect()] == [totals] * 16


def test_single_day_bronze_read_prunes_partitions_without_shuffle(bronze, plan_of):
    plan = plan_of(conform.read_keyed_rows(bronze, FLIGHTS, Calendar([day(2)])))
    assert re.search(r"PartitionFilters: \[.*= flights\).*= 2025-09-02\)", plan)
    assert "Exchange" not in plan


def test_csv_parsing_codegen_stays_below_jit_limit(bronze, configure, plan_of):
    configure({"spark.sql.adaptive.enabled": "false"})
    for df in (
        conform.read_keyed_rows(bronze, FLIGHTS),
        quarantine.find_record_defects(bronze, FLIGHTS),
    ):
        method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", plan_of(df, "codegen"))
        assert 0 < max(map(int, method_sizes)) < JIT_LIMIT


def test_incremental_load_filters_existing_ids_before_shuffle_and_pushes_down_date(
    warehouse, tmp_path, plan_of
):
    bookings = [row("bookings", f"B{n}", n, booking_date=str(day(n))) for n in (1, 2)]
    source = FeedTables(
        warehouse.spark, write_tables(tmp_path / "tables", bookings=bookings)
    )
    loads.load_silver(warehouse, source, last=day(1), entities=[BOOKINGS])
    gold.publish(warehouse, [BOOKINGS])

    with patch.object(
        Table, "append", autospec=True, side_effect=Table.append
    ) as append_spy:
        loads.load_silver(warehouse, source, entities=[BOOKINGS])
    plan_above_scan, _ = plan_of(append_spy.call_args.args[1]).split(
        "silver_bookings", 1
    )
    assert re.search(
        r"filter_word.*LeftSemi", plan_above_scan.rpartition("Exchange")[2]
    )

    with patch.object(
        gold, "daily_airline_revenue", wraps=gold.daily_airline_revenue
    ) as revenue_spy:
        refresh.refresh_revenue(warehouse)
    pushdown_pattern = (
        r"fact_booking.*PushedFilters: .*EqualTo\(booking_date,2025-09-02\)"
    )
    assert re.search(pushdown_pattern, plan_of(revenue_spy.call_args.args[0]))
