from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from tarmac.sources.scratch import get_shared_root
from tarmac.sources.tables import Table
from tests.comparing import collect_sorted_rows


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(
        spark,
        str(tmp_path / "table"),
        {"key": "string", "n": "int"},
        upsert_key=["key"],
    )


@pytest.fixture
def frame(spark):
    return lambda *rows: spark.createDataFrame(list(rows), "key string, n bigint")


def test_new_table_is_empty_with_declared_schema(table):
    assert table.read().dtypes == [("key", "string"), ("n", "int")]
    assert table.read().isEmpty()
    assert table.mark() is None


def test_self_overwrite_preserves_snapshot_for_existing_readers(table, frame):
    table.append(frame(("a", 1)), mark=1)
    table.append(frame(("b", 2)), mark=2)
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("n", col("n") * 10), mark=3)
    assert collect_sorted_rows(table.read()) == [("a", 10), ("b", 20)]
    assert collect_sorted_rows(snapshot_df) == [("a", 1), ("b", 2)]
    assert table.mark() == "3"


def test_failed_write_leaves_rows_and_watermark_unchanged(table, frame):
    table.replace(frame(("a", 1)), mark="good")
    failing_df = frame(("b", 2)).filter(assert_true(col("n") < 0).isNull())
    with pytest.raises(PySparkException):
        table.replace(failing_df, mark="bad")
    assert (collect_sorted_rows(table.read()), table.mark()) == ([("a", 1)], "good")


def test_uncommitted_data_files_are_ignored(table, frame):
    table.append(frame(("a", 1)))
    success_marker_option = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
    writer = frame(("b", 2)).write.option(success_marker_option, False)
    writer.parquet(f"{table.path}/write=000002_append__0badc0de")
    table.append(frame(("c", 3)))
    assert collect_sorted_rows(table.read()) == [("a", 1), ("c", 3)]


def test_upsert_replaces_all_rows_with_matching_keys(table, frame):
    table.upsert(frame(("a", 1), ("a", 2), ("b", 3), (None, 4)))
    table.upsert(frame(("a", 5), (None, 6), (None, 7)))
    assert collect_sorted_rows(table.read()) == [
        ("a", 5),
        ("b", 3),
        (None, 6),
        (None, 7),
    ]
    assert table.writes()[-1].mode == "replace"


def test_upsert_writes_full_table_as_plain_parquet(spark, table, frame):
    table.upsert(frame(("a", 1), ("b", 2)))
    commit = table.upsert(frame(("a", 3)))
    assert collect_sorted_rows(spark.read.parquet(f"{table.path}/{commit.folder}")) == [
        ("a", 3),
        ("b", 2),
    ]


def test_partition_values_preserve_type_and_nulls(table, frame):
    partitioned_table = replace(table, partition_by=["key"])
    partitioned_table.append(frame(("007", 1), (None, 2)))
    partitioned_table.append(frame())
    assert collect_sorted_rows(partitioned_table.read()) == [("007", 1), (None, 2)]


def test_superseded_folders_are_listed_but_not_deleted(table, frame):
    first_commit = table.replace(frame(("a", 1)))
    table.replace(frame(("a", 2)))
    table.replace(frame(("a", 3)))
    table.append(frame(("b", 4)))
    assert table.superseded_folders() == [f"{table.path}/{first_commit.folder}"]
    assert Path(table.path, first_commit.folder).exists()


def make_fake_session(master: str, checkpoint_dir: str | None) -> SimpleNamespace:
    return SimpleNamespace(
        conf={"spark.checkpoint.dir": checkpoint_dir},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def test_scratch_storage_uses_configured_checkpoint_dir():
    assert (
        get_shared_root(make_fake_session("yarn", "hdfs:///shared")) == "hdfs:///shared"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_storage_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(make_fake_session(master, None))


def test_parquet_files_use_zstd_and_bounded_row_groups(spark, table):
    table.replace(
        spark.range(600_000, numPartitions=1).selectExpr("'a' AS key", "id AS n")
    )
    (file,) = Path(table.path).glob("*/*.parquet")
    footer = pq.read_metadata(file)
    row_groups = [footer.row_group(index) for index in range(footer.num_row_groups)]
    assert [group.num_rows for group in row_groups] == [500_000, 100_000]
    assert {group.column(1).compression for group in row_groups} == {"ZSTD"}
