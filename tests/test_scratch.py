from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException

from tarmac.sources.scratch import IterationCheckpointer, materialize


def is_stored(df) -> bool:
    return all(Path(urlparse(file).path).exists() for file in df.inputFiles())


def test_checkpointer_deletes_only_its_previous_checkpoints(spark):
    initial_df = materialize(spark.range(3))
    checkpointer = IterationCheckpointer()
    first_df = checkpointer.advance(initial_df)
    second_df = checkpointer.advance(first_df.selectExpr("id + 1 AS id"))
    assert [is_stored(df) for df in (initial_df, first_df, second_df)] == [
        True,
        False,
        True,
    ]
    assert sorted(row.id for row in second_df.collect()) == [1, 2, 3]


def test_failed_iteration_preserves_last_checkpoint(spark):
    checkpointer = IterationCheckpointer()
    state_df = checkpointer.advance(spark.range(3))
    with pytest.raises(PySparkException):
        checkpointer.advance(state_df.selectExpr("id", "id"))
    assert sorted(row.id for row in state_df.collect()) == [0, 1, 2]
