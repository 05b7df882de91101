"""Fixtures for the corpus operators."""

import pytest
from pyspark.sql import DataFrameWriter

from shelfwise.llm.steps import BROADCAST_BYTES_CONF


@pytest.fixture
def without_broadcasts(spark, settings):
    """Disable size-based broadcasts so that joins use the same strategy as on a large corpus."""
    spark.conf.set(BROADCAST_BYTES_CONF, "-1")
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
    spark.conf.unset(BROADCAST_BYTES_CONF)


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every Parquet write during the test."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans
