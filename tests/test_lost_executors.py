"""Test that jobs return the same rows when simulated executor loss repeatedly drops shuffle outputs and cached blocks."""

from __future__ import annotations

import threading

import pytest

from foliolake.queries import audit, projects, reports, streams
from tests.support import assert_matches_sql, data_dir

# Simulate at most three losses: Spark aborts a stage after four consecutive fetch failures.
EXECUTOR_LOSS_DELAYS_SECONDS = (0.4, 0.5, 0.8)


@pytest.fixture
def losses(spark):
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    stop_event = threading.Event()

    def simulate_executor_loss():
        for delay in EXECUTOR_LOSS_DELAYS_SECONDS:
            if stop_event.wait(delay):
                return
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            for rdd_id in list(spark._jsc.getPersistentRDDs()):
                spark_env.blockManager().master().removeRdd(rdd_id, False)

    fault_injector = threading.Thread(target=simulate_executor_loss)
    fault_injector.start()
    yield
    stop_event.set()
    fault_injector.join()


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(
            audit.table_lineage_closure, audit.TABLE_LINEAGE_CLOSURE_SQL, id="iteration"
        ),
        pytest.param(
            projects.silver_projects_upsert,
            projects.SILVER_PROJECTS_UPSERT_SQL,
            id="merge",
        ),
        pytest.param(
            reports.chunk_index_sync, reports.CHUNK_INDEX_SYNC_SQL, id="model calls"
        ),
        pytest.param(
            streams.stream_report_chunking,
            streams.STREAM_REPORT_CHUNKING_SQL,
            id="stream",
        ),
    ],
)
def test_result_is_correct_after_executor_loss(spark, losses, query, sql):
    assert_matches_sql(query(spark, data_dir("sf0.01")), data_dir("sf0.01"), sql)
