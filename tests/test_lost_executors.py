"""Tests that job results are unaffected by simulated executor loss."""

import threading
from contextlib import contextmanager

import pytest

from shelfwise.queries import all_reports
from tests.comparing import assert_rows_equal


@contextmanager
def losing_executor_state(spark, every_jobs):
    """Drop all shuffle output and cached blocks each time another ``every_jobs`` jobs have started."""
    jsc = spark.sparkContext._jsc
    scheduler = jsc.sc().dagScheduler()
    block_manager = jsc.sc().env().blockManager()
    stop_event, losses = threading.Event(), []

    def inject_failures():
        next_loss_at = scheduler.numTotalJobs() + every_jobs
        while not stop_event.wait(0.02):
            if scheduler.numTotalJobs() >= next_loss_at:
                scheduler.workerRemoved(
                    "worker", block_manager.blockManagerId().host(), "simulated loss"
                )
                for rdd_id in jsc.getPersistentRDDs().keySet().toArray():
                    block_manager.master().removeRdd(rdd_id, False)
                losses.append(next_loss_at)
                next_loss_at = scheduler.numTotalJobs() + every_jobs

    thread = threading.Thread(target=inject_failures)
    thread.start()
    try:
        yield losses
    finally:
        stop_event.set()
        thread.join()


@pytest.mark.parametrize("name", ["rating_matrix", "association_rules"])
def test_results_are_unchanged_after_shuffle_and_cache_loss(spark, small_shop, name):
    report = all_reports()[name]
    expected = report(spark, small_shop).collect()
    with losing_executor_state(spark, every_jobs=2) as losses:
        actual = report(spark, small_shop).collect()
    assert len(losses) >= 3
    assert_rows_equal(actual, expected)
