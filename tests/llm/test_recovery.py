"""Test that the longest jobs return the same rows after repeatedly losing all shuffle output mid-run."""

import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from itertools import count
from threading import Event

import pytest
from pyspark.sql.classic.dataframe import DataFrame

import corpus_pipeline
from tests.support import assert_tables_equal
from tonemill.llm.queries import language_model_scores
from tonemill.llm.tables import setting

TABLES_BETWEEN_FAILURES = 3


@contextmanager
def losing_shuffles(spark, gates, monkeypatch):
    """Simulate executor loss by unregistering its shuffle output during selected table writes.

    Write tasks block until a marker file in `gates` signals that the output has been removed. There are
    more tasks than cores, so regardless of timing, some fetch their input only after it is gone.
    """
    sc = spark.sparkContext
    write_counter = count()
    original_write = DataFrame.write.fget
    stop_event = Event()
    map_output_tracker = sc._jsc.sc().env().mapOutputTracker()

    def patched_write(df):
        write_id = next(write_counter)
        should_inject_failure = write_id % TABLES_BETWEEN_FAILURES == 0
        spark.conf.set(
            "spark.sql.adaptive.coalescePartitions.enabled", not should_inject_failure
        )

        def wait_for_shuffle_loss(batches):
            (gates / f"{write_id}.reached").touch()
            while not (gates / f"{write_id}.open").exists():
                time.sleep(0.01)
            yield from batches

        return original_write(
            df.mapInArrow(wait_for_shuffle_loss, df.schema)
            if should_inject_failure
            else df
        )

    def inject_shuffle_loss():
        while not stop_event.wait(0.01):
            for open_marker in (
                reached_marker.with_suffix(".open")
                for reached_marker in gates.glob("*.reached")
            ):
                if not open_marker.exists():
                    map_output_tracker.removeOutputsOnExecutor(
                        spark.conf.get("spark.executor.id")
                    )
                    open_marker.touch()

    with (
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", True),
        setting(spark, "spark.sql.shuffle.partitions", sc.defaultParallelism + 1),
        monkeypatch.context() as patch,
        ThreadPoolExecutor(1) as pool,
    ):
        patch.setattr(DataFrame, "write", property(patched_write))
        injector_future = pool.submit(inject_shuffle_loss)
        sc.setLocalProperty("spark.jobGroup.id", str(gates))
        try:
            yield
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
            stop_event.set()
        injector_future.result()


def count_retried_stages(spark, job_group):
    status_tracker = spark.sparkContext.statusTracker()
    jobs = filter(
        None,
        map(status_tracker.getJobInfo, status_tracker.getJobIdsForGroup(job_group)),
    )
    stages = (
        status_tracker.getStageInfo(stage_id)
        for job in jobs
        for stage_id in job.stageIds
    )
    return sum(stage.currentAttemptId > 0 for stage in stages if stage)


@pytest.mark.parametrize(
    "job",
    [language_model_scores, corpus_pipeline.run],
    ids=["language model", "pipeline"],
)
def test_results_are_unchanged_after_shuffle_output_loss(
    spark, small_dir, job, tmp_path, monkeypatch
):
    expected = job(spark, small_dir).toArrow()
    with losing_shuffles(spark, tmp_path, monkeypatch):
        actual = job(spark, small_dir).toArrow()
    assert count_retried_stages(spark, str(tmp_path)) > 0
    assert_tables_equal(actual, expected)
