"""Fault injection: simulate the loss of a worker's shuffle output while jobs are running."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

from pyspark.sql import SparkSession

_POLL_SECONDS = 0.005


@contextmanager
def losing_shuffles(spark: SparkSession, every_n_jobs: int = 3) -> Iterator[None]:
    """Report the only worker as lost every ``every_n_jobs`` jobs, invalidating its shuffle output.

    Spark then recomputes the lost stages, as it would on a cluster. Asserts that at least one
    failure was injected inside the ``with`` block.
    """
    jvm_sc = spark.sparkContext._jsc.sc()
    scheduler = jvm_sc.dagScheduler()
    host = jvm_sc.env().blockManager().blockManagerId().host()
    finished = Event()

    def inject_failures(jobs_at_last_failure: int) -> int:
        failures = 0
        while not finished.wait(_POLL_SECONDS):
            if (
                job_count := scheduler.numTotalJobs()
            ) >= jobs_at_last_failure + every_n_jobs:
                scheduler.workerRemoved("worker", host, "lost on purpose")
                jobs_at_last_failure = job_count
                failures = failures + 1
        return failures

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_failures, scheduler.numTotalJobs())
        try:
            yield
        finally:
            finished.set()
    assert future.result() > 0
