"""Running the jobs of a test module a few at a time, since a job on small input leaves most cores idle."""

import inspect
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from pathlib import Path
from typing import NamedTuple

CONCURRENT_JOBS = 4


class JobRun(NamedTuple):
    columns: list[str]
    rows: list[dict]
    out: Path


@contextmanager
def running_ahead(spark, jobs, data_dir, folder):
    """Start the jobs, and yield a function that gives one job's ``Run`` or raises its error."""

    def run(job):
        out = folder / job.__name__
        options = (
            {"output_dir": out}
            if "output_dir" in inspect.signature(job).parameters
            else {}
        )
        result = job(spark, data_dir, **options)
        return JobRun(result.columns, result.toArrow().to_pylist(), out)

    @cache
    def run_of(job):
        return run(job) if started[job].cancel() else started[job].result()

    pool = ThreadPoolExecutor(CONCURRENT_JOBS)
    started = {job: pool.submit(run, job) for job in jobs}
    try:
        yield run_of
    finally:
        pool.shutdown(cancel_futures=True)
