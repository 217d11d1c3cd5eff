"""Registry of the jobs that read a folder of landed tables: name -> job(spark, base_dir)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from marquee.plans import catalogue, control, feed, models, ratings, taste

_MODULES = (catalogue, ratings, feed, control, models, taste)


def table_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every ``<name>_job`` function of the job modules, by name."""
    jobs = {}
    for module in _MODULES:
        for attr in dir(module):
            if attr.endswith("_job"):
                jobs[attr[: -len("_job")]] = getattr(module, attr)
    return dict(sorted(jobs.items()))
