"""Job registration and discovery. A job takes a SparkSession and a data directory and returns a DataFrame."""

import functools
import importlib
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from hourbook.session import apply_job_settings

Job = Callable[..., DataFrame]

BILLING_PACKAGES = [
    f"hourbook.{name}"
    for name in "analytics audits billing devices estimates models networks plans sheets sources streaming".split()
]

_JOB_REGISTRY: dict[str, Job] = {}


def with_job_settings(function: Job) -> Job:
    """Wrap a function to apply the job settings to its first argument, a SparkSession, before each call."""

    @functools.wraps(function)
    def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
        apply_job_settings(spark)
        return function(spark, *args, **kwargs)

    return wrapper


def job(function: Job) -> Job:
    """Register a function as a CLI job that runs with the job settings applied."""
    _JOB_REGISTRY[function.__name__] = with_job_settings(function)
    return _JOB_REGISTRY[function.__name__]


def all_jobs(packages: Sequence[str] = BILLING_PACKAGES) -> dict[str, Job]:
    """Import the modules in `packages` and return their registered jobs, keyed by name."""
    for package in packages:
        for module in pkgutil.iter_modules(
            importlib.import_module(package).__path__, f"{package}."
        ):
            importlib.import_module(module.name)
    return {
        name: job_fn
        for name, job_fn in sorted(_JOB_REGISTRY.items())
        if job_fn.__module__.rpartition(".")[0] in packages
    }
