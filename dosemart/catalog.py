"""Registry of built-in jobs, used by the CLI and the tests to look them up by name.

A job takes a SparkSession and the input table directory, and returns a DataFrame. Jobs that publish
tables also take `output_dir`, which defaults to a new directory in the shared scratch space.
A job's settings are its keyword-only parameters.
"""

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

JOB_PACKAGES = ("dosemart.plans", "dosemart.streaming")
_jobs: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Register a function as a job under its own name."""
    _jobs[function.__name__] = function
    return function


def get_job_summary(function: Job) -> str:
    """Return the first line of a job's docstring."""
    return function.__doc__.partition("\n")[0]


def get_all_jobs() -> dict[str, Job]:
    """Import all job modules and return the registered jobs, keyed by name."""
    for package_name in JOB_PACKAGES:
        package = importlib.import_module(package_name)
        for module in pkgutil.walk_packages(package.__path__, f"{package_name}."):
            importlib.import_module(module.name)
    return dict(sorted(_jobs.items()))
