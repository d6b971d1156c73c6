"""Predefined Spark jobs.

Each takes a session and a folder of Parquet tables and returns its result as a DataFrame. Jobs that
write tables or files put them under `output_dir`, by default a new folder in `spark.checkpoint.dir`.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover the job functions in this package and return them keyed by name."""
    modules = [
        importlib.import_module(f"{__name__}.{info.name}")
        for info in pkgutil.iter_modules(__path__)
    ]
    return {
        name: job
        for module in modules
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__
        and name[0] != "_"
        and "data_dir" in inspect.signature(job).parameters
    }
