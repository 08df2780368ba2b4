"""Discover and run built-in jobs by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyward import plans, streaming
from tallyward.stores.folder import OutputFolder


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the functions in `plans` and `streaming` whose first parameters are `(spark, data_dir)`, keyed by name."""
    jobs = {}
    for package in (plans, streaming):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            ):
                if list(inspect.signature(function).parameters)[:2] == [
                    "spark",
                    "data_dir",
                ]:
                    jobs[name] = function
    return jobs


def run_job(
    spark: SparkSession, name: str, data_dir: str, output_dir: str
) -> DataFrame:
    """Run a job and write its datasets to `output_dir`, saving the returned DataFrame as the `result` dataset."""
    job = discover_jobs()[name]
    dir_args = (
        [data_dir, output_dir]
        if "output_dir" in inspect.signature(job).parameters
        else [data_dir]
    )
    return OutputFolder(spark, output_dir).write("result", job(spark, *dir_args))
