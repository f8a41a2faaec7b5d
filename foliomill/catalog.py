"""Registry of the jobs and reports that require only a session and a data directory."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from foliomill import plans
from foliomill.streaming import replays

Job = Callable[[SparkSession, str], DataFrame]


def discover_jobs() -> dict[str, Job]:
    module_infos = pkgutil.walk_packages(plans.__path__, f"{plans.__name__}.")
    modules = [*(import_module(info.name) for info in module_infos), replays]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and _is_job(member)
    }


def get_job_summary(job: Job) -> str:
    """Return the first line of a job's docstring."""
    return inspect.getdoc(job).splitlines()[0].replace("``", "'")


def _is_job(function: Callable) -> bool:
    parameters = inspect.signature(function).parameters.values()
    required = [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
    has_job_signature = required in (
        ["spark", name] for name in ("data_dir", "raw_dir", "landing_dir")
    )
    return has_job_signature and not function.__name__.startswith("_")
