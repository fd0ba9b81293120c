"""Registry of jobs by name, used by the CLI and by schedulers.

A job is a public function in ``stepfree.plans`` or ``stepfree.streaming`` that takes ``(spark, data_dir)``,
optionally followed by keyword-only options, and returns a DataFrame.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame

from stepfree import plans, streaming

Job = Callable[..., DataFrame]


def get_job_options(job: Job) -> list[inspect.Parameter]:
    """Return a job's keyword-only parameters."""
    return [
        option
        for option in inspect.signature(job).parameters.values()
        if option.kind is option.KEYWORD_ONLY
    ]


def has_no_required_options(job: Job) -> bool:
    """Return whether all of a job's options have default values."""
    return all(option.default is not option.empty for option in get_job_options(job))


def _find_jobs() -> Iterator[tuple[str, Job]]:
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                if not name.startswith("_") and inspect.getfullargspec(
                    function
                ).args == ["spark", "data_dir"]:
                    yield name, function


JOBS: dict[str, Job] = dict(sorted(_find_jobs(), key=lambda job: job[0]))
