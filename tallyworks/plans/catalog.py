"""Job discovery and reference SQL lookup."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_JOB_PACKAGES = ("tallyworks.plans", "tallyworks.streaming")


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    required_params = [
        name for name, p in signature.parameters.items() if p.default is p.empty
    ]
    return (
        not function.__name__.startswith("_")
        and required_params == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )


def discover_jobs() -> dict[str, Job]:
    """Find all public functions that require only ``spark, data_dir`` and return a DataFrame."""
    modules = (
        import_module(module_info.name)
        for package in _JOB_PACKAGES
        for module_info in pkgutil.walk_packages(
            import_module(package).__path__, f"{package}."
        )
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and _is_job(function)
    }


def get_reference_sql(job: Job) -> str | None:
    """Return the DuckDB reference query stored next to a job, or ``None`` if it has none."""
    sql_path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return sql_path.read_text(encoding="utf-8") if sql_path.is_file() else None
