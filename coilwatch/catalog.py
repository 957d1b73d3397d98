"""Job discovery for the CLI and for orchestrators."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from coilwatch import plans, streaming

Job = Callable[..., DataFrame]

_EXCLUDED_MODULES = {"coilwatch.plans.inputs"}


def discover_jobs() -> dict[str, Job]:
    """Return the public ``(spark, data_dir)`` functions in ``plans`` and ``streaming`` by name."""
    modules = [
        import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
        if module_info.name not in _EXCLUDED_MODULES
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
