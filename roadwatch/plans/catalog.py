"""Discovery of the predefined queries by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from roadwatch import plans


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every public function in this package with the signature ``(spark, data_dir)``, keyed by name."""
    module_infos = pkgutil.iter_modules(plans.__path__, prefix=f"{plans.__name__}.")
    modules = (importlib.import_module(module.name) for module in module_infos)
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
        if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }
