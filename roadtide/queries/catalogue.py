"""Discovery of the predefined queries by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from roadtide import queries


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return this package's public functions whose first parameters are ``spark`` and ``tables``, by name."""
    registry = {}
    for module in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        functions = inspect.getmembers(
            importlib.import_module(module.name), inspect.isfunction
        )
        for name, function in functions:
            param_names = list(inspect.signature(function).parameters)
            if param_names[:2] == ["spark", "tables"] and not name.startswith("_"):
                registry[name] = function
    return dict(sorted(registry.items()))
