"""Catalog of predefined queries, keyed by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil

from candleworks.plans import checks, market, transforms, warehouse
from candleworks.plans.common import Query


def discover_queries() -> dict[str, Query]:
    """Return every public function defined in the modules of the four query packages, keyed by name."""
    return {
        name: function
        for package in (warehouse, market, transforms, checks)
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
        for name, function in inspect.getmembers(
            importlib.import_module(module.name), inspect.isfunction
        )
        if function.__module__ == module.name and not name.startswith("_")
    }
