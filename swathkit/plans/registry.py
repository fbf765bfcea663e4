"""Registry of plans by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from swathkit.plans import (
    archive,
    catalog,
    colors,
    coverage,
    learning,
    orbits,
    pairs,
    plots,
    products,
    readers,
    regions,
    search,
    streams,
)

# Listed in pipeline order.
_MODULES = ()

PLANS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
    and not name.startswith("_")
    and "data_dir" in inspect.signature(function).parameters
}
