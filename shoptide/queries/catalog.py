"""Registry of all queries, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from shoptide.queries import (
    ads,
    behavior,
    feeds,
    items,
    logins,
    marketing,
    models,
    orders,
    payments,
    traffic,
    urls,
)


def collect_public_functions(*modules: ModuleType) -> dict[str, Callable]:
    """Return the public functions defined in ``modules``, keyed by name and excluding imports."""
    return {
        name: value
        for module in modules
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and name[0] != "_"
    }


QUERIES = collect_public_functions(
    feeds,
    items,
    urls,
    traffic,
    behavior,
    marketing,
    ads,
    logins,
    orders,
    payments,
    models,
)
