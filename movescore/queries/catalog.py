"""Catalog of all predefined queries, keyed by name."""

import inspect

from movescore.queries import (
    evaluation,
    exploration,
    inspection,
    modelling,
    preparation,
    publishing,
    upkeep,
)

QUERIES = {
    name: function
    for module in (
        preparation,
        modelling,
        publishing,
        upkeep,
        evaluation,
        exploration,
        inspection,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
