"""Registry of query functions, keyed by name."""

import inspect

from flatworth.queries import (
    feed,
    model_selection,
    serving,
    snapshots,
    tables,
    training,
)

QUERIES = {
    name: function
    for module in (
        feed,
        snapshots,
        tables,
        training,
        model_selection,
        serving,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if inspect.getmodule(function) is module and not name.startswith("_")
}
