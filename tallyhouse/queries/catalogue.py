"""Registry of built-in jobs by name, collected from the public functions of the job modules."""

import inspect

from tallyhouse.queries import (
    balances,
    categories,
    investments,
    quality,
    rates,
    spending,
    statements,
    streams,
)

BUILTIN_JOBS = {
    name: function
    for module in (
        balances,
        categories,
        investments,
        quality,
        rates,
        spending,
        statements,
        streams,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
