"""Registry of the built-in queries by name, used by the CLI."""

import inspect

from rowcast.plans import (
    archive,
    audits,
    batch_scoring,
    deliveries,
    evaluation,
    features,
    handover,
    preparation,
    publishing,
    rehearsals,
    splits,
    streams,
    training,
)
from rowcast.plans.inputs import Query

# Listed in pipeline order.
_MODULES = (
    deliveries,
    preparation,
    splits,
    features,
    training,
    batch_scoring,
    handover,
    evaluation,
    publishing,
    streams,
    rehearsals,
    audits,
    archive,
)

# Every public function of these modules is a query.
QUERIES: dict[str, Query] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def describe_queries() -> str:
    """Return one line per query with its name and the first line of its docstring."""
    summaries = {
        name: inspect.getdoc(query).splitlines()[0] for name, query in QUERIES.items()
    }
    return "\n".join(f"  {name}: {summary}" for name, summary in summaries.items())
