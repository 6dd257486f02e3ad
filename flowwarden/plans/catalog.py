"""Registry of all jobs by name, for the CLI and schedulers."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from flowwarden.plans import (
    alerts,
    captures,
    detection,
    estimates,
    features,
    flows,
    ingest,
    model,
    packets,
    replays,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        captures,
        packets,
        ingest,
        flows,
        features,
        model,
        detection,
        replays,
        alerts,
        estimates,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
