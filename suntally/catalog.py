"""Registry of all jobs by name, used by the CLI and by schedulers."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from suntally.plans import (
    audits,
    exports,
    ingest,
    loads,
    marts,
    replays,
    reports,
    series,
    settle,
    studies,
)
from suntally.streaming import forecasts, inbox, telemetry

BATCH_MODULES = (
    settle,
    series,
    replays,
    ingest,
    loads,
    marts,
    reports,
    exports,
    studies,
    audits,
)
STREAM_MODULES = (inbox, telemetry, forecasts)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (*BATCH_MODULES, *STREAM_MODULES)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}
