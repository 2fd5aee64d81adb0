"""Registry of built-in queries for the command line."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from matchlake.queries import (
    audits,
    champions,
    gold,
    ingestion,
    match_details,
    models,
    players,
    silver,
    streams,
)
from matchlake.queries.steps import aggregation, selection, storage, validation

Query = Callable[[SparkSession, str], DataFrame]

_JOB_MODULES = (ingestion, silver, gold, streams)
_REPORT_MODULES = (audits, champions, match_details, players, models)
_STEP_MODULES = (selection, validation, aggregation, storage)


def all_queries() -> dict[str, Query]:
    """Return the query modules' public functions, keyed by name in definition order."""
    return {
        name: member
        for module in (*_JOB_MODULES, *_REPORT_MODULES, *_STEP_MODULES)
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
