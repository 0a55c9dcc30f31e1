"""Catalog of the named queries available to the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from codeweft.plans import (
    analytics,
    auditing,
    discovery,
    log,
    merging,
    parsing,
    publishing,
    streams,
)

type Query = Callable[[SparkSession, str], DataFrame]


def get_named_queries() -> dict[str, Query]:
    """Return the public functions of the plan modules, keyed by name."""
    return {
        name: member
        for module in (
            discovery,
            parsing,
            publishing,
            log,
            merging,
            streams,
            auditing,
            analytics,
        )
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
