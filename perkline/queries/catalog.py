"""Catalog of built-in queries for the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from typing import get_type_hints

from pyspark.sql import DataFrame, SparkSession

from perkline.queries import (
    cohort,
    exports,
    extracts,
    features,
    pipelines,
    reports,
    segments,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (extracts, exports, cohort, features, segments, reports, pipelines, streams)
_SIGNATURE = {"spark": SparkSession, "sf_dir": str, "return": DataFrame}


def all_queries() -> list[Query]:
    """Return all functions with the query signature, ordered by module from extracts to streams."""
    return [
        function
        for module in _MODULES
        for _, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and get_type_hints(function) == _SIGNATURE
    ]
