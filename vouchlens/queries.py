"""Registry of queries by name, used by the CLI and by tests that run against every query."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from vouchlens import streaming
from vouchlens.plans import (
    fraud,
    maintenance,
    models,
    network,
    profiling,
    programme,
    quality,
    report,
    steps,
    verdicts,
)

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    report,
    profiling,
    quality,
    verdicts,
    fraud,
    programme,
    network,
    models,
    maintenance,
    streaming,
    steps,
)

QUERIES: dict[str, Query] = {
    name: getattr(package, name) for package in PACKAGES for name in package.__all__
}
