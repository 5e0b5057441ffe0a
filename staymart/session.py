"""Spark session setup. The default settings tune performance; job results don't depend on them."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Applies only to sizes measured at runtime; planner estimates still use Spark's lower default.
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # One load generates several hundred classes. Caching them all lets the next load reuse the JIT-compiled code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # With isolation enabled, each cloned session gets its own class loader and repeats code generation.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a call site for every column operation makes plans much slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("staymart").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_conf_bytes(spark: SparkSession, key: str) -> int:
    """Return the value of a size setting, such as ``64m``, in bytes."""
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", spark.conf.get(key).strip().lower()
    ).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)


@contextmanager
def with_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply session settings to the queries started inside the block."""
    # Skip settings that already have the requested value, so overlapping blocks can't restore each other's values.
    previous_values = {
        key: current
        for key, value in settings.items()
        if (current := spark.conf.get(key, None)) != value
    }
    try:
        for key in previous_values:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
