"""SparkSession setup and the default configuration that the library's query plans rely on."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_RUNTIME_DEFAULTS = {
    # Without this, AQE skips skew join optimization whenever it would introduce an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer a shuffled hash join to a sort-merge join when every partition on one side is within this size at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Let iterative jobs reuse the same generated class from the codegen cache across iterations.
    "spark.sql.codegen.useIdInClassName": "false",
}

_STARTUP_DEFAULTS = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def _set_missing_conf(spark: SparkSession, defaults: Mapping[str, str]) -> list[str]:
    missing_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, defaults[key])
    return missing_keys


def apply_session_defaults(spark: SparkSession) -> SparkSession:
    """Apply the library's default configuration to a session without overriding existing values."""
    _set_missing_conf(spark, _RUNTIME_DEFAULTS)
    return spark


@contextmanager
def options(spark: SparkSession, more: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply the library's defaults and the options in `more` without overriding existing values."""
    applied_keys = _set_missing_conf(spark, {**_RUNTIME_DEFAULTS, **more})
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def get_or_create_session(
    app_name: str = "footfall", config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The master URL and resources come from `config` or spark-submit."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_STARTUP_DEFAULTS, **(config or {})}
    )
    return apply_session_defaults(builder.getOrCreate())
