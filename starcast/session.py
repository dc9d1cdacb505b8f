"""SparkSession setup with the configuration that the jobs are tuned for."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if it requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Above 2,000 partitions, map tasks otherwise report average block sizes, which hides skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Running aggregations have no watermark, so keep their state on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str = "starcast", extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Start or join a session. Master, memory and `spark.checkpoint.dir` come from the cluster."""
    conf = {**SETTINGS, **(extra_conf or {})}
    return SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session configuration, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    conf_to_restore = {
        key: old_value
        for key, old_value in original_conf.items()
        if old_value != values[key]
    }
    for key in conf_to_restore:
        spark.conf.set(key, values[key])
    try:
        yield
    finally:
        for key, old_value in conf_to_restore.items():
            if old_value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, old_value)
