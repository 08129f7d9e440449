"""Spark session settings the jobs are designed for."""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

# Adaptive execution re-plans at every shuffle: it merges small partitions,
# splits skewed join partitions and turns a join into a broadcast only when
# the measured side is small. Stamps are wall-clock UTC without a zone.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
}

# Bytes of shuffled data per partition the partition count is sized for.
TARGET_PARTITION_BYTES = 128 * 1024 * 1024


# More partitions than this cost the driver more memory for their locations than they save the
# executors: above it, partitions grow instead and spill to disk.
MAX_PARTITIONS = 20_000


def shuffle_partitions_for(
    shuffled_bytes: int, target_bytes: int = TARGET_PARTITION_BYTES, floor: int = 8, ceiling: int = MAX_PARTITIONS
) -> int:
    """Initial shuffle partitions for a job whose largest shuffle moves ``shuffled_bytes``.

    Sized for ``target_bytes`` per partition within ``floor`` and ``ceiling``; adaptive execution then
    merges partitions of the smaller shuffles.
    """
    return min(ceiling, max(floor, math.ceil(shuffled_bytes / target_bytes)))


def configure(spark: SparkSession, shuffled_bytes: int | None = None) -> SparkSession:
    """Apply :data:`RECOMMENDED_CONF`, and size shuffles when the bytes of the largest one are known."""
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)
    if shuffled_bytes is not None:
        n = str(shuffle_partitions_for(shuffled_bytes))
        spark.conf.set("spark.sql.shuffle.partitions", n)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", n)
    return spark


def local_session(cores: int = 8, app: str = "kpiforge") -> SparkSession:
    """A local session for development and tests, with the web UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.driver.memory", "8g")
    )
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()
