"""A SparkSession configured for these jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Adaptive execution: coalesces small shuffle partitions and splits skewed
# join partitions at run time. Tasks that write a table in folders keep a file
# open for each folder, so they need not sort (and spill) their rows first.
# Safe to apply to an existing session.
JOB_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.maxConcurrentOutputFileWriters": "128",
}

# For sessions built here: render event instants in UTC. The jobs compute
# the same results in any session time zone; only the display changes.
RECOMMENDED_CONF = {**JOB_CONF, "spark.sql.session.timeZone": "UTC"}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the job settings to an existing session (time zone untouched)."""
    for key, value in JOB_CONF.items():
        spark.conf.set(key, value)
    return spark


def get_or_create(master: str | None = None, app_name: str = "clickflow", **conf: str) -> SparkSession:
    """Build (or reuse) a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
