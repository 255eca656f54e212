"""A SparkSession configured for the load and the analyses."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the jobs rely on: UTC session time, adaptive execution (partition
# coalescing, skew-join splitting, broadcast of small sides by measured size), and
# ANSI-mode casts (the jobs use try_cast where a value may not parse).
DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app: str = "weekpanel", master: str | None = None, **conf: str) -> SparkSession:
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULTS, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()
