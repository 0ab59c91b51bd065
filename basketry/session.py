"""A SparkSession with the settings the reports are written for."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job relies on: timestamps carry no zone, so the session zone
# is pinned; adaptive execution re-plans joins and splits skewed partitions.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Merge small shuffle partitions up to the advisory size instead of
    # keeping one per core: fewer, fuller tasks.
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "basketry",
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """Create or reuse a session with the defaults above plus ``conf``.

    ``master`` is left to ``spark-submit`` when not given. Keyword names use
    underscores for dots, e.g. ``spark_driver_memory="8g"``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update({k.replace("_", "."): v for k, v in conf.items()})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
