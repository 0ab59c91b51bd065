"""Jobs that write several tables at a time, each run in a numbered folder of its own.

Readers take the newest complete run, so a run that fails leaves the earlier tables
whole and two runs never mix. A run is complete once the table that it writes last
is. Old runs stay until whoever operates the job retires them.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from basketry.sources.workspace import list_folders, path_exists


def new_run(spark: SparkSession, root: str) -> str:
    """The folder of the next run under ``root``."""
    runs = list_folders(spark, root)
    return f"{root}/run-{int(runs[-1].removeprefix('run-')) + 1 if runs else 1:08d}"


def newest_run(spark: SparkSession, root: str, written_last: str) -> str | None:
    """The folder of the newest complete run under ``root``, if there is one."""
    complete = [run for run in list_folders(spark, root) if path_exists(spark, f"{root}/{run}/{written_last}/_SUCCESS")]
    return f"{root}/{complete[-1]}" if complete else None
