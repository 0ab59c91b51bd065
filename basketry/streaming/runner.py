"""Starting and finishing streaming queries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType


def read_landing(spark: SparkSession, landing: str, schema: StructType, fmt: str = "parquet",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files arriving in ``landing``, under a declared schema."""
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(landing)


def run_batches(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str,
                output_mode: str = "append", name: str | None = None) -> StreamingQuery:
    """Process everything available now, batch by batch, then stop.

    ``handle(batch, batch_id)`` must be idempotent per ``batch_id``: after a
    failure Spark replays the last batch with the same id.
    """
    writer = (stream.writeStream.outputMode(output_mode).foreachBatch(handle)
              .option("checkpointLocation", checkpoint).trigger(availableNow=True))
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    return query
