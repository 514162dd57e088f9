"""Run a ``foreachBatch`` handler over a file stream until all available files are processed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType


def file_stream(spark: SparkSession, path: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """Parquet files arriving in ``path`` as a stream under a declared schema."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(path)


def run_batches(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                name: str | None = None, wait: bool = True) -> StreamingQuery:
    """Process everything available now through ``handler`` (restartable from ``checkpoint``)."""
    writer = (stream.writeStream.foreachBatch(handler)
              .option("checkpointLocation", checkpoint).trigger(availableNow=True))
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    if wait:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query
