"""Taking in events as a stream, each micro-batch once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from strata.schemas import EVENTS


def arriving_events(spark: SparkSession, source: str, files_per_trigger: int | None = None) -> DataFrame:
    """The events table as a stream (a folder or a glob of Parquet files)."""
    reader = spark.readStream.schema(EVENTS)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source)


class EventLog:
    """Events stored as they arrive.  The file sink commits every micro-batch once, also when it is replayed."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def start(self, events: DataFrame, available_now: bool = True) -> StreamingQuery:
        writer = (events.writeStream.format("parquet").option("path", f"{self.root}/log")
                  .option("checkpointLocation", f"{self.root}/checkpoint"))
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()

    def events(self) -> DataFrame:
        return self.spark.read.schema(EVENTS).parquet(f"{self.root}/log")
