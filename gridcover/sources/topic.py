"""File-backed message topic: one UTF-8 line per message, a folder per project and topic.

Each publishing batch writes into its own folder ``batch=<id>``, replacing it whole, so a retried
batch republishes the same messages instead of adding copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def publish(messages: DataFrame, path: str, batch_id: str | int) -> None:
    """Write ``project_id, topic, value`` rows as messages of batch ``batch_id``."""
    (messages.select("project_id", "topic", "value")
     .write.mode("overwrite").partitionBy("project_id", "topic")
     .text(f"{path}/batch={batch_id}"))


_LINES = "value string, batch string, project_id string, topic string"


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """All published messages as ``project_id, topic, value``."""
    return spark.read.schema(_LINES).text(path).select("project_id", "topic", "value")


def messages_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The messages of all projects as a stream of ``project_id, topic, value``, each message once.

    The reader's checkpoint remembers the files it has read. A batch that is published again after it was
    read arrives again.
    """
    reader = spark.readStream.schema(_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(path).select("project_id", "topic", "value")
