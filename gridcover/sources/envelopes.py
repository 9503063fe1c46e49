"""Request envelopes delivered as JSON-lines files, read in batch or as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcover.sources.tables import REQUESTS_SCHEMA


def read_request_envelopes(spark: SparkSession, path: str, streaming: bool = False,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Envelopes ``request_id, message_id, publish_time, data`` under the declared schema.

    Nothing is inferred; ``publish_time`` is ISO-8601 text with an offset. As a stream, files
    added to the folder later are picked up once each.
    """
    # ISO-8601 publish times with any offset or 'Z' and up to six fraction digits parse by default.
    options = {"mode": "PERMISSIVE"}
    if streaming:
        reader = spark.readStream.schema(REQUESTS_SCHEMA).options(**options)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.json(path)
    return spark.read.schema(REQUESTS_SCHEMA).options(**options).json(path)


def read_envelope_lines(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the lines that arrive in the folder ``path``, each parsed as an envelope.

    Adds ``line``, the text of a line that is no envelope: no JSON object, or one without a request id.
    Its other columns are NULL. For envelopes ``line`` is NULL. Empty lines are skipped.
    """
    reader = spark.readStream.schema("value string")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.text(path).where(F.trim("value") != "")
    parsed = lines.select("value", F.when(F.ltrim("value").startswith("{"), F.from_json(
        "value", REQUESTS_SCHEMA, {"mode": "PERMISSIVE"})).alias("envelope"))
    return parsed.select("envelope.*", F.when(F.col("envelope.request_id").isNull(), F.col("value")).alias("line"))
