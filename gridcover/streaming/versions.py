"""Results kept per measurement table, or per other key, while a stream runs, in a bounded number of folders.

Each key has two folders that take turns: a batch that touches the key writes its rows anew into the
one that doesn't hold the newest version. So the version before a batch stays readable until a later batch
has succeeded, and a batch that is retried starts from the same version and writes to the same folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcover.constants import KEY
from gridcover.sources.archive import path_exists

_SLOT = "slot"


class TableVersions:
    """The newest rows of every key under ``path``; ``columns`` is their schema without the key's text columns."""

    def __init__(self, spark: SparkSession, path: str, columns: str, keys: Sequence[str] = KEY):
        self._spark, self._path, self._columns, self._keys = spark, path, columns, list(keys)

    def _stored(self, keys: DataFrame | None, before: int | None) -> DataFrame:
        schema = f"{self._columns}, is_row boolean, batch_id bigint, {', '.join(f'{k} string' for k in self._keys)}, {_SLOT} int"
        if not path_exists(self._path):
            return self._spark.createDataFrame([], schema)
        rows = self._spark.read.schema(schema).parquet(self._path)
        if keys is not None:
            # Only the partitions of these keys are read.
            rows = rows.join(keys, self._keys, "left_semi")
        return rows if before is None else rows.where(F.col("batch_id") < before)

    def read(self, keys: DataFrame | None = None, before: int | None = None) -> DataFrame:
        """The key and the columns of the newest version of each key, or of the newest one before a batch."""
        rows = self._stored(keys, before)
        newest = rows.groupBy(*self._keys).agg(F.max("batch_id").alias("batch_id"))
        return rows.where("is_row").join(newest, [*self._keys, "batch_id"], "left_semi").drop("is_row", "batch_id", _SLOT)

    def write(self, rows: DataFrame, touched: DataFrame, batch_id: int) -> None:
        """Make ``rows`` the newest version of the ``touched`` keys, some of which may have no rows."""
        slots = self._stored(touched, batch_id).groupBy(*self._keys).agg(F.max_by(_SLOT, "batch_id").alias("newest"))
        # Every touched key gets a row that only marks its version.
        marked = rows.withColumn("is_row", F.lit(True)).unionByName(
            touched.select(*self._keys).withColumn("is_row", F.lit(False)), allowMissingColumns=True)
        (marked.withColumn("batch_id", F.lit(batch_id).cast("bigint")).join(slots, self._keys, "left")
         .withColumn(_SLOT, F.when(F.col("newest") == 0, 1).otherwise(0)).drop("newest")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*self._keys, _SLOT).parquet(self._path))
