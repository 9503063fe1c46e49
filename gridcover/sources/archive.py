"""Dashboard archive sink: one file per dashboard name, replaced atomically.

Written through a Python data source so the work runs on executors under Spark's commit
protocol. Each task writes its documents to a staging folder inside the archive; only when every
task has succeeded does the job commit move the staged files onto their final names. A rename
within one file system replaces the old file in one step, so readers see either the old or the
new document, never a partial one. A failed job removes its staged files and leaves the archive
as it was. Paths may be local or any URI that ``pyarrow.fs`` supports, provided every executor
reaches the same storage.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

FORMAT = "gridcover_archive"
STAGING = "_staging"


def _filesystem(path: str):
    from pyarrow import fs
    if "://" in path:
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), path


def path_exists(path: str) -> bool:
    """Whether a file or folder exists, at a local path or any URI that ``pyarrow.fs`` supports."""
    filesystem, own = _filesystem(path)
    return filesystem.get_file_info(own).type.name != "NotFound"


def safe_name(name: str) -> bool:
    """A plain file name: not empty, no folder separators, not '.' or '..'."""
    return bool(name) and "/" not in name and "\\" not in name and name not in (".", "..") \
        and "\x00" not in name


@dataclass
class StagedFiles(WriterCommitMessage):
    files: list[tuple[str, str]] = field(default_factory=list)


class ArchiveWriter(DataSourceWriter):
    def __init__(self, path: str, job: str):
        self.path = path
        self.job = job

    def write(self, iterator):
        from pyspark import TaskContext
        filesystem, root = _filesystem(self.path)
        stage = f"{root}/{STAGING}/{self.job}"
        filesystem.create_dir(stage, recursive=True)
        ctx = TaskContext.get()
        attempt = f"{ctx.partitionId()}-{ctx.attemptNumber()}" if ctx else uuid.uuid4().hex
        staged = []
        for row in iterator:
            name, document = row["dash_id"], row["document"]
            if not safe_name(name):
                raise ValueError(f"refusing to write archive file {name!r}")
            tmp = f"{stage}/{attempt}-{uuid.uuid4().hex}"
            with filesystem.open_output_stream(tmp) as out:
                out.write(document.encode("utf-8"))
            staged.append((tmp, f"{root}/{name}"))
        return StagedFiles(staged)

    def commit(self, messages):
        filesystem, root = _filesystem(self.path)
        for message in messages:
            for tmp, final in message.files:
                filesystem.move(tmp, final)
        filesystem.delete_dir(f"{root}/{STAGING}/{self.job}")

    def abort(self, messages):
        filesystem, root = _filesystem(self.path)
        filesystem.delete_dir(f"{root}/{STAGING}/{self.job}")


class ArchiveSource(DataSource):
    """``df.write.format("gridcover_archive").mode("append").save(folder)`` with columns
    ``dash_id, document``: each row becomes the file ``<folder>/<dash_id>``."""

    @classmethod
    def name(cls):
        return FORMAT

    def writer(self, schema, overwrite):
        return ArchiveWriter(self.options["path"], uuid.uuid4().hex)


def register(spark: SparkSession) -> None:
    spark.dataSource.register(ArchiveSource)


def write_archive(documents: DataFrame, path: str) -> None:
    """Write ``dash_id, document`` rows as files under ``path`` (one row per name)."""
    register(documents.sparkSession)
    _filesystem(path)[0].create_dir(_filesystem(path)[1], recursive=True)
    documents.select("dash_id", "document").write.format(FORMAT).mode("append").save(path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Archive files as ``dash_id, document, bytes`` (the file's size in bytes)."""
    from pyspark.sql import functions as F

    from gridcover.sources.template_files import read_whole_files
    files = read_whole_files(spark, path)
    return files.select(F.col("name").alias("dash_id"), F.col("content").alias("document"),
                        F.octet_length("content").cast("bigint").alias("bytes"))


def read_documents(names: DataFrame, path: str) -> DataFrame:
    """``dash_id, document`` of the archive files named by ``names`` (dash_id); names without a file give no row.

    Only these files are opened, whatever the size of the archive.
    """
    def opened(batches):
        import pyarrow as pa
        filesystem, root = _filesystem(path)
        for batch in batches:
            for name in batch.column("dash_id").to_pylist():
                if name is None or not safe_name(name):
                    continue
                try:
                    with filesystem.open_input_stream(f"{root}/{name}") as stream:
                        document = stream.read().decode("utf-8")
                except FileNotFoundError:
                    continue
                yield pa.RecordBatch.from_pydict({"dash_id": [name], "document": [document]})

    return names.select("dash_id").mapInArrow(opened, "dash_id string, document string")
