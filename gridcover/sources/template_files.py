"""Dashboard templates stored as whole JSON files, one row per file.

Spark's file sources drop zero-length files, but an empty template file must come back as an
empty string. So templates are read through a small Python data source: the folder listing
(names only) is split into input partitions, and executors read the files' bytes.
"""

from __future__ import annotations

import fnmatch

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

FORMAT = "gridcover_whole_files"
FILES_PER_PARTITION = 64


def _filesystem(path: str):
    from pyarrow import fs
    if "://" in path:
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), path


class _Files(InputPartition):
    def __init__(self, paths: list[str]):
        super().__init__(paths)
        self.paths = paths


class WholeFilesReader(DataSourceReader):
    def __init__(self, path: str, pattern: str):
        self.path = path
        self.pattern = pattern

    def partitions(self):
        from pyarrow import fs
        filesystem, root = _filesystem(self.path)
        infos = filesystem.get_file_info(fs.FileSelector(root, recursive=False))
        names = sorted(i.path for i in infos if i.type == fs.FileType.File
                       and fnmatch.fnmatchcase(i.base_name, self.pattern))
        chunks = [names[i:i + FILES_PER_PARTITION] for i in range(0, len(names), FILES_PER_PARTITION)]
        return [_Files(c) for c in chunks] or [_Files([])]

    def read(self, partition):
        filesystem, _ = _filesystem(self.path)
        for name in partition.paths:
            with filesystem.open_input_stream(name) as stream:
                yield name.rsplit("/", 1)[-1], stream.read().decode("utf-8")


class WholeFilesSource(DataSource):
    """``spark.read.format("gridcover_whole_files").option("pattern", "*.json").load(folder)``:
    one row ``(name, content)`` per file directly in ``folder``."""

    @classmethod
    def name(cls):
        return FORMAT

    def schema(self):
        return "name string, content string"

    def reader(self, schema):
        return WholeFilesReader(self.options["path"], self.options.get("pattern", "*"))


def read_whole_files(spark: SparkSession, path: str, pattern: str = "*") -> DataFrame:
    """``name, content``: each file directly in ``path`` and its whole UTF-8 text, whatever its name."""
    spark.dataSource.register(WholeFilesSource)
    return spark.read.format(FORMAT).option("pattern", pattern).load(path)


def read_template_files(spark: SparkSession, path: str, pattern: str = "*") -> DataFrame:
    """``template_name, template``: each file's name and its whole text, unchanged."""
    return read_whole_files(spark, path, pattern).selectExpr("name AS template_name",
                                                             "content AS template")
