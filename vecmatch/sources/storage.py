"""Small storage helpers: listing committed folders and versioned snapshot tables.

A folder counts as committed once Spark has written its ``_SUCCESS`` marker, so a
writer that stopped half-way leaves nothing that readers would take as complete.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, folder: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    return jvm, path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def number_of(name: str) -> int:
    """The number at the end of a part, round or version name; -1 if it has none."""
    digits = name[len(name.rstrip("0123456789")) :]
    return int(digits) if digits else -1


def table_stamp(spark: SparkSession, path: str) -> str:
    """Names, sizes and modification times of a table's files: it changes whenever the table does."""
    _, root, fs = _fs(spark, path)
    found = [(s.getPath().toString(), s.getLen(), s.getModificationTime()) for s in fs.listStatus(root)]
    return repr(sorted(found))


def is_folder(spark: SparkSession, path: str) -> bool:
    _, root, fs = _fs(spark, path)
    return bool(fs.exists(root) and fs.getFileStatus(root).isDirectory())


def committed_children(spark: SparkSession, folder: str, prefix: str) -> list[str]:
    """Names of sub-folders of ``folder`` starting with ``prefix`` that hold a ``_SUCCESS`` marker, by number."""
    jvm, root, fs = _fs(spark, folder)
    if not fs.exists(root):
        return []
    names = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith(prefix) and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            names.append(name)
    return sorted(names, key=lambda n: (number_of(n), n))


def children(spark: SparkSession, folder: str, prefix: str) -> list[str]:
    """Names in ``folder`` that start with ``prefix``."""
    _, root, fs = _fs(spark, folder)
    return [s.getPath().getName() for s in fs.listStatus(root) if s.getPath().getName().startswith(prefix)]


def exists(spark: SparkSession, folder: str) -> bool:
    _, path, fs = _fs(spark, folder)
    return bool(fs.exists(path))


class SnapshotTable:
    """A table kept as numbered snapshots ``v=00001``, ``v=00002``...; readers take the newest committed one.

    Writing a new snapshot never touches the previous one, so a stopped writer leaves the
    table at its last committed state.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def versions(self) -> list[int]:
        return [int(n.split("=", 1)[1]) for n in committed_children(self.spark, self.folder, "v=")]

    def latest(self) -> DataFrame | None:
        v = self.versions()
        return self.spark.read.parquet(os.path.join(self.folder, f"v={v[-1]:05d}")) if v else None

    def commit(self, df: DataFrame) -> int:
        v = self.versions()
        nxt = (v[-1] + 1) if v else 1
        df.write.mode("overwrite").parquet(os.path.join(self.folder, f"v={nxt:05d}"))
        return nxt
