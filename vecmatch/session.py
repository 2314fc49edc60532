"""Session helpers: shipping this package to Python workers, and shared folders.

Operators that run NumPy inside tasks (``mapInArrow``, ``applyInPandas``)
need ``vecmatch`` importable on every executor.  ``ship_package`` zips the
package once per SparkContext and registers it with ``addPyFile``, which is
what ``spark-submit --py-files`` would do.

Jobs that must survive lost executors cut lineage into the shared folder the
cluster names in ``spark.checkpoint.dir``; ``checkpoint_dir`` reads it from the
session and only falls back to a fresh temporary folder in local mode.
"""

from __future__ import annotations

import io
import os
import tempfile
import threading
import uuid
import zipfile

from pyspark.sql import SparkSession

_shipped: set[str] = set()
_lock = threading.Lock()


def _package_root() -> str:
    return os.path.dirname(os.path.abspath(__file__))


def _package_zip() -> bytes:
    root = _package_root()
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zf:
        for dirpath, dirnames, filenames in os.walk(root):
            dirnames[:] = [d for d in dirnames if d != "__pycache__"]
            for name in filenames:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(dirpath, name)
                    zf.write(full, os.path.join("vecmatch", os.path.relpath(full, root)))
    return buffer.getvalue()


def _write_bytes(spark: SparkSession, path: str, data: bytes) -> None:
    """Write a small file to ``path`` through Hadoop's FileSystem (local or shared storage)."""
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(target, True)
    try:
        out.write(bytearray(data))
    finally:
        out.close()


def ship_package(spark: SparkSession) -> None:
    """Make ``vecmatch`` importable in Python workers of this session (idempotent).

    The package is zipped into the session's shared work folder and registered with
    ``addPyFile``, which copies it to every executor.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    with _lock:
        if app in _shipped:
            return
        archive = os.path.join(work_dir(spark, "pyfiles"), "vecmatch.zip")
        _write_bytes(spark, archive, _package_zip())
        sc.addPyFile(archive)
        _shipped.add(app)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Uses ``spark.checkpoint.dir`` (or the SparkContext's checkpoint folder).  When
    neither is set, a fresh temporary folder is used only in local mode; on a
    cluster this raises, because a machine-local folder would not be shared.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        folder = tempfile.mkdtemp(prefix="vecmatch-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", folder)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the checkpoint folder for the outputs of one job run."""
    return os.path.join(checkpoint_dir(spark), "vecmatch", f"{name}-{uuid.uuid4().hex[:12]}")


def materialize(df, name: str = "stage", options: dict | None = None):
    """Write ``df`` once as Parquet below the checkpoint folder and return the table read back.

    This cuts lineage like ``checkpoint()`` but computes the input only once, and later
    scans read columnar files; the folder lies in the shared checkpoint location, so a
    lost executor only costs re-reading it.  ``options`` are those of the Parquet writer.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.options(**(options or {})).parquet(path)
    return spark.read.parquet(path)
