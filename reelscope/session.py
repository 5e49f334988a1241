"""Where intermediate tables and checkpoints live.

Jobs cut lineage and persist intermediate tables under the checkpoint folder
that the cluster names in ``spark.checkpoint.dir``.  The setting is read from
the session; only a local session with no setting gets a private folder.
"""

from __future__ import annotations

import gc
import hashlib
import os
import sys
import tempfile
import time
import uuid

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

_LOCAL_ROOTS: dict[str, str] = {}
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# PySpark tells the JVM once a second which of its objects Python has let go.
LET_GO_SECONDS = 2


def ship_with_tasks(module_name: str) -> None:
    """Pickle a module's functions by value, so tasks run them without the package installed.

    Modules whose functions run inside Python workers (UDF bodies and their
    helpers) call this once at import.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting one only for local sessions."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a shared folder for checkpoints"
            )
        app = sc.applicationId
        root = _LOCAL_ROOTS.get(app)
        if root is None:
            root = tempfile.mkdtemp(prefix="reelscope-ckpt-")
            _LOCAL_ROOTS[app] = root
    sc.setCheckpointDir(root)
    got = sc.getCheckpointDir()
    return (got or root).rstrip("/")


def workspace(spark: SparkSession, *parts: str) -> str:
    """A folder for tables this library keeps, under the folder that ``spark.checkpoint.dir`` names.

    It is the same in every application, so a stopped run can be taken up by
    the next one; without the setting it lasts as long as the session's
    checkpoints.  The library version is part of the path, so tables of an
    older version are never taken for this version's results.
    """
    from reelscope import __version__
    root = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)
    return "/".join([root.rstrip("/"), "reelscope", __version__, *parts])


def scratch(spark: SparkSession, name: str) -> str:
    """A new folder for one run's passing tables, among the session's own checkpoints."""
    return "/".join([checkpoint_root(spark), "reelscope", name, uuid.uuid4().hex])


def fingerprint(*values: object) -> str:
    """Short stable name for a set of inputs, used to key persisted tables."""
    text = "\x1f".join(str(v) for v in values)
    return hashlib.sha1(text.encode("utf-8")).hexdigest()[:16]


def input_fingerprint(spark: SparkSession, path: str) -> str:
    """Fingerprint of an input by its path and the name, size and time of every file in it, on any file system."""
    jpath, fs = _fs_path(spark, path)
    files = []
    if fs.exists(jpath):
        found = fs.listFiles(jpath, True)
        while found.hasNext():
            status = found.next()
            files.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
    return fingerprint(path, *sorted(files))


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when the path exists on the session's file system."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath, jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder; only for folders that the calling run has written itself."""
    jpath, fs = _fs_path(spark, path)
    fs.delete(jpath, True)


def free_shuffle_files(spark: SparkSession, wait: bool = False) -> None:
    """Delete the shuffle files of frames and models that are no longer used.

    Spark does so when the driver collects its garbage, which can take half an
    hour by itself.  Files of what was let go just now may stay until the next
    call, unless this one is to ``wait`` until the JVM knows of it.
    """
    gc.collect()
    if wait:
        time.sleep(LET_GO_SECONDS)
    spark.sparkContext._jvm.System.gc()


def write_small_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (a few lines of metadata) straight from the driver."""
    jpath, fs = _fs_path(spark, path)
    out = fs.create(jpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_small_text(spark: SparkSession, path: str) -> str | None:
    """Read a small text file written by write_small_text, or None if absent."""
    jpath, fs = _fs_path(spark, path)
    if not fs.exists(jpath):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(jpath)
    try:
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write df as parquet (replacing what was there) and return the table read back."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    # The writer's schema, so an empty result (no data files) reads back empty.
    return df.sparkSession.read.schema(df.schema).parquet(path)


def keep(df: DataFrame, name: str) -> DataFrame:
    """Write df once, as compressed parquet beside the session's checkpoints, and return the table read back.

    Shuffle files of the write are deleted as soon as it ends, since the table replaces them.
    """
    spark = df.sparkSession
    before = spark.conf.get(FREE_SHUFFLES)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        return write_table(df, scratch(spark, name))
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
