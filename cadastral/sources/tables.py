"""Versioned table storage on plain files: overwrite without losing the old table.

A table lives in a folder.  Each write goes to a fresh version folder
``<table>/_v<stamp>-<id>`` and, only after Spark has committed it, the small
pointer file ``<table>/_current`` is replaced to name it.  Readers follow
the pointer, so they see either the previous complete table or the new one,
never a partial write; a failed or interrupted write leaves the previous
version readable, and nothing is deleted before the new data is written.
Old versions stay in place (they are the table's history) until the owner
removes them.  The folder names start with ``_`` so that a plain Spark scan
of the table folder never mixes versions.

Pointer replacement uses Hadoop's ``FileContext.rename(..., OVERWRITE)``,
which is atomic on HDFS and local file systems.  Any Spark file format can
be used (``parquet`` by default); ``delta`` works where its package is
installed.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

POINTER = "_current"


def _jvm_fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark._jsc.hadoopConfiguration()
    return jvm, hpath, hpath.getFileSystem(conf), conf


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme of the storage that Spark itself would write it to."""
    _, hpath, fs, _ = _jvm_fs(spark, path)
    return fs.makeQualified(hpath).toString()


def current_version(spark: SparkSession, table_path: str) -> str | None:
    """Folder of the current version of a table, or None if it has none."""
    jvm, root, fs, _ = _jvm_fs(spark, table_path)
    pointer = jvm.org.apache.hadoop.fs.Path(root, POINTER)
    if not fs.exists(pointer):
        return None
    stream = fs.open(pointer)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        name = reader.readLine()
    finally:
        stream.close()
    return f"{table_path.rstrip('/')}/{name.strip()}"


def _publish(spark: SparkSession, table_path: str, version: str) -> None:
    jvm, root, fs, conf = _jvm_fs(spark, table_path)
    tmp = jvm.org.apache.hadoop.fs.Path(root, f"{POINTER}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray((version + "\n").encode("utf-8")))
    finally:
        out.close()
    fc = jvm.org.apache.hadoop.fs.FileContext.getFileContext(root.toUri(), conf)
    options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    options[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    fc.rename(tmp, jvm.org.apache.hadoop.fs.Path(root, POINTER), options)


def table_overwrite(df: DataFrame, table_path: str, fmt: str = "parquet",
                    options: dict[str, str] | None = None, partition_by: tuple[str, ...] = ()) -> str:
    """Write ``df`` as the new version of the table at ``table_path``, in folders by ``partition_by``.

    Returns the version folder.  Runs the write (an action)."""
    spark = df.sparkSession
    version = f"_v{time.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:12]}"
    target = f"{table_path.rstrip('/')}/{version}"
    writer = df.write.format(fmt).mode("errorifexists").partitionBy(*partition_by)
    if options:
        writer = writer.options(**options)
    writer.save(target)
    _publish(spark, table_path, version)
    return target


def table_scan(spark: SparkSession, table_path: str, fmt: str = "parquet") -> DataFrame:
    """Read the current version of a table (or a plain folder without versions)."""
    current = current_version(spark, table_path)
    return spark.read.format(fmt).load(current or table_path)
