"""Small file operations on shared storage, through Hadoop's file system.

Manifests, job status files and completion markers live beside the tables
they describe, on whatever storage the path names: a local disk, HDFS or an
object store.  Going through the session's Hadoop file system keeps them on
that same storage with the same credentials; Python's own file calls would
only ever see the driver's disk.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _jvm(spark: SparkSession):
    return spark.sparkContext._jvm


def _conf(spark: SparkSession):
    return spark.sparkContext._jsc.hadoopConfiguration()


def _fs_path(spark: SparkSession, path: str):
    p = _jvm(spark).org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(_conf(spark)), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def folder_state(spark: SparkSession, path: str) -> str:
    """Name, size and time of change of every file below a folder, one a line; changes whenever a file does."""
    fs, p = _fs_path(spark, path)
    found, lines = fs.listFiles(p, True), []
    while found.hasNext():
        f = found.next()
        lines.append(f"{f.getPath()} {f.getLen()} {f.getModificationTime()}")
    return "\n".join(sorted(lines))


def make_dirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs_path(spark, path)
    fs.mkdirs(p)


def read_text(spark: SparkSession, path: str) -> str | None:
    """The whole file as UTF-8 text, or None when it does not exist."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return None
    jvm = _jvm(spark)
    stream = fs.open(p)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Replace ``path`` with ``text`` in one step.

    The text is written to a fresh sibling file and then renamed over the
    target, so a reader sees either the old or the new content, never a
    partial file.
    """
    jvm = _jvm(spark)
    fs, dst = _fs_path(spark, path)
    tmp = jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex[:12]}.tmp")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    hadoop_fs = jvm.org.apache.hadoop.fs
    ctx = hadoop_fs.FileContext.getFileContext(dst.toUri(), _conf(spark))
    opts = spark.sparkContext._gateway.new_array(hadoop_fs.Options.Rename, 1)
    opts[0] = hadoop_fs.Options.Rename.OVERWRITE
    ctx.rename(fs.makeQualified(tmp), fs.makeQualified(dst), opts)
