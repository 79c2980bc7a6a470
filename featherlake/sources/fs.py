"""Folder listing through the Hadoop FileSystem API, so the same code works on local disk,
HDFS or object stores. Only directory names travel to the driver, never data."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _resolve(spark, path)
    return bool(fs.exists(hpath))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, hpath = _resolve(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path``; an absent folder has none."""
    fs, hpath = _resolve(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory())


def data_file_names(spark: SparkSession, path: str) -> set[str]:
    """Names of the visible files directly inside ``path``."""
    fs, hpath = _resolve(spark, path)
    if not fs.exists(hpath):
        return set()
    return {st.getPath().getName() for st in fs.listStatus(hpath)
            if st.isFile() and not st.getPath().getName().startswith(("_", "."))}


def size(spark: SparkSession, path: str) -> int:
    """Bytes of all files below ``path``."""
    fs, hpath = _resolve(spark, path)
    return fs.getContentSummary(hpath).getLength()
