"""The offline store: feature histories as one Hive-partitioned Parquet dataset.

Layout: ``<root>/feature_name=<feature>/date=<YYYY-MM-DD>/part-*.parquet``. Data files hold
``entity_id``, the value columns, ``timestamp`` and ``seq``; ``feature_name`` and ``date``
come from the folder names. Filters on either prune whole folders before any file is opened,
and rows inside a file are sorted by entity so Parquet row-group
statistics skip most of a day for entity lookups.

A feature's day is replaced as a unit: dynamic partition overwrite rewrites exactly the
(feature, day) folders present in the written rows and leaves every other day alone. A day
the caller declares replaced but that has no rows becomes an empty day.

Every write also brings the store's statistics up to date: one row per feature and day with its row
count, beside the data in ``.statistics``. Reports on what the store holds read those rows only.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
import datetime as dt

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featherlake.session import settings
from featherlake.sources import change_sets, fs
from featherlake.sources.schemas import FEATURE_HISTORY

PARTITION_COLUMNS = ("feature_name", "date")
# Rows are counted while they are written, exactly for up to this many folders in one write; beyond
# that all folders are counted afterwards.
COUNTED_FOLDERS = 100_000
STATISTICS_SCHEMA = "feature_name string, date date, row_count bigint"
# Small writes are still spread over tasks, since each creates many folders.
SMALL_TASKS = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k"}


def partition_path(root: str, feature: str, day: dt.date | str) -> str:
    return f"{root.rstrip('/')}/feature_name={feature}/date={day}"


def _data_schema(schema: T.StructType) -> T.StructType:
    return T.StructType([f for f in schema.fields if f.name not in PARTITION_COLUMNS])


def write_days(df: DataFrame, root: str, replaced: Iterable[tuple[str, dt.date | str]] = ()) -> None:
    """Replace the (feature, day) partitions present in ``df``; leave all others untouched.

    ``replaced`` lists (feature, day) pairs that must be replaced even when ``df`` has no
    rows for them; those become empty days. Rows are rebalanced by (feature_name, date): a small
    day gives one file whatever the number of shuffle partitions, and adaptive execution spreads
    a large day over several tasks, also where one entity wrote most of it. Every task sorts its
    rows by entity.
    """
    spark = df.sparkSession
    replaced = [(feature, str(day)) for feature, day in replaced]
    before = {pair: fs.data_file_names(spark, partition_path(root, *pair)) for pair in replaced}
    written = Observation()
    rows = F.expr(f"approx_top_k(concat(string(date), '/', feature_name), {COUNTED_FOLDERS}, {COUNTED_FOLDERS})")
    with settings(spark, SMALL_TASKS):
        (df.observe(written, rows.alias("rows"))
           .hint("rebalance", "feature_name", "date")
           .sortWithinPartitions("feature_name", "date", "entity_id")
           .write.mode("overwrite")
           .option("partitionOverwriteMode", "dynamic")
           .partitionBy(*PARTITION_COLUMNS)
           .parquet(root))
    schema = _data_schema(df.schema)
    for pair in replaced:
        path = partition_path(root, *pair)
        after = fs.data_file_names(spark, path)
        if after == before[pair] and (after or not fs.exists(spark, path)):
            # no rows for this day in the write: replace the day with an empty one
            spark.createDataFrame([], schema).write.mode("overwrite").parquet(path)
    try:
        counts = {tuple(r["item"].split("/", 1)): r["count"] for r in written.get["rows"]}
    except Py4JJavaError:  # nothing is observed where the plan turns out to be empty
        counts = {}
    if len(counts) == COUNTED_FOLDERS:
        recount(spark, root)
    else:
        _record(spark, root, {(day, name): 0 for name, day in replaced} | counts)


def _record(spark: SparkSession, root: str, counts: Mapping[tuple[str, str], int]) -> None:
    """Put the row counts of (day, feature) folders into the statistics."""
    if counts:
        rows = spark.createDataFrame([(name, day, n) for (day, name), n in counts.items()],
                                     "feature_name string, date string, row_count bigint").coalesce(1)
        change_sets.update(rows.withColumn("date", F.col("date").cast("date")), f"{root.rstrip('/')}/.statistics",
                           PARTITION_COLUMNS)


def recount(spark: SparkSession, root: str) -> None:
    """Count the rows of every folder anew: for a store that was written without statistics, or after
    a write that was cut off before it could count. Parquet keeps row counts in its footers, so no
    column data is read."""
    found = read_store(spark, root, T.StructType([T.StructField("feature_name", T.StringType()),
                                                  T.StructField("date", T.DateType())]))
    counts = found.groupBy("feature_name", "date").agg(F.count(F.lit(1)).alias("row_count"))
    gone = statistics(spark, root).select("feature_name", "date", F.lit(0).cast("bigint").alias("row_count"))
    change_sets.update(change_sets.overlay(gone, counts, PARTITION_COLUMNS), f"{root.rstrip('/')}/.statistics",
                       PARTITION_COLUMNS)


def statistics(spark: SparkSession, root: str) -> DataFrame:
    """``feature_name, date, row_count`` of every day written so far, empty ones with 0."""
    return change_sets.read(spark, f"{root.rstrip('/')}/.statistics", PARTITION_COLUMNS, STATISTICS_SCHEMA)


def bulk_load(history: DataFrame, root: str) -> None:
    """Load a long history table (e.g. an export of another store) into the store layout."""
    write_days(history.where(F.col("feature_name").isNotNull() & F.col("date").isNotNull()), root)


def read_store(spark: SparkSession, root: str,
               schema: T.StructType | None = FEATURE_HISTORY) -> DataFrame:
    """All features and days. With a schema (normally the catalog's), files written before a
    column existed read it as NULL; without one, file schemas are merged."""
    reader = spark.read.option("basePath", root)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("mergeSchema", "true")
    return reader.parquet(root)


def read_feature(spark: SparkSession, root: str, feature: str,
                 schema: T.StructType | None = FEATURE_HISTORY) -> DataFrame:
    """One feature's history, all days; other features' folders are listed but not read."""
    return read_store(spark, root, schema).where(F.col("feature_name") == F.lit(feature))


def read_feature_day(spark: SparkSession, root: str, feature: str, day: dt.date | str,
                     schema: T.StructType | None = FEATURE_HISTORY) -> DataFrame:
    """One feature's rows of one partition day."""
    return read_feature(spark, root, feature, schema).where(
        F.col("date") == F.lit(str(day)).cast("date"))


def stored_features(spark: SparkSession, root: str) -> list[str]:
    """Feature folders present in the store (a listing; no data is read)."""
    prefix = "feature_name="
    return [name[len(prefix):] for name in fs.list_dirs(spark, root) if name.startswith(prefix)]


def stored_partitions(spark: SparkSession, root: str) -> DataFrame:
    """(feature_name, date, row_count) of every day holding rows, from the store's statistics."""
    return statistics(spark, root).where("row_count > 0")


def latest_partitions(spark: SparkSession, root: str) -> DataFrame:
    """(feature_name, last_date) of every feature with rows, from the store's statistics."""
    return stored_partitions(spark, root).groupBy("feature_name").agg(F.max("date").alias("last_date"))
