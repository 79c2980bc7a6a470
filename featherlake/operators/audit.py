"""Audit logs: materialization runs and retrievals, kept as append-only Parquet tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featherlake.functions import times
from featherlake.sources.schemas import MATERIALIZATION_LOG

VALID_STATUSES = ("success", "failed")


def validate_materialization_records(records: DataFrame) -> DataFrame:
    """Add ``accepted``: a name is present and the status (NULL means 'success') is one of
    'success' or 'failed'. A name holding a list's text is still one name."""
    status = F.coalesce(F.col("status"), F.lit("success"))
    return records.withColumn("status", status).withColumn(
        "accepted", F.col("feature_name").isNotNull() & status.isin(*VALID_STATUSES))


def append_log(df: DataFrame, path: str) -> None:
    df.write.mode("append").parquet(path)


def run_records(spark: SparkSession, names: list[str], run_id: str | None, status: str,
                at: str | dt.datetime, duration: float, error: str | None = None) -> DataFrame:
    """One materialization_log row per distinct name."""
    rows = [(n, run_id, status, times.to_datetime(at), float(duration), error)
            for n in dict.fromkeys(names)]
    return spark.createDataFrame(rows, MATERIALIZATION_LOG)


def retrieval_rows(requests: DataFrame, online: DataFrame, now: str | dt.datetime) -> DataFrame:
    """One audit row per request and listed name, repeats included; freshness only for
    online requests whose (entity, name) has a stored write time."""
    ts = times.ts_literal(now)
    exploded = requests.select("request_id", "source", "entity_id",
                               F.explode(F.col("feature_names")).alias("feature_name"))
    stored = online.select("entity_id", "feature_name", "synced_at")
    joined = exploded.join(stored, ["entity_id", "feature_name"], "left")
    fresh = F.when(F.col("source") == F.lit("online"),
                   times.seconds_between(ts, F.col("synced_at")))
    return joined.select("request_id", "source", "entity_id", "feature_name",
                         ts.alias("retrieved_at"), fresh.alias("freshness_seconds"))


def run_summary(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per feature name: runs, failures, last run time and status ('failed' wins ties),
    whether the name is registered, and runs logged with a zero duration."""
    failed = (F.col("status") == F.lit("failed"))
    agg = (log.where(F.col("feature_name").isNotNull()).groupBy("feature_name").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count(F.when(failed, 1)).alias("failures"),
        F.max(F.struct(F.col("materialized_at"), failed.alias("_f"), F.col("status"))).alias("_last"),
        F.count(F.when(F.col("duration_seconds") == 0, 1)).alias("zero_duration_runs")))
    names = catalog.select(F.col("name").alias("feature_name")).distinct().withColumn("_reg", F.lit(True))
    return (agg.join(names, "feature_name", "left")
            .select("feature_name", "runs", "failures",
                    F.col("_last.materialized_at").alias("last_run_at"),
                    F.col("_last.status").alias("last_status"),
                    F.coalesce("_reg", F.lit(False)).alias("registered"),
                    "zero_duration_runs"))


def retrieval_summary(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per day of retrieved_at, source and feature name: lookups, rows with freshness and
    mean freshness, and whether the name is registered."""
    agg = (log.groupBy(F.to_date("retrieved_at").alias("day"), "source", "feature_name").agg(
        F.count(F.lit(1)).alias("lookups"),
        F.count("freshness_seconds").alias("with_freshness"),
        F.avg("freshness_seconds").alias("mean_freshness")))
    names = catalog.select(F.col("name").alias("feature_name")).distinct().withColumn("_reg", F.lit(True))
    return (agg.join(names, "feature_name", "left")
            .select("day", "source", "feature_name", "lookups", "with_freshness",
                    "mean_freshness", F.coalesce("_reg", F.lit(False)).alias("registered")))
