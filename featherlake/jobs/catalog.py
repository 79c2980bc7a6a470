"""Jobs keeping the catalog, lineage and audit logs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featherlake.jobs.common import DEFAULT_NOW, DEFAULT_RUN_TIME
from featherlake.functions import times
from featherlake.operators import audit, catalog as cat, quality, sketches
from featherlake.operators.outages import outage_impact
from featherlake.operators.parts import HOT_ROWS
from featherlake.session import new_work_dir
from featherlake.sources import generations
from featherlake.sources.schemas import FEATURE_CATALOG, FEATURE_LINEAGE, RETRIEVAL_LOG
from featherlake.sources.tables import read_table


def resolve_feature_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each candidate definition's group name resolved to a group id (exact match), flagged when
    unknown."""
    reqs = read_table(spark, tables_dir, "registration_requests").select("request_id", "group_name")
    return cat.resolve_groups(reqs, read_table(spark, tables_dir, "feature_groups")).select(
        "request_id", "group_name", "feature_group_id", "resolved")


def describe_features(spark: SparkSession, tables_dir: str,
                      ids: list[int] | None = None) -> DataFrame:
    """Catalog definitions for a list of ids (default 1-200), with unknown ids reported as not
    found."""
    wanted = (spark.createDataFrame([(i,) for i in ids], "id bigint") if ids is not None
              else spark.range(1, 201))
    return cat.describe(wanted, read_table(spark, tables_dir, "feature_catalog"),
                        ["name", "data_type", "feature_group_id", "ttl_days", "version"])


def describe_groups(spark: SparkSession, tables_dir: str, ids: list[int] | None = None) -> DataFrame:
    """Feature groups for a list of ids (default 1-10), with unknown ids reported as not found."""
    wanted = (spark.createDataFrame([(i,) for i in ids], "id bigint") if ids is not None
              else spark.range(1, 11))
    return cat.describe(wanted, read_table(spark, tables_dir, "feature_groups"),
                        ["name", "description", "owner", "created_at"])


def feature_lineage(spark: SparkSession, tables_dir: str, lineage_root: str | None = None) -> DataFrame:
    """Source columns of every catalog feature, committed as a new lineage generation."""
    lineage_root = lineage_root or new_work_dir(spark, "lineage")
    tables = {name: read_table(spark, tables_dir, name)
              for name in ("churn_extracts", "profile_extracts")}
    rows = read_table(spark, tables_dir, "feature_catalog").collect()
    path = generations.write_generation(cat.lineage(spark, rows, tables), lineage_root)
    return spark.read.schema(FEATURE_LINEAGE).parquet(path)


def log_materialization(spark: SparkSession, tables_dir: str, log_root: str | None = None) -> DataFrame:
    """Validate run records; accepted ones are appended to the log, rejected ones kept in a
    quarantine table beside it. Returns every record with its verdict."""
    log_root = log_root or new_work_dir(spark, "materialization-log")
    checked = audit.validate_materialization_records(read_table(spark, tables_dir, "materialization_log"))
    checked = checked.checkpoint()
    audit.append_log(checked.where("accepted").drop("accepted"), f"{log_root}/log")
    audit.append_log(checked.where(~F.col("accepted")).drop("accepted"), f"{log_root}/rejected")
    return checked.select("feature_name", "run_id", "status", "materialized_at", "accepted")


def register_feature_groups(spark: SparkSession, tables_dir: str,
                            now: str | dt.datetime = DEFAULT_NOW,
                            groups_root: str | None = None) -> DataFrame:
    """Register the distinct group names of the registration requests; returns each name's outcome
    and commits the new group table as a generation."""
    groups_root = groups_root or new_work_dir(spark, "feature-groups")
    reqs = read_table(spark, tables_dir, "registration_requests")
    outcomes, table = cat.register_groups(reqs, read_table(spark, tables_dir, "feature_groups"), now)
    outcomes = outcomes.checkpoint()
    generations.write_generation(table, groups_root)
    return outcomes


def register_feature_definitions(spark: SparkSession, tables_dir: str,
                                 now: str | dt.datetime = DEFAULT_NOW,
                                 catalog_root: str | None = None) -> DataFrame:
    """Validate and register candidate definitions; returns each request's outcome and commits the
    extended catalog as a generation."""
    catalog_root = catalog_root or new_work_dir(spark, "catalog")
    outcomes, table = cat.register_definitions(
        read_table(spark, tables_dir, "registration_requests"),
        read_table(spark, tables_dir, "feature_groups"),
        read_table(spark, tables_dir, "feature_catalog"), now)
    outcomes = outcomes.checkpoint()
    generations.write_generation(table, catalog_root)
    return outcomes


def log_retrievals(spark: SparkSession, tables_dir: str, now: str | dt.datetime = DEFAULT_NOW,
                   log_path: str | None = None) -> DataFrame:
    """One audit row per requested name, appended to the retrieval log; returns this run's rows."""
    log_path = log_path or f"{new_work_dir(spark, 'retrieval-log')}/log"
    rows = audit.retrieval_rows(read_table(spark, tables_dir, "feature_requests"),
                                read_table(spark, tables_dir, "online_values"), now)
    rows = rows.checkpoint()
    audit.append_log(rows.select(*RETRIEVAL_LOG.names), log_path)
    return rows


def record_materialization_run(spark: SparkSession, tables_dir: str,
                               names: list[str] | None = None, run_id: str = "run_manual",
                               now: str | dt.datetime = DEFAULT_RUN_TIME, duration: float = 0.0,
                               root: str | None = None) -> DataFrame:
    """Set last_updated on the named features (new catalog generation) and log one success
    row per distinct name, registered or not. Returns the new catalog's id, name and time."""
    names = names or ["tenure_months", "has_fiber_optic", "monthly_charges"]
    root = root or new_work_dir(spark, "catalog")
    catalog = read_table(spark, tables_dir, "feature_catalog")
    path = generations.write_generation(cat.touch_last_updated(catalog, names, now), f"{root}/catalog")
    audit.append_log(audit.run_records(spark, names, run_id, "success", now, duration),
                     f"{root}/materialization_log")
    return spark.read.schema(FEATURE_CATALOG).parquet(path).select("id", "name", "last_updated")


def materialization_run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feature: runs, failures, last run and its status, registration, and runs logged with
    zero duration."""
    return audit.run_summary(read_table(spark, tables_dir, "materialization_log"),
                             read_table(spark, tables_dir, "feature_catalog"))


def retrieval_hit_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, source and feature: lookups, lookups with freshness, mean freshness, registration."""
    return audit.retrieval_summary(read_table(spark, tables_dir, "retrieval_log"),
                                   read_table(spark, tables_dir, "feature_catalog"))


def catalog_feature_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per catalog feature: history rows, partition span and entities holding a value."""
    return quality.coverage(read_table(spark, tables_dir, "feature_catalog"),
                            read_table(spark, tables_dir, "feature_history"))


def freshness_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 95th and 99th percentile freshness of online retrievals per feature."""
    return sketches.freshness_percentiles(read_table(spark, tables_dir, "retrieval_log"))


def offline_freshness_report(spark: SparkSession, tables_dir: str,
                             now: str | dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Per stored feature: newest partition day and seconds from its midnight to ``now``."""
    h = read_table(spark, tables_dir, "feature_history").where(F.col("feature_name").isNotNull())
    last = h.groupBy("feature_name").agg(F.max("date").alias("last_date"))
    return last.select("feature_name", "last_date",
                       times.seconds_between(times.ts_literal(now), times.midnight("last_date"))
                       .alias("freshness_seconds"))


def outage_impact_report(spark: SparkSession, tables_dir: str, hot_rows: int = HOT_ROWS) -> DataFrame:
    """Each feature's materialization outages, with the lookups and customers served stale values meanwhile."""
    return outage_impact(read_table(spark, tables_dir, "materialization_log"),
                         read_table(spark, tables_dir, "retrieval_log"), hot_rows)
